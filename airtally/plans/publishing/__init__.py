"""Publish results to downstream consumers: refresh, history, channel register and extracts."""
