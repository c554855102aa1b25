"""Streaming jobs that incrementally update stored tables from the live sample feed.

Samples can arrive days late and must not be dropped, so no job sets a watermark. Without one, Spark
never evicts time windows from its state store, so only state bounded by the number of channels is
kept there. State that grows over time is kept in the stored tables and updated by each micro-batch.
"""
