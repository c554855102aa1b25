"""Scoring pipeline from samples to scorecard: content mix, loyalty, variety and their stages."""
