"""Maintenance jobs for the scoring inputs: the samples, the channel dimension and the genres.

Each job writes its tables under ``output``, which defaults to a new directory in the shared
scratch space.
"""
