"""Operators that turn a raw text corpus into training data: filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package's Python helpers by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
