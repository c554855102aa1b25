"""Reusable, skew-resistant DataFrame transformations that keep hot keys from overloading a task."""

import sys

from pyspark import cloudpickle

# Pickle the package's few Python helpers by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
