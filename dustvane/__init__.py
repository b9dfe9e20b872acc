"""Spark jobs and analytics for a network of weather and particulate-matter sensors."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
