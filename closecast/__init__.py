"""Forecast on Spark whether stocks close higher, for one portfolio or for millions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with them, and the package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
