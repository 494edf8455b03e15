"""Equity research and trade-signal jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors need
# NumPy, pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
