"""Tartan: co-clustering and self-organizing maps for large numeric tables, on Spark."""

import sys

from pyspark import cloudpickle

# Serialize task code by value with each job, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
