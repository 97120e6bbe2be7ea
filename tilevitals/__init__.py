"""Spark jobs that relate satellite imagery to health survey outcomes."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and PyArrow but not the package itself installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
