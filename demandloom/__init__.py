"""Monthly demand forecasting for product and customer pairs, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so its code ships with each task and executors need only NumPy, pandas and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
