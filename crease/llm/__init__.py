"""Text-corpus operators for preparing training data.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``(spark, folder)`` function that applies it to the stored tables.
Functions that run inside Python tasks are shipped by value, so executors need
PySpark, NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
