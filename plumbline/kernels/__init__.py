"""NumPy routines that run inside Spark tasks on pre-aggregated data.

They import nothing from the rest of the library and are pickled by value with each task, so
executors need NumPy and pandas but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
