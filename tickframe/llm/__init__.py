"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its task code is pickled by value with each job, so executors
need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
