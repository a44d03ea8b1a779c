"""Operators that prepare a text corpus for training language models.

This package is pickled by value with each job, so executors only need NumPy, PyArrow, zstandard and tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
