"""Operators that prepare a text corpus for training a language model.

Task code is pickled by value and shipped with each job, so executors do not need this package
installed. They do need NumPy, PyArrow, pandas and, for packing, ``tokenizers``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
