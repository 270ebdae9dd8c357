"""Operators that prepare text, page and vector corpora for training language models.

Each module holds one operator that takes DataFrames and parameters; ``queries`` applies them to a
folder of tables. The functions that run inside tasks are shipped to the executors by value, so a
cluster needs only NumPy, PyArrow and xxhash, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
