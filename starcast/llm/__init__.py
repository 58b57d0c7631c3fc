"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them
to the tables of a folder. Functions that run in Python workers are sent to them by value,
so workers need PySpark and the libraries in use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
