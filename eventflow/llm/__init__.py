"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to stored tables.  Functions that run inside tasks
are shipped by value, so executors need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
