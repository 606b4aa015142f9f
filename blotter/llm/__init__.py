"""Operators that prepare documents for language-model training: cleaning, deduplication, mixing, search and token output.

The package is shipped to the executors by value, so they need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
