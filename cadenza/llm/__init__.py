"""Operators that prepare text corpora for language-model training.

Worker-side functions travel to the executors by value, so executors need the
Python libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
