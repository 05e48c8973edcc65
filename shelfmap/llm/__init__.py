"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks carry this package's code with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
