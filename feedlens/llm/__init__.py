"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
