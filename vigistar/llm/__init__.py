"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions for the executors travel with their code, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
