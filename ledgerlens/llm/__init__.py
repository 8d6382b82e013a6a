"""Operators that prepare text, vectors and web pages as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package reach the executors with the job, so the cluster needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
