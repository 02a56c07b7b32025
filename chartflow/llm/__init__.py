"""Operators that prepare web-scale text for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so the
# package only has to be installed where the session starts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
