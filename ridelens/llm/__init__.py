"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
