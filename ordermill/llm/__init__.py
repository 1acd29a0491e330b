"""Preparation of text corpora for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# The functions here that run on executors travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
