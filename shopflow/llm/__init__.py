"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions travel to the Python workers with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
