"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames; ``queries`` applies each to a
folder of delivered tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
