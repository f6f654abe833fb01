"""Operators for preparing language-model training text at scale.

Each module holds one operator as functions from DataFrames to DataFrames,
next to the job that applies it to a folder of tables. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
