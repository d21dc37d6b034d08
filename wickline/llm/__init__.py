"""Prepare text corpora for training language models: filter, score, scan, deduplicate, mix and shard.

Nothing else in the library depends on this package. Operators that add columns preserve all other
columns, whatever their names, and overwrite any input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value with their tasks, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
