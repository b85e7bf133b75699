"""Text preprocessing for language model training: filtering, deduplication, formatting, mixing and sharding.

Each operator is a module of DataFrame transformations, and ``jobs`` runs them on a data folder.
Nothing else in the library depends on this package.

Operators that add columns preserve all input columns, regardless of name. An input column is overwritten only
if its name matches a documented output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
