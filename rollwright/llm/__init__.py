"""Prepare training data from a raw corpus: extraction, filtering, deduplication, search and packing.

Operators take and return DataFrames. Unless noted otherwise, each reads only its documented columns, so extra
columns never cause name conflicts. ``queries`` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
