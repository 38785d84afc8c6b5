"""Spark pipelines for syncing, indexing and searching a relational film catalogue."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
