"""Training and inference for Tweedie demand models on Spark.

Spark partitions the rows, and each task aggregates its partition with NumPy. The number of rows a
task holds in memory is bounded, regardless of store size.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
