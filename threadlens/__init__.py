"""Discussion analytics on Spark: cleaning, sentiment, topics, share prices and models."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
