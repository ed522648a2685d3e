"""Voice screening on Spark: train, explain and serve classifiers built from raw acoustic recordings."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with the tasks that use them
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
