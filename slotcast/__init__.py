"""Queue-time forecasting on Spark: from raw readings to features, models, forecasts and alerts."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
