"""Market-data features, classifiers, backtests and risk metrics for a universe of tickers, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
# They should reference individual functions and constants, since a referenced module would be serialized in full.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
