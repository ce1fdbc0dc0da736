"""Spark-native analytics for construction-site environmental monitoring.

Readings of temperature, humidity and gas from many stations are cleaned,
aligned and turned into baselines, rolling features, threshold violations,
incident-risk scores, daily trends, pre-incident summaries and a prioritised
alert inbox, in batch and in Structured Streaming, with DataFrames only.
"""

__all__ = ["config"]

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (pandas functions, state processors)
# are shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
