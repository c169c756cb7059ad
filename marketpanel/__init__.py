"""Spark-native market-data panels: minute cleaning, dollar basket bars, technical
indicators, daily model datasets, backtest run analytics and strategy switching.

Every operator is a lazy ``DataFrame -> DataFrame`` function; the job functions in
:mod:`marketpanel.plans` take ``(spark, tables_dir)`` and read the landed tables.
"""

import sys

from pyspark import cloudpickle

# The few pandas functions (recurrences per series) are shipped to executors by value, so the
# cluster's Python workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
