"""farelane: taxi-trip analytics on Spark.

Raw metered-trip records go through three layers:

* bronze: the raw rows under canonical column names, profiled;
* silver: five repair rules and a trip duration, no row removed;
* gold: daily, hourly and zone facts, demand and revenue volatility,
  driver advice, and a daily feature table for a revenue-drop model.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark built-ins; only sinks, model fitting and jobs run Spark actions.
"""

__version__ = "0.1.0"
