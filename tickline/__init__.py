"""tickline: market time-series analytics on Spark.

Candles and trades are read from landed files or feeds, aligned across
assets, turned into return, range, ratio and lag features, fed to MLlib
models, turned into buy/sell/exit signals and backtested.  Every job is a
lazy DataFrame plan; the same column expressions serve batch and
Structured Streaming.

Layout:

* ``functions``  column expressions (parsing, times, ratios, messages)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, series
  windows, ordering, metrics, signals, models)
* ``sources``    readers for landed tables and the writers/sinks
* ``plans``      whole jobs, one per published query, taking a folder of
  tables
* ``streaming``  Structured Streaming jobs over the candle and trade feeds
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
