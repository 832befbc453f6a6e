"""barsmith: equity market data on Spark.

Builds a screened security master and a five-cycle OHLCV bar table from raw
vendor feeds, and keeps the bar table current with idempotent merges, in batch
or as quote extracts arrive. See ``barsmith.plans.jobs`` for runnable jobs.
"""

__version__ = "0.1.0"
