"""eventweave: Spark-native ingestion and modelling of user-lifecycle event data.

The library loads JSON event and organization files into typed staging tables
(in full or one day at a time), upserts deltas into a day-partitioned history,
streams dropped files through a durable message log into an append-only table,
and models a daily activity fact table. Everything runs as DataFrame, SQL and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
