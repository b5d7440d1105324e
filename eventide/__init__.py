"""eventide: keyed event-log analytics on Spark.

The library reads partitioned, keyed logs (one row per delivered record, in a
Kafka-style envelope) and runs the jobs a stream-processing deployment needs on
them: windowed word counts with late-data handling and final-only results,
threshold alerts, per-slot board churn with keyed state, JSON and count record
codecs, bounded snapshots up to captured end offsets, and log health reports.

Every job is a plain ``DataFrame -> DataFrame`` composition that works in batch
and, where it makes sense, on Structured Streaming sources.
"""

__all__ = ["schemas", "session"]
