"""lakefeed: getting operational data into a data lake and analysing it there, on Spark.

The package extracts database tables in parallel and incrementally, lands JSON
message streams as time-partitioned Parquet or JSON with checkpoints and an
error path, routes and relays messages by topic, discovers schemas and
partitions, and computes join-and-aggregate reports and the most frequent items
per time window.  Every operator is a DataFrame -> DataFrame function or a thin
reader/writer around Spark's own sources and sinks, so the same code serves batch
and Structured Streaming wherever Spark allows.
"""

__version__ = "0.1.0"
