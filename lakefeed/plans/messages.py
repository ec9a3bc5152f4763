"""Batch jobs over the message envelope: decoding, routing, time text, counts.

Each job takes the Spark session and the folder holding the source tables and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions import payloads
from lakefeed.functions.timestamps import format_iso, format_seconds, ingest_columns, parse_zoneless, time_prefix
from lakefeed.operators import aggregates, dedup, routing, transforms, windows
from lakefeed.schemas import SENSOR, flat_schema
from lakefeed.session import ensure_utc, read_source, spread

DAY_TEMPLATE = "year=!{timestamp:yyyy}/month=!{timestamp:MM}/day=!{timestamp:dd}/"


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_source(spark, source_dir, "messages"))


def decode_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sensor messages, each either decoded or marked with its error type."""
    env = _messages(spark, source_dir).withColumnRenamed("timestamp", "ingest_ts")
    keep = ["topic", "partition", "offset", "ingest_ts", "value"]
    decoded = payloads.decode_topic(env, payloads.SENSOR_TOPIC, SENSOR, keep=keep)
    return decoded.select(
        "topic", "partition", "offset", "ingest_ts", *[f.name for f in SENSOR.fields], "error_type",
        F.col("value").alias("raw"),
    )


def topic_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every envelope row of the sensor topic."""
    return routing.topic_rule(_messages(spark, source_dir), payloads.SENSOR_TOPIC)


TOPIC_RULE_SQL = "SELECT * FROM messages WHERE topic = 'sensor-readings'"


def topic_wildcard_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope rows whose topic lies in the health subtree."""
    return routing.topic_wildcard_rule(_messages(spark, source_dir), payloads.HEALTH_FILTER)


TOPIC_WILDCARD_RULE_SQL = "SELECT * FROM messages WHERE regexp_full_match(topic, '/health(/.*)?')"


def rule_table_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per (rule, target, topic) for every enabled matching rule."""
    env = _messages(spark, source_dir)
    rules = read_source(spark, source_dir, "topic_rules")
    return routing.routed_counts(env, rules)


def format_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival time as text, to the second and as ISO with microseconds."""
    env = _messages(spark, source_dir)
    return env.select(
        "topic", "partition", "offset",
        format_seconds("timestamp").alias("ts_seconds"), format_iso("timestamp").alias("ts_iso"),
    )


FORMAT_TIMESTAMPS_SQL = """
SELECT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS ts_seconds,
       CASE WHEN epoch_us("timestamp") % 1000000 = 0
            THEN strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f') END AS ts_iso
FROM messages
"""


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """EVENT_TIME text of decodable ticks, and the time it denotes in UTC."""
    env = _messages(spark, source_dir)
    text_schema = flat_schema("EVENT_TIME string, TICKER string, PRICE double")
    ticks = payloads.decoded(payloads.decode_topic(env, payloads.TICK_TOPIC, text_schema, keep=["topic", "partition", "offset"]))
    return ticks.select(
        "topic", "partition", "offset", F.col("EVENT_TIME").alias("event_time_text"),
        parse_zoneless("EVENT_TIME").alias("event_time"),
    )


def ingest_time_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-padded ingest year, month, day and hour of every message's arrival."""
    env = _messages(spark, source_dir)
    return env.select("topic", "partition", "offset", *ingest_columns("timestamp"))


INGEST_TIME_COLUMNS_SQL = """
SELECT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y') AS ingest_year,
       strftime(timezone('UTC', "timestamp"), '%m') AS ingest_month,
       strftime(timezone('UTC', "timestamp"), '%d') AS ingest_day,
       strftime(timezone('UTC', "timestamp"), '%H') AS ingest_hour
FROM messages
"""


def time_prefix_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tick records per day prefix of their arrival time."""
    env = routing.topic_rule(_messages(spark, source_dir), payloads.TICK_TOPIC)
    return env.groupBy(time_prefix(DAY_TEMPLATE, "timestamp").alias("prefix")).agg(
        F.count(F.lit(1)).alias("records")
    )


TIME_PREFIX_DELIVERY_SQL = """
SELECT strftime(timezone('UTC', "timestamp"), 'year=%Y/month=%m/day=%d/') AS prefix, count(*) AS records
FROM messages WHERE topic = 'tick-stream' GROUP BY 1
"""


def heart_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.heart_rate_rows(_messages(spark, source_dir))


def count_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null user ids per user and rate type of decoded heart-rate rows."""
    return aggregates.count_by_keys(heart_rate(spark, source_dir))


def record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart-rate records per user, and per user and rate type."""
    return aggregates.record_counts(heart_rate(spark, source_dir))


def prepare_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart-rate rows renamed, retyped and filtered for charting."""
    return transforms.prepare_heart_rate(heart_rate(spark, source_dir))


def tumbling_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticks per ticker in 60-second windows of arrival time."""
    ticks = payloads.tick_rows(_messages(spark, source_dir), keep=["timestamp"])
    return windows.tumbling_counts(ticks, "timestamp", "TICKER", "60 seconds")


def top_k_tumbling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most active users per day of arrival, from heart-rate rows."""
    heart = payloads.heart_rate_rows(_messages(spark, source_dir), keep=["timestamp"])
    return windows.top_k_tumbling(heart, "timestamp", "userId", 3, "1 day")


def ticker_top_k_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent tickers per 60-second window (batch form)."""
    ticks = payloads.tick_rows(_messages(spark, source_dir), keep=["timestamp"])
    return windows.top_k_tumbling(ticks, "timestamp", "TICKER", 5, "60 seconds")


def approx_top_k_tumbling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated five most frequent tickers per 60-second window."""
    ticks = payloads.tick_rows(_messages(spark, source_dir), keep=["timestamp"])
    return windows.approx_top_k_tumbling(ticks, "timestamp", "TICKER", 5, "60 seconds")


def redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope rows with redeliveries within ten minutes removed."""
    return dedup.drop_redeliveries(_messages(spark, source_dir), "10 minutes")


def discover_stream_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The schema of the tick payloads, one row per key."""
    env = routing.topic_rule(_messages(spark, source_dir), payloads.TICK_TOPIC)
    return payloads.infer_payload_schema(env)


STREAM_REPLAY_SQL = "SELECT DISTINCT * FROM messages WHERE topic = 'sensor-readings'"


def stream_replay(spark: SparkSession, source_dir: str, topic: str = payloads.SENSOR_TOPIC,
                  start: dict[int, int] | None = None, end: dict[int, int] | None = None) -> DataFrame:
    """A bounded slice of one topic as a batch table, each stored record once."""
    from lakefeed.sources.streams import replay_slice

    return replay_slice(_messages(spark, source_dir), topic, start, end)
