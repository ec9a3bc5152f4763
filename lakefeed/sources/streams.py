"""Message streams as envelope rows: brokers, sharded streams and topic logs.

Every reader returns the same envelope -- ``key, value, topic, partition,
offset, timestamp`` plus ``sequence`` -- so later operators do not depend on
the transport.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.schemas import ENVELOPE, ENVELOPE_COLUMNS

EARLIEST = "earliest"
LATEST = "latest"


def to_envelope(df: DataFrame) -> DataFrame:
    """Project any message frame onto the envelope, adding a null sequence if absent."""
    cols = []
    for field in ENVELOPE.fields:
        if field.name in df.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    starting: str = EARLIEST,
    tls: Mapping[str, str] | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Offsets are tracked in the query's checkpoint, never committed to the
    broker, so a restarted query resumes exactly where its checkpoint says.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give topics or a subscribe pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting, "failOnDataLoss": "true"}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in (tls or {}).items()})
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Consume topics from brokers as envelope rows."""
    return to_envelope(spark.readStream.format("kafka").options(**options).load())


def kafka_batch(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A bounded read of topics as a batch table (``startingOffsets``/``endingOffsets``)."""
    return to_envelope(spark.read.format("kafka").options(**options).load())


def stored_records(envelope: DataFrame) -> DataFrame:
    """One row per stored record: rows sharing topic, partition and offset are one record."""
    return envelope.dropDuplicates(["topic", "partition", "offset"])


def replay_slice(
    envelope: DataFrame,
    topic: str,
    start: Mapping[int, int] | None = None,
    end: Mapping[int, int] | None = None,
) -> DataFrame:
    """Records of one topic with ``start[p] <= offset < end[p]`` per partition.

    A partition missing from ``start`` starts at the earliest offset; one
    missing from ``end`` runs to the latest.  The bounds become a plain filter,
    which reaches the scan.
    """
    rows = envelope.where(F.col("topic") == F.lit(topic))
    cond = F.lit(True)
    for p, lo in (start or {}).items():
        cond = cond & ((F.col("partition") != F.lit(p)) | (F.col("offset") >= F.lit(lo)))
    for p, hi in (end or {}).items():
        cond = cond & ((F.col("partition") != F.lit(p)) | (F.col("offset") < F.lit(hi)))
    return stored_records(rows.where(cond)).select(*ENVELOPE_COLUMNS)


def record_limit(envelope: DataFrame, topic: str, limit: int) -> DataFrame:
    """The first ``limit`` stored records of each partition of a topic, by offset."""
    rows = stored_records(envelope.where(F.col("topic") == F.lit(topic)))
    order = Window.partitionBy("partition").orderBy("offset")
    return rows.withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= limit).drop("__n")
