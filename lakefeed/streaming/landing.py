"""Landing decoded message streams as time-partitioned lake tables.

Source -> decode -> map -> ingest columns -> file sink, continuously, in
micro-batches.  The file sink commits each micro-batch atomically through its
metadata log, and the checkpoint (kept outside the table folder) records the
source position, so a restarted job resumes without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakefeed.functions.json_codec import decode_payload
from lakefeed.functions.timestamps import INGEST_COLUMNS, ingest_columns
from lakefeed.functions.topics import topic_matches
from lakefeed.session import ship_package

#: Offsets of a topic partition whose replays are found together.
OFFSETS_PER_KEY = 1_000_000


def decoded_stream(
    envelope: DataFrame,
    schema: StructType,
    topic: str | None = None,
    topic_filter: str | None = None,
    with_errors: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode a topic's payloads with a schema; arrival time becomes ``ingest_ts``.

    Works on batch and streaming envelopes alike.
    """
    env = envelope
    if topic is not None:
        env = env.where(F.col("topic") == F.lit(topic))
    if topic_filter is not None:
        env = env.where(topic_matches(topic_filter))
    env = env.withColumnRenamed("timestamp", "ingest_ts")
    keep = ["ingest_ts", *carry] + (["topic", "partition", "offset", "value"] if with_errors else [])
    keep = list(dict.fromkeys(keep))
    out = decode_payload(env, schema, keep=keep)
    return out if with_errors else out.where(F.col("error_type").isNull()).drop("error_type")


def with_ingest_columns(df: DataFrame, time_col: str = "ingest_ts", drop_time: bool = True) -> DataFrame:
    """Add zero-padded ingest year, month, day and hour from the arrival time."""
    out = df.select("*", *ingest_columns(time_col))
    return out.drop(time_col) if drop_time else out


def landing_writer(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = INGEST_COLUMNS,
    hook: Callable[[DataFrame], DataFrame] | None = None,
):
    """A file-sink writer partitioned by the ingest columns.

    ``hook`` is user logic applied to the stream before it is written.  Rows
    are brought together by folder, so that each gets few files; adaptive
    execution splits a folder with more than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks.
    """
    staged = hook(df) if hook else df
    if partition_by:
        staged = staged.hint("rebalance", *partition_by)
    writer = staged.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


SEEN = "starts array<long>, ends array<long>"


def merged_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges (from a start up to, not including, its end) after new single offsets have joined them."""
    starts, ends = np.sort(np.concatenate([starts, offsets])), np.sort(np.concatenate([ends, offsets + 1]))
    # Ranges never overlap, so one ends where the next begins or before it.
    apart = ends[:-1] < starts[1:]
    return starts[np.concatenate([[True], apart])], ends[np.concatenate([apart, [True]])]


def once_per_record(envelope: DataFrame, offsets_per_key: int = OFFSETS_PER_KEY) -> DataFrame:
    """Drop replays: rows equal in topic, partition and offset are one record.

    A record that arrives late, by any delay, is kept.  The state holds ranges of
    the offsets seen, not the offsets: it grows with the gaps between them and
    by one range per ``offsets_per_key`` offsets of a topic partition, which is
    also what one task reads at most.
    """
    ship_package(envelope.sparkSession)
    columns = envelope.columns

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for batch in batches:
            rows = batch.drop_duplicates("offset")
            offsets = rows["offset"].to_numpy(np.int64)
            before = np.searchsorted(starts, offsets, side="right")
            new = offsets >= np.concatenate([[np.iinfo(np.int64).min], ends])[before]
            if new.any():
                starts, ends = merged_ranges(starts, ends, offsets[new])
                yield rows.loc[new, columns]
        state.update((starts.tolist(), ends.tolist()))

    spans = envelope.withColumn("__span", F.floor(F.col("offset") / F.lit(offsets_per_key)))
    return spans.groupBy("topic", "partition", "__span").applyInPandasWithState(unseen, envelope.schema, SEEN, "append", "NoTimeout")
