"""Landing a log exactly once across restarts.

Progress lives in the query's checkpoint, outside the output folder: a
restarted job with the same checkpoint continues after the last committed
micro-batch, and the file sink's own log keeps a retried batch from landing
twice.  Turning snapshots off means starting from a new checkpoint folder,
which reads the log again from its start.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakefeed.schemas import ENVELOPE, ENVELOPE_COLUMNS
from lakefeed.streaming.landing import once_per_record
from lakefeed.streaming.runner import checkpoint_folder, drain


def landing_checkpoint(spark: SparkSession, job: str, resume: bool = True) -> str:
    """The job's checkpoint: the same folder on every run, or a fresh one."""
    return checkpoint_folder(spark, job, fresh=not resume)


def land_envelope(spark: SparkSession, log_folder: str, out: str, checkpoint: str) -> None:
    """Land every stored record of a topic log once, continuing from the checkpoint."""
    stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(log_folder)
    records = once_per_record(stream).select(*ENVELOPE_COLUMNS)
    drain(records.writeStream.format("parquet").option("checkpointLocation", checkpoint), out)
