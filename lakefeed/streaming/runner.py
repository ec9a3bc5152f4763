"""Starting, draining and checkpointing streaming queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakefeed.schemas import ENVELOPE
from lakefeed.session import join_path, shared_root


def checkpoint_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A checkpoint folder under the shared root, never inside a table folder.

    ``fresh=False`` gives the same folder for the same name, so a restarted job
    resumes where it left off; a fresh folder starts from the source's start
    position again.
    """
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return join_path(shared_root(spark), "checkpoints", leaf)


def drain(writer: DataStreamWriter, path: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Run a query until everything available now is processed, then stop.

    Raises the query's error if it failed.
    """
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def interval_writer(writer: DataStreamWriter, seconds: int) -> DataStreamWriter:
    """A writer that fires every ``seconds`` (a delivery stream's buffer interval)."""
    return writer.trigger(processingTime=f"{int(seconds)} seconds")


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the last batch, or None."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return mark


def table_stream(spark: SparkSession, folder: str, glob: str, schema=ENVELOPE, max_files: int | None = None) -> DataFrame:
    """Files of a folder that match a glob, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def source_stream(spark: SparkSession, source_dir: str, name: str, schema=ENVELOPE, max_files: int | None = None) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``, one file or a folder of files, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    # Spark takes a plain path for a folder; a pattern may match either.
    return reader.parquet(join_path(source_dir, f"{{{name}.parquet}}"))
