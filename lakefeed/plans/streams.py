"""Streaming jobs over the message envelope and the sales lines.

Each job reads its source table as a stream (the file stream source over the
table's folder), runs the continuous query until everything available has
been processed, and returns what the sink holds, read back from its files.
Checkpoints live under the shared root, outside every table folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakefeed.functions import payloads
from lakefeed.functions.timestamps import INGEST_COLUMNS
from lakefeed.operators import aggregates, joins, windows
from lakefeed.schemas import CATALOG_SALES, ENVELOPE, HEART_RATE, SENSOR, TICK, flat_schema
from lakefeed.session import ensure_utc, join_path, read_source, run_folder, spread
from lakefeed.sinks import delivery
from lakefeed.sources import catalog
from lakefeed.streaming import landing, relays
from lakefeed.streaming import windows as stream_windows
from lakefeed.streaming.runner import checkpoint_folder, drain, final_watermark, source_stream

log = logging.getLogger(__name__)

WATERMARK_DELAY = "1 hour"
SENSOR_FIELDS = [f.name for f in SENSOR.fields]
LANDED_SCHEMA = StructType(SENSOR.fields + [StructField(c, StringType()) for c in INGEST_COLUMNS])


def message_stream(spark: SparkSession, source_dir: str, max_files: int | None = None, parallel: bool = True) -> DataFrame:
    """The messages table replayed as a stream.

    The replay reads whole files, so a micro-batch of one file would be one
    task; with ``parallel`` each batch is spread over the cluster's cores
    before decoding.  A broker source with many partitions needs no spreading.
    """
    ensure_utc(spark)
    stream = source_stream(spark, source_dir, "messages", ENVELOPE, max_files)
    return stream.repartition(spark.sparkContext.defaultParallelism) if parallel else stream


def land_sensor_stream(
    spark: SparkSession,
    envelope: DataFrame,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    hook: Callable[[DataFrame], DataFrame] | None = None,
    carry: Sequence[str] = (),
) -> str:
    """Decode sensor messages and land them by ingest hour; returns the table folder.

    ``carry`` lists envelope columns to land with them.
    """
    rows = landing.with_ingest_columns(landing.decoded_stream(envelope, SENSOR, topic=payloads.SENSOR_TOPIC, carry=carry))
    drain(landing.landing_writer(rows, checkpoint, fmt, hook=hook), table_path)
    return table_path


def read_landed(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(LANDED_SCHEMA).option("basePath", table_path)
    return reader.parquet(table_path) if fmt == "parquet" else reader.json(table_path)


def register_landed(spark: SparkSession, table_path: str, database: str, table: str, fmt: str = "parquet") -> str:
    """Register a landed table with its ingest partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {catalog.qualified(database, table)}")
    return catalog.external_table(spark, database, table, LANDED_SCHEMA, table_path, fmt=fmt, partition_columns=INGEST_COLUMNS)


def sensor_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land sensor messages by ingest hour, register the table, count its rows."""
    root = run_folder(spark, "sensor_lake")
    path = land_sensor_stream(spark, message_stream(spark, source_dir), join_path(root, "sensor_landing"),
                              checkpoint_folder(spark, "sensor_lake"))
    name = register_landed(spark, path, "iot_sensor", "sensor_landing")
    return spark.table(name).agg(F.count(F.lit(1)).alias("landed_rows"))


def stream_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode, map and land sensor messages continuously; the landed rows."""
    root = run_folder(spark, "stream_etl")
    path = land_sensor_stream(spark, message_stream(spark, source_dir), join_path(root, "sensor"),
                              checkpoint_folder(spark, "stream_etl"))
    return read_landed(spark, path)


def stream_parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land sensor messages as Parquet by ingest hour; rows per hour folder."""
    root = run_folder(spark, "stream_parquet_sink")
    path = land_sensor_stream(spark, message_stream(spark, source_dir), join_path(root, "sensor"),
                              checkpoint_folder(spark, "stream_parquet_sink"))
    return read_landed(spark, path).groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def stream_json_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land sensor messages as JSON lines by ingest hour; the rows read back."""
    root = run_folder(spark, "stream_json_sink")
    path = land_sensor_stream(spark, message_stream(spark, source_dir), join_path(root, "sensor"),
                              checkpoint_folder(spark, "stream_json_sink"), fmt="json")
    return read_landed(spark, path, fmt="json")


def _humid_readings(df: DataFrame) -> DataFrame:
    """Example user logic: keep plausible humidity and add Fahrenheit."""
    return df.where(F.col("humidity").isNull() | (F.col("humidity") <= 100)).withColumn(
        "temperature_f", F.col("temperature") * F.lit(9) / F.lit(5) + F.lit(32)
    )


def batch_hook(spark: SparkSession, source_dir: str, hook: Callable[[DataFrame], DataFrame] = _humid_readings) -> DataFrame:
    """The landing job with user logic applied to the stream before writing."""
    root = run_folder(spark, "batch_hook")
    path = join_path(root, "sensor")
    rows = landing.with_ingest_columns(landing.decoded_stream(message_stream(spark, source_dir), SENSOR, topic=payloads.SENSOR_TOPIC))
    staged = rows if hook is None else hook(rows)
    drain(landing.landing_writer(staged, checkpoint_folder(spark, "batch_hook")), path)
    data = [f for f in staged.schema.fields if f.name not in INGEST_COLUMNS]
    schema = StructType(data + [StructField(c, StringType()) for c in INGEST_COLUMNS])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def raw_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store log payloads unchanged, one per line; the lines read back."""
    root = run_folder(spark, "raw_archive")
    env = message_stream(spark, source_dir).where(F.col("topic") == F.lit(payloads.LOG_TOPIC))
    lines = env.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"))
    writer = lines.writeStream.format("text").option("lineSep", "\n").option(
        "checkpointLocation", checkpoint_folder(spark, "raw_archive")
    )
    drain(writer, join_path(root, "ops_log"))
    return spark.read.option("lineSep", "\n").text(join_path(root, "ops_log")).select(F.col("value").alias("line"))


RAW_ARCHIVE_SQL = "SELECT decode(value) AS line FROM messages WHERE topic = 'ops/log' AND value IS NOT NULL"


def _overwrite_snapshot(path: str) -> Callable[[DataFrame, int], None]:
    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return _write


def stream_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running readings, top temperature and mean humidity per device."""
    root = run_folder(spark, "stream_aggregate")
    sensor = landing.decoded_stream(message_stream(spark, source_dir), SENSOR, topic=payloads.SENSOR_TOPIC)
    totals = aggregates.sensor_running_totals(sensor)
    path = join_path(root, "per_device")
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite_snapshot(path)).option(
        "checkpointLocation", checkpoint_folder(spark, "stream_aggregate")
    )
    drain(writer)
    return spark.read.parquet(path)


def _batch_folders(root: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to its own ``batch=<id>`` folder; a retry replaces it."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(root, f"batch={batch_id}"))

    return _write


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(root, "batch=*"))


def top_k_output(item_col: str) -> StructType:
    return flat_schema(f"window_start timestamp, window_end timestamp, rank int, {item_col} string, most_frequent_values bigint")


TOP_K_OUTPUT = top_k_output("TICKER")


def stream_top_k(
    spark: SparkSession,
    source_dir: str,
    rows_of: Callable[[DataFrame], DataFrame],
    item_col: str,
    k: int,
    width_seconds: int,
    out: str,
    name: str,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """The k most frequent items per tumbling window of arrival, as a continuous query.

    ``rows_of`` turns envelope rows (batch or stream) into rows with ``ingest_ts``
    and the item column.  Closed windows are ranked per micro-batch into one
    folder per batch; when the bounded input ends, windows still open at the
    final watermark are ranked from the input's tail.
    """
    width = f"{int(width_seconds)} seconds"
    counts = stream_windows.windowed_counts_stream(rows_of(message_stream(spark, source_dir)), "ingest_ts", item_col, width, delay)
    sink = stream_windows.rank_each_batch(item_col, k, _batch_folders(out))
    query = drain(counts.writeStream.outputMode("append").foreachBatch(sink).option(
        "checkpointLocation", checkpoint_folder(spark, name)))
    mark = final_watermark(query)
    tail = stream_windows.tail_after(read_source(spark, source_dir, "messages"), "timestamp", mark, width_seconds)
    remaining = windows.rank_top_k(
        stream_windows.still_open(windows.tumbling_counts(rows_of(spread(tail)), "ingest_ts", item_col, width), mark),
        item_col, k,
    )
    remaining.write.mode("overwrite").parquet(join_path(out, "batch=final"))
    return _read_batches(spark, out, top_k_output(item_col))


def ticker_top_k(spark: SparkSession, source_dir: str, k: int = 5, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Five most frequent tickers per 60 s window of arrival, as a continuous query.

    The payloads' schema is inferred first, and where it departs from the
    declared one that is logged.  Ticks are decoded with their declared schema all
    the same, so an odd payload affects only itself.  Results go to a named, typed output stream (the ``analytics.ticker_top_k``
    table over the output folder).
    """
    root = run_folder(spark, "ticker_top_k")
    out = join_path(root, "top_k_output")

    def ticks(env: DataFrame) -> DataFrame:
        return landing.decoded_stream(env, TICK, topic=payloads.TICK_TOPIC)

    stored = spread(read_source(spark, source_dir, "messages").where(F.col("topic") == payloads.TICK_TOPIC))
    if drift := payloads.schema_drift(stored, TICK):
        log.warning("ticks depart from their declared schema: %s", drift)
    result = stream_top_k(spark, source_dir, ticks, "TICKER", k, 60, out, "ticker_top_k", delay)
    catalog.create_database(spark, "analytics")
    spark.sql("DROP TABLE IF EXISTS analytics.ticker_top_k")
    catalog.external_table(spark, "analytics", "ticker_top_k", TOP_K_OUTPUT, out)
    return result


def top_k_tumbling_stream(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Stream form of the daily top users of the heart-rate topics."""
    out = join_path(run_folder(spark, "top_k_tumbling_stream"), "top_users")

    def heart(env: DataFrame) -> DataFrame:
        return landing.decoded_stream(env, HEART_RATE, topic_filter=payloads.HEALTH_FILTER)

    return stream_top_k(spark, source_dir, heart, "userId", k, 86_400, out, "top_k_tumbling_stream")


CONTINUOUS_OUTPUT = flat_schema("TICKER string, MOST_FREQUENT_VALUES bigint")


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a declared output by position and cast them."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"query has {len(df.columns)} columns, output stream {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def continuous_insert(spark: SparkSession, source_dir: str, max_ticker: int = 4, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Feed a typed output stream (TICKER of at most 4 characters, a count) from tumbling counts.

    Rows whose TICKER is longer than the declared width fail and go to an
    error folder instead of being cut.
    """
    root = run_folder(spark, "continuous_insert")
    ticks = landing.decoded_stream(message_stream(spark, source_dir), TICK, topic=payloads.TICK_TOPIC)
    counts = stream_windows.windowed_counts_stream(ticks, "ingest_ts", "TICKER", "60 seconds", delay)
    out, errors = join_path(root, "output_stream"), join_path(root, "rejected")

    def _insert(batch: DataFrame, batch_id: int) -> None:
        typed = cast_by_position(batch.select("TICKER", "count"), CONTINUOUS_OUTPUT).persist()
        try:
            fits = F.char_length("TICKER") <= F.lit(max_ticker)
            typed.where(fits).write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))
            typed.where(~fits).write.mode("overwrite").parquet(join_path(errors, f"batch={batch_id}"))
        finally:
            typed.unpersist()

    query = drain(counts.writeStream.outputMode("append").foreachBatch(_insert).option(
        "checkpointLocation", checkpoint_folder(spark, "continuous_insert")))
    mark = final_watermark(query)
    tail = stream_windows.tail_after(read_source(spark, source_dir, "messages"), "timestamp", mark, 60)
    batch_ticks = landing.decoded_stream(spread(tail), TICK, topic=payloads.TICK_TOPIC)
    rest = stream_windows.still_open(windows.tumbling_counts(batch_ticks, "ingest_ts", "TICKER", "60 seconds"), mark)
    _insert(rest, -1)
    return _read_batches(spark, out, CONTINUOUS_OUTPUT)


def declare_stream_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bind ``sensor_stream`` to the sensor topic with its schema and select from it in SQL."""
    root = run_folder(spark, "declare_stream_table")
    decoded = landing.decoded_stream(message_stream(spark, source_dir), SENSOR, topic=payloads.SENSOR_TOPIC)
    decoded.select(*SENSOR_FIELDS).createOrReplaceTempView("sensor_stream")
    rows = spark.sql("SELECT * FROM sensor_stream")
    drain(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_folder(spark, "sensor_stream")),
          join_path(root, "sensor_stream"))
    return spark.read.schema(SENSOR).parquet(join_path(root, "sensor_stream"))


def stream_enrich(spark: SparkSession, source_dir: str, mode: str = "enrich") -> DataFrame:
    """Sales lines as a stream joined to the static warehouse table."""
    root = run_folder(spark, "stream_enrich")
    sales = source_stream(spark, source_dir, "catalog_sales", CATALOG_SALES)
    enriched = joins.enrich_sales(sales, read_source(spark, source_dir, "warehouse"), mode)
    drain(enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint_folder(spark, "stream_enrich")),
          join_path(root, "sales"))
    return spark.read.parquet(join_path(root, "sales"))


STREAM_ENRICH_SQL = """
SELECT cs_order_number, cs_item_sk, cs_warehouse_sk, w_warehouse_name, w_city
FROM catalog_sales LEFT JOIN warehouse ON cs_warehouse_sk = w_warehouse_sk
"""


def stream_relay(spark: SparkSession, source_dir: str, topic: str = payloads.SENSOR_TOPIC,
                 target_topic: str = "sensor-relay") -> DataFrame:
    """Copy a topic's messages unchanged to a target log; (key, value) read back."""
    root = run_folder(spark, "stream_relay")
    env = message_stream(spark, source_dir).where(F.col("topic") == F.lit(topic))
    out = join_path(root, target_topic)
    drain(relays.log_writer(relays.relay_records(env, target_topic), out, checkpoint_folder(spark, "stream_relay")))
    return spark.read.schema(ENVELOPE).parquet(out).select("key", "value")


STREAM_RELAY_SQL = "SELECT key, value FROM messages WHERE topic = 'sensor-readings'"


def stream_to_delivery(spark: SparkSession, source_dir: str, size_bytes: int = 5_000_000) -> DataFrame:
    """Ticks through buffered delivery into newline-separated files by arrival day.

    Each micro-batch assigns records to size-bounded files per source
    partition and writes them under ``year=/month=/day=``; the batch id is the
    innermost folder so a retried batch replaces its own files.
    """
    root = run_folder(spark, "stream_to_delivery")
    out = join_path(root, "ticks")
    env = message_stream(spark, source_dir).where(F.col("topic") == F.lit(payloads.TICK_TOPIC))

    def _deliver(batch: DataFrame, batch_id: int) -> None:
        delivery.deliver_buffers(batch, out, size_bytes, batch_id)

    drain(env.writeStream.foreachBatch(_deliver).option("checkpointLocation", checkpoint_folder(spark, "stream_to_delivery")))
    schema = "value string, year string, month string, day string, batch_id string, buffer string"
    files = spark.read.schema(schema).option("lineSep", "\n").text(out)
    return files.select("year", "month", "day", F.col("value").cast("binary").alias("payload"))


def start_delivery(
    spark: SparkSession, envelope: DataFrame, out: str, checkpoint: str, size_bytes: int = 5_000_000,
    interval_seconds: int = 60,
):
    """Start continuous delivery of a topic: a micro-batch every ``interval_seconds``.

    Returns the running query; each batch is filed as in :func:`stream_to_delivery`.
    """
    from lakefeed.streaming.runner import interval_writer

    def _deliver(batch: DataFrame, batch_id: int) -> None:
        delivery.deliver_buffers(batch, out, size_bytes, batch_id)

    return interval_writer(envelope.writeStream.foreachBatch(_deliver).option("checkpointLocation", checkpoint),
                           interval_seconds).start()


def kafka_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """All topics from the earliest offset until caught up, each stored record once."""
    root = run_folder(spark, "kafka_source")
    records = landing.once_per_record(message_stream(spark, source_dir))
    out = records.select("key", "value", "topic", "partition", "offset", F.col("timestamp").alias("ingest_ts"))
    drain(out.writeStream.format("parquet").option("checkpointLocation", checkpoint_folder(spark, "kafka_source")),
          join_path(root, "records"))
    return spark.read.parquet(join_path(root, "records"))


KAFKA_SOURCE_SQL = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AS ingest_ts FROM messages'


def _count_received(spark: SparkSession, source_dir: str, starting: str) -> int:
    root = run_folder(spark, f"start_{starting}")
    ckpt = checkpoint_folder(spark, f"start_{starting}")
    stream = message_stream(spark, source_dir)
    if starting == "latest":
        # Record every file present now as processed, without reading it.
        drain(stream.writeStream.foreachBatch(lambda batch, batch_id: None).option("checkpointLocation", ckpt))
    elif starting != "earliest":
        raise ValueError("starting is 'earliest' or 'latest'")
    ticks = message_stream(spark, source_dir).where(F.col("topic") == F.lit(payloads.TICK_TOPIC))
    drain(ticks.writeStream.foreachBatch(_batch_folders(root)).option("checkpointLocation", ckpt))
    try:
        got = _read_batches(spark, root, ENVELOPE)
        return got.select("topic", "partition", "offset").distinct().count()
    except Exception as err:  # no batch folder: nothing arrived
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return 0
        raise


def starting_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records received by a new query started from the oldest and from the newest record."""
    rows = [(mode, _count_received(spark, source_dir, mode)) for mode in ("earliest", "latest")]
    return spark.createDataFrame(rows, "mode string, records bigint")


HEART_TABLE = "heartrate"


def declare_heart_rate_table(spark: SparkSession, location: str, database: str = "iot") -> str:
    spark.sql(f"DROP TABLE IF EXISTS {catalog.qualified(database, HEART_TABLE)}")
    return catalog.external_table(spark, database, HEART_TABLE, HEART_RATE, location)


CONVERTED_BUFFER_BYTES = 64 * 1024 * 1024


def convert_health_stream(
    spark: SparkSession, envelope: DataFrame, table: str, out: str, errors: str, checkpoint: str,
    buffer_bytes: int = CONVERTED_BUFFER_BYTES,
) -> None:
    """Decode health topics with a registered table's schema and land Parquet.

    Each micro-batch is decoded once (persisted); decoded rows go to the
    table's folder and failures keep their raw bytes in the error folder.
    """
    schema = spark.table(table).schema

    def _convert(batch: DataFrame, batch_id: int) -> None:
        decoded = landing.decoded_stream(batch, schema, topic_filter=payloads.HEALTH_FILTER, with_errors=True).persist()
        try:
            good = decoded.where(F.col("error_type").isNull())
            (delivery.in_buffers(good, buffer_bytes).select(*[f.name for f in schema.fields], "buffer")
             .write.mode("overwrite").partitionBy("buffer").parquet(join_path(out, f"batch={batch_id}")))
            bad = decoded.where(F.col("error_type").isNotNull()).withColumnRenamed("ingest_ts", "timestamp")
            delivery.deliver_errors(bad, join_path(errors, f"batch={batch_id}"), mode="overwrite")
        finally:
            decoded.unpersist()

    drain(envelope.writeStream.foreachBatch(_convert).option("checkpointLocation", checkpoint))


def format_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health messages converted to Parquet with a registered table's schema."""
    root = run_folder(spark, "format_conversion")
    table = declare_heart_rate_table(spark, join_path(root, "heartrate"))
    convert_health_stream(spark, message_stream(spark, source_dir), table, join_path(root, "heartrate"),
                          join_path(root, "errors"), checkpoint_folder(spark, "format_conversion"))
    return read_converted(spark, join_path(root, "heartrate"))


def read_converted(spark: SparkSession, out: str, schema: StructType = HEART_RATE) -> DataFrame:
    """The rows that :func:`convert_health_stream` has landed."""
    return spark.read.schema(schema).parquet(join_path(out, "batch=*")).select(*schema.names)


def heart_rate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route health topics to a Parquet table, then count records per user and rate type."""
    root = run_folder(spark, "heart_rate_summary")
    table = declare_heart_rate_table(spark, join_path(root, "heartrate"))
    convert_health_stream(spark, message_stream(spark, source_dir), table, join_path(root, "heartrate"),
                          join_path(root, "errors"), checkpoint_folder(spark, "heart_rate_summary"))
    return aggregates.heart_rate_counts(read_converted(spark, join_path(root, "heartrate")))

