"""Session helpers: UTC time, shared work folders and source tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Interpret zone-less text and derive calendar fields in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and written intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only a local session without that setting gets a
    fresh folder of its own, which is then recorded in the session so that
    later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share; "
                "lakefeed keeps checkpoints and landed tables there"
            )
        root = tempfile.mkdtemp(prefix="lakefeed-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if hasattr(spark.sparkContext, "getCheckpointDir") and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def join_path(root: str, *parts: str) -> str:
    """Join folder names with exactly one separator between them."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return join_path(shared_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch scan over the cluster's cores before per-row heavy work.

    A large input already arrives in many splits and is returned unchanged.
    A small one -- a single file with one row group is one task -- is
    redistributed round-robin, so decoding and parsing use every core.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakefeed`` importable in Python workers (for data sources and UDFs).

    The package is zipped once per application and added with ``addPyFile``,
    which distributes it to every executor.  Installing the package on the
    cluster makes this a no-op in effect.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="lakefeed-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "lakefeed"), "zip", os.path.dirname(package_dir), "lakefeed")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def lake_folder(spark: SparkSession, job: str, source: str) -> str:
    """The job's stable output folder for one source under the shared root.

    Reruns on the same source replace what the previous run published; jobs
    over different sources never share a folder.
    """
    import hashlib

    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(shared_root(spark), "lake", job, tag)
