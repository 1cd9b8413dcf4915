"""Session settings and shared scratch locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for naive timestamps,
# ANSI casts so strict typing fails loudly, and adaptive execution so shuffle
# partition counts and join strategies follow the data actually seen.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "emporium",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Master and number of shuffle partitions stay as submitted unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the SQL settings on an existing session (runtime-modifiable ones only)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.adaptive.enabled"):
        spark.conf.set(key, SESSION_SETTINGS[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, intermediate tables and streaming progress live here, so
    that any executor can read what another wrote and a lost executor costs
    only a recomputation. The setting is read from the session. Only a
    local-mode session (tests, a laptop) may leave it unset; one folder is
    then created and registered once. On a cluster a machine-local folder
    would be invisible to the other executors, so an unset setting is an
    error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        configured = tempfile.mkdtemp(prefix="emporium-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs accept the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on a local disk, HDFS, S3 or Google Cloud Storage."""
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(_as_uri(path))
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def _as_uri(path: str) -> str:
    """The path as a URI that pyarrow knows; Spark's names for S3 become ``s3``."""
    if path.startswith(("s3a://", "s3n://")):
        return "s3" + path[3:]
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + local_path(path)
    return "file://" + os.path.abspath(path)
