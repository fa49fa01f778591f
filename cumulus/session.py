"""Session helpers: the clock, the shared work folder and a default session."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession


def today(spark: SparkSession) -> dt.date:
    """Today's date in the session time zone, as `current_date()` sees it."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return dt.datetime.now(ZoneInfo(zone)).date()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's `spark.checkpoint.dir`. Only a local session with
    none configured gets a fresh private folder, so tests run anywhere;
    a cluster session without the setting is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cumulus-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's tables under the shared folder.

    It is the same in every application, so stored tables and stream progress
    outlive a restart; Spark's own checkpoints get a new folder each time.
    """
    own = checkpoint_dir(spark)
    return "/".join([(spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/"), "cumulus", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at `path`."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def local_session(app: str = "cumulus", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_partitions))
            .getOrCreate())
