"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "feedvault") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none gets a fresh local folder, set as its checkpoint
    folder so later calls share it; on a cluster the setting is required, as every store,
    staging folder and stream checkpoint must survive the loss of any one machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="feedvault-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def store_root_for(spark: SparkSession, feed_dir: str) -> str:
    """The store that replays the feed at ``feed_dir``, under the shared work folder."""
    name = feed_dir.rstrip("/") if "://" in feed_dir else os.path.abspath(feed_dir)
    key = hashlib.sha1(name.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/stores/{key}"


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared work folder and read back, so that Spark knows its true size."""
    folder = f"{work_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
