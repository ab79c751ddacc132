"""Session helpers: a ready-made local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "holdnet") -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, durable folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs write their round state below it.  It must be on storage
    every executor can reach (HDFS, an object store, a shared mount).  Only a session
    that runs in one process may leave it unset; it gets a new temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if re.fullmatch(r"local(\[[^\[\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdnet-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative jobs need a shared folder for round state"
    )


def durable_root(spark: SparkSession) -> str:
    """Where tables and progress stay that later sessions look for.

    ``checkpoint_root`` is a folder of the running session; this one is the same for all of them.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf.rstrip("/") if conf else checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/holdnet/{name}-{uuid.uuid4().hex[:12]}"
