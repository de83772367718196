"""Spark session settings and the shared folder where jobs write their tables.

Jobs that append history, write rule catalogs or keep streaming state need a
folder every executor can reach. The library takes it from the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for checkpoints),
so the same setting serves ``DataFrame.checkpoint()`` and our own tables.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_STORE_CONF = "spark.tableaudit.store"


def build_session(master: str = "local[8]", app: str = "tableaudit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins from measured sizes (broadcasting only sides that turn
    out small), coalesces shuffle partitions and splits skewed partitions.
    Timestamps are read and printed in UTC. A local session shuffles into 8 parts
    unless told otherwise; a cluster keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a private folder of its own; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tableaudit-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (history, catalogs, exports)."""
    path = spark.conf.get(_STORE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/tableaudit-store"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, not yet existing folder path under the store root."""
    return f"{store_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, prefix: str) -> DataFrame:
    """The same rows, written under the store root and read again, so later steps don't compute them anew."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
