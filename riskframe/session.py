"""Session helpers: a local session for tools and tests, and the shared folder for
written tables, checkpoints and saved models.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented. When the
setting is absent the session's warehouse folder is used, which is where Spark
itself writes managed tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "riskframe", **conf) -> SparkSession:
    """A local session sized for tests and single-machine runs (UI off, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables this library writes: ``spark.checkpoint.dir`` if the session
    names one, else the SparkContext's checkpoint folder. Local sessions may do without and
    use the warehouse folder; on a cluster that is an error, as the folder may not be shared."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = spark.conf.get("spark.sql.warehouse.dir")
    if conf_dir.startswith("file:"):
        conf_dir = conf_dir[len("file:"):]
        while conf_dir.startswith("//"):
            conf_dir = conf_dir[1:]
    return conf_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and MLlib checkpointing use the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = os.path.join(shared_dir(spark), "riskframe-checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "riskframe", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that later steps don't
    compute it again."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
