"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "fleetlens") -> SparkSession:
    """A local session with the settings the library expects: UTC, AQE, Arrow and no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state, as the cluster names it.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory); the
    library never invents a machine-local folder, so an unset setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder of the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows in one
    job (an eager checkpoint computes them twice: once to count, once to save), and
    later reads prune columns. The folder outlives the call because the returned
    DataFrame reads it; it is removed when the application ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    df.write.parquet(f"{folder}/rows")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(f"{folder}/rows")
