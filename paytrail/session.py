"""Session settings and the shared working folder of the payment job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the job relies on: UTC times, ANSI semantics and adaptive execution
# (runtime broadcast, partition coalescing and skewed-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Packed event rows grow about eightfold in a sort: smaller splits keep it in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "paytrail") -> SparkSession:
    """A local session with the job's settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the job relies on to an existing session."""
    for k, v in JOB_CONF.items():
        if k.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(k, v)


def command_session() -> SparkSession:
    """The session for a command: that of the cluster when spark-submit started it, else a local one."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return local_session()
    spark = SparkSession.builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="paytrail-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame into a new folder and read it back. Later steps read
    the files, so a lost executor costs no earlier work."""
    return overwritten(df, run_folder(df.sparkSession, name))


def overwritten(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result over what its place held and read it back.
    Ids and hashes are most of its volume; zstd packs them far better than the default."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that one task of a shuffle by :func:`dealt` gets, about.
ROWS_PER_TASK = 100_000


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Shuffle ``df``, which has about ``rows`` rows, by columns. The number of
    tasks follows from the rows: packed bytes, by which Spark would join small
    parts, say little about the memory that sorting or grouping them takes."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *by)


def matching(spark: SparkSession, pattern: str) -> list:
    """Status of the files and folders that a path or pattern names, also in a store that only Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or [])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, also in a store that only Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)
