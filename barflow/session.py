"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every barflow job assumes: UTC wall clock for naive bar times,
# adaptive execution for runtime re-planning and skew handling.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Joins keyed by (series, block, sub-bucket) may reuse the bars' existing
    # (series, block) partitioning instead of shuffling the large side again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Surrogate chunks carry whole-series arrays; cap Arrow batches by bytes so
    # a Python worker never holds more than this per batch, whatever the length.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings barflow needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("barflow")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset: it gets a fresh local folder. On a
    cluster that is an error, since executors don't see each other's folders.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="barflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for an intermediate table; Spark creates it when it writes there."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path, for the few things that Spark's readers and writers don't do."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where one table feeds many branches: the plan that follows reads the
    stored rows instead of repeating (and re-optimising) the whole lineage,
    and a lost executor recomputes nothing upstream. The checkpointed table
    keeps its partitioning, so joins on the same keys do not shuffle it again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
