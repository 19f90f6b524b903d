"""Spark session setup and helpers for checkpointing to a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

GROUPED_ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# None of these settings affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("obsgrid")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


@contextmanager
def override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Override a Spark setting for jobs run inside the `with` block. The setting must not affect results."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Falls back to the SparkContext's checkpoint directory. If neither is set, a local session gets a
    temporary directory and any other session raises RuntimeError.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="obsgrid-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/obsgrid/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back, for state carried between loop iterations.

    A regular checkpoint inherits the plan's size estimate, which every join multiplies. In a loop the estimate
    soon grows to millions of digits and query planning stalls. A Parquet table's estimate is its file size.
    """
    spark = df.sparkSession
    df.write.parquet(path := make_unique_path(spark, "pass"))
    return spark.read.schema(df.schema).parquet(path)


def get_default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to group or sort a narrow DataFrame with low memory use per task.

    Spark sizes scan tasks by compressed bytes and does not add shuffle partitions as the row count grows.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-df.count() // GROUPED_ROWS_PER_TASK),
    )
