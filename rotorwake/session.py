"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults apply only to keys that neither the cluster nor the caller has set.
SQL_DEFAULTS = {
    # The session time zone only affects how timestamps are displayed, never the results.
    "spark.sql.session.timeZone": "UTC",
    # Telemetry rows are narrow and compress well, so even a small shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has Parquet statistics, which let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
LOCAL_DEFAULTS = {
    # Without Hadoop's native library, the default manager spawns several processes for each file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
CLUSTER_DEFAULTS = {
    # The deduplication state for a fleet's recent events does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("rotorwake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    conf = spark.sparkContext.getConf()
    cores = spark.sparkContext.defaultParallelism
    defaults = (
        LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": str(cores)}
        if is_local(spark)
        else CLUSTER_DEFAULTS
    )
    for key, value in (SQL_DEFAULTS | defaults).items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
