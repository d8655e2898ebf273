"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from measured
# sizes (broadcasting only a side that is proven small) and splits skewed
# shuffle partitions; UTC keeps displayed times equal to the stored ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized by adaptive execution from measured data:
    # start with many and let it coalesce to about this size each.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (the upsert's per-key summary) in RocksDB, off-heap and
    # spilled to local disk, checkpointed with the stream.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints cut lineage within a run; remove each when it is unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages reach ~150 KB each: 1,000 rows per Arrow batch keeps a Python
    # worker's batch near 150 MB instead of 1.5 GB at the default 10,000.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hoopline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of input on ``cores``.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each so a
    task's data fits in executor memory; adaptive execution starts from that
    many shuffle partitions (at least two per core) and coalesces small ones.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }
