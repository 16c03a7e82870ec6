"""A SparkSession configured the way these jobs expect.

Settings that matter at scale:

- UTC session time zone: dates of instants (checkout day, request month) are UTC days.
- Adaptive execution with skew-join splitting and partition coalescing: a key
  holding a large share of the rows is split at run time, and small shuffles
  are merged into fewer tasks.
- ``spark.sql.shuffle.partitions`` sized to the data: roughly shuffle bytes
  divided by 128-256 MB.  Adaptive execution coalesces downwards, so err high.
- ``spark.sql.files.maxPartitionBytes`` of 256 MB keeps scan tasks few but
  small enough to fit executor memory.
- Stream state in RocksDB: the ids of all carts and receipts ever seen stay on the
  executors' disks, and a batch touches only its own.
- ``spark.checkpoint.dir`` must point at storage every executor shares; jobs
  write their tables, models and stream checkpoints beneath it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shelfcast", shuffle_partitions: int | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS`, then ``overrides`` (dots as in Spark keys)."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(overrides)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
