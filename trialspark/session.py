"""A Spark session configured for the registry jobs.

Adaptive execution re-plans joins and partition counts at run time and
splits skewed join partitions; the RocksDB state store keeps streaming
state (one entry per record digest or counted key) off the JVM heap.
Cluster deployments pass their own master and shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
    # No web server by default; pass {"spark.ui.enabled": "true"} to get one.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "trialspark",
    master: str | None = None,
    shared_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the registry jobs' settings.

    ``shared_dir`` becomes ``spark.checkpoint.dir``, the folder every
    executor can reach where jobs write intermediate tables and stream state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shared_dir:
        builder = builder.config("spark.checkpoint.dir", shared_dir)
    spark = builder.getOrCreate()
    if shared_dir:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return spark
