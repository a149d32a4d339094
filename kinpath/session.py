"""Recommended Spark session configuration for kinpath jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs run the same plans repeatedly, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Starting a streaming query clones the session. Isolated clones would recompile all their code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep streaming state off-heap and checkpoint only the keys changed by each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "kinpath") -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)
