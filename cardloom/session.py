"""SparkSession setup for command-line runs. The jobs themselves work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only for keys that are not already set in the cluster configuration.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when a lookup's partitions fit this limit, to avoid sorting the wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Sketch aggregations have a few thousand groups, which should not trigger the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the Spark UI disabled. ``settings`` override the ``spark-submit`` configuration."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
