"""Helpers for creating a SparkSession and reading its configuration. The jobs also run in any other session."""

import re

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression would double the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Local tasks are short, so zeroing large memory pages would take a significant share of their runtime.
    "spark.buffer.pageSize": "2m",
}


def build_session(name: str, cores: int | None = None, **settings: str) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, or in local mode if ``cores`` is given."""
    builder = SparkSession.builder.appName(name).config(map=_DEFAULT_SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
