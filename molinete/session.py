"""Spark session setup tuned for these jobs. The settings do not affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Ridership compresses about 30x, so 1 MB of Parquet is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # For the same reason, Spark would underestimate table sizes and broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Saves each executor the seconds spent building the ICU case mapping tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master and resources to `spark-submit`.

    `settings`, cluster config and command-line options take precedence over the defaults.
    """
    # Recording the Python call site of every column expression slows down plan building.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName(app_name).config(map=dict(settings or {})).getOrCreate()
    for name, value in (DEFAULTS | _local_defaults(spark)).items():
        set_default(spark, name, value)
    return spark


def set_default(spark: SparkSession, name: str, value: str) -> None:
    """Set a session config value unless it is already set.

    The value is never reverted, since another thread may be about to run a plan that relies on it.
    """
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless explicitly disabled.

    Otherwise shuffle files fill executor disks until garbage collection triggers their removal.
    Best suited to jobs that store each result, since rerunning a plan repeats its shuffles.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    set_default(spark, _SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults. More tasks than cores add overhead, mainly to streaming state."""
    if not spark.sparkContext.master.startswith("local"):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
