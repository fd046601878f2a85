"""Spark session configuration shared by the jobs."""

from pyspark.sql import SparkSession

# Settings that Spark reads only when the session starts.
_STARTUP_CONF = {
    # A multi-stage run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a restarted stream reuse the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONF = {
    # Tasks sort their input splits, and readings take over 10x their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Scaled with maxPartitionBytes so that small files are still packed into one task.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the legacy INT96 encoding, this one has statistics for skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce cached plans so that writing them does not produce extra small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep the last value of a duplicate JSON key instead of failing to parse the message.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    app_name: str = "hazelake", settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONF | (settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for any unset tuning settings.

    All dates, windows and timestamp strings without an offset are in UTC, so the time zone is the
    only setting that is always enforced. All readers in `hazelake.sources` call this.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_defaults(spark, _DEFAULT_CONF | _get_local_mode_defaults(spark))
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that balance even small scans, shuffles and listings across local cores."""
    if not is_local_mode(spark):
        return {}
    parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    return {
        "spark.sql.shuffle.partitions": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    }
