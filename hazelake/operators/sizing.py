"""Partition sizing that scales the task count with the input, keeping task size bounded.

Spark uses the same number of shuffle partitions regardless of data size, and each task sorts its
whole partition. These settings are session-wide, so they also affect the session's other threads
while a block runs. They never change results.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Compressed bytes. Each limit holds up to about a million readings.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def scan_tasks(rows: DataFrame) -> int:
    """Count the size-bounded tasks needed to scan `rows`. Runs no job unless the plan shuffles."""
    with _temporary_conf(rows.sparkSession, _get_task_sizes(rows.sparkSession)):
        return rows.select().rdd.getNumPartitions()


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit scan and shuffle partition sizes for the jobs run inside the block.

    Shuffles have at least one partition for each task that scans the `inputs`, and adaptive
    execution coalesces the small ones. Smaller limits already set on the session are preserved.
    """
    num_tasks = sum(map(scan_tasks, inputs))
    with ExitStack() as stack:
        # A streaming micro-batch has a different session from the table it is merged into.
        for spark in {df.sparkSession for df in inputs}:
            partition_conf = {
                _INITIAL_PARTITIONS_CONF: max(num_tasks, _get_shuffle_partitions(spark))
            }
            stack.enter_context(
                _temporary_conf(spark, _get_task_sizes(spark) | partition_conf)
            )
        yield


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_task_sizes(spark: SparkSession) -> dict[str, int]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in TASK_BYTES.items()
    }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
