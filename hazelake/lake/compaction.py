"""Compaction of the small files that repeated appends leave in bronze."""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    spark_partition_id,
)

from hazelake.operators.joins import null_safe_join
from hazelake.operators.keys import IntegrityError
from hazelake.sources import files
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 64 * 2**20


def compact_bronze(
    bronze: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact date partitions that fit into fewer files and return per-partition statistics.

    Existing files are replaced only after the staged row counts match for every partition.
    Any interrupted write from a previous run is completed first.
    """
    if not bronze.exists():
        raise FileNotFoundError(f"there is no bronze table at {bronze.path}")
    if files.exists(bronze.spark, f"{bronze.path}/_spark_metadata"):
        raise ValueError(
            f"{bronze.path} belongs to a stream, whose file log must stay valid"
        )
    bronze.recover()
    files_needed = ceil(col("bytes") / target_file_bytes)
    stats_before = materialize(
        _file_statistics(bronze).withColumn("files_needed", files_needed)
    )
    _rewrite_partitions(bronze, stats_before.filter("files_needed < files_before"))
    return null_safe_join(
        _compute_partition_stats(bronze), stats_before, ["event_date"]
    ).select(
        "event_date",
        "row_count",
        "messages",
        "first_message_id",
        "last_message_id",
        "files_before",
        "files_after",
    )


def _rewrite_partitions(bronze: Table, fragmented_partitions: DataFrame) -> None:
    expected_counts = dict(fragmented_partitions.select("event_date", "rows").collect())

    def check_row_counts(staged: DataFrame) -> None:
        if dict(staged.groupBy("event_date").count().collect()) != expected_counts:
            raise IntegrityError(
                f"compacting {bronze.path} would change its row counts"
            )

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        with_partition_id = df.withColumn("source_part", spark_partition_id())
        with_file_counts = null_safe_join(
            with_partition_id, fragmented_partitions, ["event_date"]
        )
        file_index = pmod("source_part", "files_needed")
        return with_file_counts.repartition("event_date", file_index).select(df.columns)

    if dates := list(expected_counts):
        target_table = dataclasses.replace(
            bronze, distribute=repartition_for_compaction
        )
        target_table.replace(bronze.read(dates), dates, check_row_counts)
    log.info("compacted %d dates of %s", len(dates), bronze.path)


def _file_statistics(bronze: Table) -> DataFrame:
    df = bronze.read().select(
        "event_date", "_metadata.file_name", "_metadata.file_size"
    )
    per_file = df.groupBy(df.columns).agg(count("*").alias("rows"))
    return per_file.groupBy("event_date").agg(
        F.sum("rows").alias("rows"),
        count("*").alias("files_before"),
        F.sum("file_size").alias("bytes"),
    )


def _compute_partition_stats(bronze: Table) -> DataFrame:
    df = bronze.read().select("event_date", "message_id", "_metadata.file_name")
    return df.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("message_id").alias("messages"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        count_distinct("file_name").alias("files_after"),
    )
