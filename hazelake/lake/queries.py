"""Run the lake jobs on a dataset directory, writing their tables to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hazelake.lake import bronze, gold, silver
from hazelake.lake.inputs import (
    load_archive_bronze,
    load_archive_silver,
    materialise_archive_silver,
    load_topic_bronze,
)
from hazelake.lake.retraction import retract_sensors
from hazelake.operators.joins import lookup_join
from hazelake.sources.dataset import read_input
from hazelake.sources.scratch import scratch_path


def silver_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with the latest valid reading for each location and timestamp."""
    return (
        materialise_archive_silver(spark, data_dir)
        .read()
        .select(bronze.DATED_READING_SCHEMA.names)
    )


def silver_dedup_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings by location, timestamp, sensor and pollutant."""
    return silver.clean_readings_by_sensor(load_archive_bronze(spark, data_dir))


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into silver and return all rows with their merge outcome."""
    silver_table = materialise_archive_silver(spark, data_dir)
    merge_results = silver.merge_into_silver(
        silver_table, load_topic_bronze(spark, data_dir)
    )
    outcomes = merge_results.select(*silver.READING_KEY, "outcome")
    return lookup_join(silver_table.read(), outcomes, silver.READING_KEY).select(
        "location_id",
        "ts_ts",
        "message_id",
        "sensor_id",
        "parameter_id",
        "value",
        coalesce("outcome", lit("kept")).alias("outcome"),
    )


def readings_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-08-15T00:00:00Z",
    end: str = "2025-08-15T00:00:00Z",
) -> DataFrame:
    """Return the clean readings in a time range, numbered chronologically per sensor."""
    return silver.scan_time_range(load_archive_silver(spark, data_dir), start, end)


def gold_simple_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unpartitioned gold table of 15-minute averages across all pollutants."""
    return gold.build_plain_gold(
        load_archive_silver(spark, data_dir), scratch_path(spark, "gold")
    )


def gold_pm25_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of 15-minute PM2.5 averages per location, partitioned by date."""
    return gold.build_gold(
        load_archive_silver(spark, data_dir), scratch_path(spark, "gold")
    ).read()


def gold_multi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly and daily PM2.5 averages."""
    return gold.aggregate_multi_resolution_windows(
        load_archive_silver(spark, data_dir), [5, 60, 1440]
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the archive, then refresh the partitions affected by topic messages."""
    silver_table = materialise_archive_silver(spark, data_dir)
    gold_table = gold.build_gold(silver_table.read(), scratch_path(spark, "gold"))
    merged_batch = silver.merge_into_silver(
        silver_table, load_topic_bronze(spark, data_dir)
    )
    gold.update_gold(gold_table, silver_table, merged_batch)
    return gold_table.read()


def sensor_retraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract sensors not in `api_sensors` from silver and gold and return the changed windows."""
    silver_table = materialise_archive_silver(spark, data_dir)
    bronze_df = load_archive_bronze(spark, data_dir)
    gold_table = gold.build_gold(silver_table.read(), scratch_path(spark, "gold"))
    observed_sensors = (
        read_input(spark, data_dir, "measurements").select("sensor_id").distinct()
    )
    unknown_sensors = observed_sensors.subtract(
        read_input(spark, data_dir, "api_sensors").select("id")
    )
    return retract_sensors(bronze_df, silver_table, gold_table, unknown_sensors)
