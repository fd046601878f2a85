"""Load bronze, silver and gold query inputs from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from hazelake.lake.bronze import conform_to_bronze, parse_messages
from hazelake.lake.gold import (
    WINDOW_KEY,
    conform_to_gold,
    pm25_aggs,
    pm25_windows,
    with_window_start,
)
from hazelake.lake.silver import build_silver, clean_readings
from hazelake.sources.dataset import input_path, read_input
from hazelake.sources.scratch import materialize, scratch_path
from hazelake.sources.table import Table


def load_archive_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full `measurements` archive as bronze rows."""
    return conform_to_bronze(read_input(spark, data_dir, "measurements"))


def load_archive_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's validated, deduplicated readings."""
    return clean_readings(load_archive_bronze(spark, data_dir))


def load_archive_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into 15-minute PM2.5 windows."""
    return pm25_windows(load_archive_silver(spark, data_dir))


def load_topic_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of `topic_messages` as a single batch of bronze rows."""
    return parse_messages(read_input(spark, data_dir, "topic_messages"))


def materialise_archive_silver(spark: SparkSession, data_dir: str) -> Table:
    """Build a new silver table in scratch space from the dataset's archive."""
    archive_path = input_path(data_dir, "measurements")
    return build_silver(spark, [archive_path], scratch_path(spark, "silver"))


def load_gold_and_positions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the archive's PM2.5 windows and the dashboard's silver inputs in a single pass.

    The silver inputs are the latest coordinates and latest ingestion time in each window.
    """
    timestamp_aggs = [F.max(name).alias(name) for name in ("ts_ts", "ingested_at_ts")]
    position_aggs = [max_by(name, "ts_ts").alias(name) for name in ("lat", "lon")]
    readings = with_window_start(load_archive_silver(spark, data_dir))
    windows = materialize(
        readings.groupBy(*WINDOW_KEY).agg(*pm25_aggs(), *timestamp_aggs, *position_aggs)
    )
    positions = windows.select("location_id", "ts_ts", "ingested_at_ts", "lat", "lon")
    return conform_to_gold(windows.filter("samples > 0")), positions
