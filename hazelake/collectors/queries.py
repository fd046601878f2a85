"""Entry points that run the collectors and their reports on a dataset directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelake.collectors import feeds, history, listings
from hazelake.collectors.cursors import resolve_cursor_chains
from hazelake.collectors.gaps import find_missing_periods
from hazelake.collectors.listings import BoundingBox, Selection
from hazelake.collectors.live import extract_live_readings
from hazelake.collectors.publishing import publish
from hazelake.lake.inputs import load_archive_bronze
from hazelake.sources.dataset import read_input, read_inputs
from hazelake.sources.scratch import scratch_path
from hazelake.sources.topic import FolderTopic

BACKFILL_START = "2024-09-05T00:00:00Z"
BACKFILL_END = "2025-09-05T00:00:00Z"


def live_collector_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the readings from the polled pages."""
    readings = extract_live_readings(read_input(spark, data_dir, "latest_pages"))
    return publish(readings, FolderTopic(spark, scratch_path(spark, "topic"))).readings


def history_backfill_publish(
    spark: SparkSession,
    data_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    selection: Selection = Selection(),
) -> DataFrame:
    """Publish and return the historical readings fetched for the selected sensors."""
    tables = read_inputs(
        spark, data_dir, "history_pages", "api_sensors", "api_locations"
    )
    readings = history.extract_history_readings(*tables, start, end, selection)
    return publish(readings, FolderTopic(spark, scratch_path(spark, "topic"))).readings


def backfill_target_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a rate-limited backfill of up to 250 PM2.5 locations with up to 20 sensors each."""
    return listings.build_backfill_plan(
        *read_inputs(spark, data_dir, "api_sensors", "api_locations")
    )


def backfill_gap_plan(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2024, 9, 1),
    last: datetime.date = datetime.date(2025, 8, 31),
) -> DataFrame:
    """Find each PM2.5 sensor's date ranges that are missing from the archive and need backfill."""
    tables = read_inputs(spark, data_dir, "api_sensors", "api_locations")
    return find_missing_periods(
        load_archive_bronze(spark, data_dir), *tables, first, last
    )


def locations_in_area(
    spark: SparkSession,
    data_dir: str,
    country: str | None = "XA",
    box: BoundingBox | None = BoundingBox(west=10, south=10, east=35, north=25),
) -> DataFrame:
    """Return a country's PM2.5 locations within a bounding box, with their sensor counts."""
    tables = read_inputs(spark, data_dir, "api_sensors", "api_locations")
    locations = listings.locations_with_sensor_counts(
        *tables, Selection(country=country, box=box)
    )
    pm25_sensors = col("matching_sensors").alias("pm25_sensors")
    return locations.select(
        "location_id", "name", "lat", "lon", "sensors", pm25_sensors
    )


def backfill_progress_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history records fetched per PM2.5 location, with a running total."""
    tables = read_inputs(
        spark, data_dir, "history_pages", "api_sensors", "api_locations"
    )
    return history.compute_backfill_progress(*tables)


def backfill_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's backfill completion status and resume cursor."""
    return resolve_cursor_chains(read_input(spark, data_dir, "history_pages"))


def feeds_union_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and overlap of the live and history feeds per sensor."""
    return feeds.compute_feed_overlap(
        *read_inputs(spark, data_dir, "latest_pages", "history_pages")
    )


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collectors' API request outcomes by hour."""
    return feeds.audit_fetches(
        *read_inputs(spark, data_dir, "latest_pages", "history_pages")
    )
