"""Backfill collector that enriches per-sensor history pages with listing metadata."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from hazelake.collectors.listings import Selection, select_locations, select_sensors
from hazelake.collectors.pages import get_latest_valid_pages, explode_page_records
from hazelake.collectors.publishing import COLLECTED_COLUMNS, FEED_NAME
from hazelake.functions.parsing import finite_or_null, evaluate_once, string_or_null
from hazelake.functions.time import format_iso_timestamp, parse_iso_timestamp
from hazelake.operators.ordered import with_running_total
from hazelake.schemas import DOUBLE, INT, VARIANT, build_schema

BACKFILL_DAYS = 365

HISTORY_RECORD_SCHEMA = build_schema(
    parameters_id=INT,
    value=DOUBLE,
    datetime=build_schema(utc=VARIANT, local=VARIANT),
    date=VARIANT,
)

# Candidate timestamp fields, in order of precedence.
_TIME_FIELDS = ("datetime.utc", "datetime.local", "date")


def extract_history_records(pages: DataFrame) -> DataFrame:
    """Explode pages parsed with `HISTORY_RECORD_SCHEMA` and add timestamps `ts` and `ts_ts`."""
    ts_candidates = [
        nullif(string_or_null(col(f"record.{name}")), lit("")) for name in _TIME_FIELDS
    ]
    return (
        explode_page_records(pages)
        .withColumn("ts", evaluate_once(coalesce(*ts_candidates)))
        .withColumn("ts_ts", evaluate_once(parse_iso_timestamp("ts")))
    )


def extract_history_readings(
    history_pages: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    start: str | None = None,
    end: str | None = None,
    selection: Selection = Selection(),
    source: str = FEED_NAME,
) -> DataFrame:
    """Extract the selected sensors' readings between `start` and `end`, inclusive.

    Both bounds are ISO-8601 strings. `end` defaults to now and `start` to 365 days before `end`.
    Refetched pages are deduplicated. Pages are filtered by sensor before parsing, and joined to
    the listings before the explode, which greatly increases the row count.
    """
    end_ts = lit(end or datetime.now(UTC).isoformat()).cast("timestamp")
    start_ts = (
        lit(start).cast("timestamp")
        if start
        else end_ts - timedelta(days=BACKFILL_DAYS)
    )
    sensor_metadata = select_sensors(sensors, locations, selection).select(
        "sensor_id", col("stated_location_id").alias("location_id"), "lat", "lon"
    )
    valid_pages = get_latest_valid_pages(
        _filter_by_sensors(history_pages, sensor_metadata), HISTORY_RECORD_SCHEMA
    )
    pages = valid_pages.join(sensor_metadata, "sensor_id", "left")
    reading_cols = {
        "source": lit(source),
        "parameter_id": col("record.parameters_id"),
        "value": finite_or_null("record.value"),
    }
    return (
        extract_history_records(
            pages.withColumn("ingested_at", format_iso_timestamp("fetched_at"))
        )
        .filter(col("ts_ts").between(start_ts, end_ts))
        .withColumns(reading_cols)
        .select(COLLECTED_COLUMNS)
    )


def compute_backfill_progress(
    history_pages: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Count sensors and fetched records per selected location, with a running record total."""
    selected_sensors = select_sensors(sensors, locations, selection)
    pages = get_latest_valid_pages(_filter_by_sensors(history_pages, selected_sensors))
    record_counts = pages.groupBy("sensor_id").agg(F.sum("records").alias("records"))
    location_totals = (
        selected_sensors.join(record_counts, "sensor_id", "left")
        .groupBy("location_id")
        .agg(count("*").alias("sensors"), F.sum("records").alias("records"))
    )
    selected_locations = select_locations(locations, selection).select("location_id")
    progress = selected_locations.join(location_totals, "location_id", "left").fillna(
        0, ["sensors", "records"]
    )
    return with_running_total(
        progress, [], ["location_id"], "records", "cumulative_records"
    )


def _filter_by_sensors(pages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Filter pages to the given sensors with a semi join.

    An inner join could broadcast the pages, whose size on disk understates their size in memory.
    """
    return pages.join(sensors, "sensor_id", "left_semi")
