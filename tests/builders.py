"""Test data builders and helpers for collecting results."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazelake import schemas
from hazelake.lake.bronze import conform_to_bronze, parse_messages
from hazelake.lake.gold import conform_to_gold

START = datetime.datetime(2025, 8, 1, tzinfo=datetime.UTC)
HOUR = 60
DAY = 24 * HOUR


def timestamp_at(minute: float) -> datetime.datetime:
    """Return the timestamp `minute` minutes after midnight UTC on Friday, 1 August 2025."""
    return START + datetime.timedelta(minutes=minute)


def date_at(day_offset: int) -> datetime.date:
    """Return the date `day_offset` days after 1 August 2025."""
    return timestamp_at(day_offset * DAY).date()


def make_df(spark, schema: StructType | str, records) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def values(df: DataFrame, column) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def sort_rows(records) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by `rows`."""
    return sorted(records, key=lambda row: [(cell is not None, cell) for cell in row])


def make_reading(minute=0, value=10.0, location=1, ingested=0, **overrides) -> dict:
    """Build a valid PM2.5 reading, then apply any field overrides."""
    return {
        "source": "airfeed",
        "parameter_id": 2,
        "sensor_id": 1,
        "location_id": location,
        "value": value,
        "lat": 10.0,
        "lon": 20.0,
        "ts": timestamp_at(minute).isoformat().replace("+00:00", "Z"),
        "ingested_at": timestamp_at(ingested).isoformat(timespec="microseconds"),
    } | overrides


def make_measurements(spark, *readings: dict) -> DataFrame:
    """Build an archive DataFrame. Missing message IDs default to the row's 1-based position."""
    records = [
        {"message_id": message_id} | row for message_id, row in enumerate(readings, 1)
    ]
    return make_df(spark, schemas.MEASUREMENTS_SCHEMA, records)


def bronze(spark, *readings: dict) -> DataFrame:
    """Build a bronze DataFrame of readings ingested from the archive."""
    return conform_to_bronze(make_measurements(spark, *readings))


def make_messages(spark, *payloads, first_id=1, appended=0) -> DataFrame:
    """Build topic messages, serializing dicts as JSON and leaving other payloads unchanged."""
    serialized = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    records = [
        (message_id, 0, timestamp_at(appended), payload)
        for message_id, payload in enumerate(serialized, first_id)
    ]
    return make_df(spark, schemas.TOPIC_MESSAGES_SCHEMA, records)


def make_bronze_batch(spark, *readings: dict, first_id=1000) -> DataFrame:
    """Build a bronze DataFrame of readings ingested from the topic."""
    return parse_messages(make_messages(spark, *readings, first_id=first_id))


def gold(spark, *windows: tuple) -> DataFrame:
    """Build single-sample gold windows from (location, minute, mean) tuples."""
    schema = "location_id long, window_start timestamp, pm25_avg double, samples long"
    records = [
        (location, timestamp_at(minute), mean, 1) for location, minute, mean in windows
    ]
    return conform_to_gold(make_df(spark, schema, records))


def make_coordinates(lat, lon) -> dict:
    """Build coordinates in the format used by API listings and pages."""
    return {"latitude": lat, "longitude": lon}


def locations(spark, *records: dict) -> DataFrame:
    """Build a location listing. Locations report PM2.5 by default."""
    return make_df(
        spark,
        schemas.API_LOCATIONS_SCHEMA,
        [{"parameter_ids": [2]} | row for row in records],
    )


def make_sensors(spark, *records: dict) -> DataFrame:
    """Build a sensor listing. Sensors measure PM2.5 at location 1 by default."""
    defaults = {"parent_location_id": 1, "parameter_id": 2}
    return make_df(
        spark, schemas.API_SENSORS_SCHEMA, [defaults | row for row in records]
    )


def make_live_record(minute=0, value=10.0, location=1, **overrides) -> dict:
    """Build one result record for a polled page."""
    return {
        "datetime": {"utc": make_reading(minute)["ts"]},
        "value": value,
        "coordinates": make_coordinates(10.0, 20.0),
        "sensorsId": 1,
        "locationsId": location,
    } | overrides


def make_history_record(minute=0, value=10.0, **overrides) -> dict:
    """Build one result record for a history page."""
    return {
        "parameters_id": 2,
        "value": value,
        "datetime": {"utc": make_reading(minute)["ts"]},
    } | overrides


def make_page(*records, link=None, **overrides) -> dict:
    """Build an API response page for either feed, with `link` as the next page's URL."""
    body = json.dumps({"results": records, "links": {"next": link}})
    request = {
        "parameter_id": 2,
        "page_no": 1,
        "sensor_id": 1,
        "fetched_at": timestamp_at(0),
    }
    return request | {"http_status": 200, "body": body} | overrides


def latest_pages(spark, *pages: dict) -> DataFrame:
    """Build a DataFrame of polled pages with IDs starting at 1."""
    return make_df(spark, schemas.LATEST_PAGES_SCHEMA, _with_page_ids(pages))


def history_pages(spark, *pages: dict) -> DataFrame:
    """Build a DataFrame of history pages with IDs starting at 1."""
    return make_df(spark, schemas.HISTORY_PAGES_SCHEMA, _with_page_ids(pages))


def list_parquet_files(folder: str) -> set[Path]:
    """Recursively list the Parquet files under `folder`."""
    return set(Path(folder).rglob("*.parquet"))


def corrupt_parquet_files(folder: str) -> None:
    """Overwrite the Parquet files under `folder` with invalid bytes so that reads fail."""
    assert list_parquet_files(folder)
    for file in list_parquet_files(folder):
        file.write_bytes(b"no Parquet file any more")


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return df.repartition(2).filter("assert_true(rand() > 1) IS NULL")


def read_csv_lines(folder: str) -> list[str]:
    """Read the lines of a CSV export in part-file order, keeping only the first header."""
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(Path(folder).glob("*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def _with_page_ids(pages) -> list[dict]:
    return [{"page_id": page_id} | page for page_id, page in enumerate(pages, 1)]
