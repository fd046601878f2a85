"""Live collector for polled API pages containing each sensor's latest reading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazelake.collectors.pages import explode_page_records, parse_valid_pages
from hazelake.collectors.publishing import COLLECTED_COLUMNS, FEED_NAME
from hazelake.functions.parsing import finite_or_null, string_or_null
from hazelake.functions.time import format_iso_timestamp
from hazelake.schemas import COORDINATES_SCHEMA, DOUBLE, LONG, VARIANT, build_schema

LIVE_RECORD_SCHEMA = build_schema(
    sensorsId=LONG,
    locationsId=LONG,
    value=DOUBLE,
    coordinates=COORDINATES_SCHEMA,
    datetime=build_schema(utc=VARIANT),
)


def extract_live_readings(
    latest_pages: DataFrame, source: str = FEED_NAME
) -> DataFrame:
    """Extract readings from a batch or streaming DataFrame of polled pages.

    Records missing a timestamp string or a coordinate are dropped; the feed sends 0 for unknown
    coordinates. All other validation is left to the silver layer.
    """
    reading_cols = {
        "source": lit(source),
        "sensor_id": col("record.sensorsId"),
        "location_id": col("record.locationsId"),
        "value": finite_or_null("record.value"),
        "lat": finite_or_null("record.coordinates.latitude"),
        "lon": finite_or_null("record.coordinates.longitude"),
        "ts": string_or_null(col("record.datetime.utc")),
    }
    pages = parse_valid_pages(latest_pages, LIVE_RECORD_SCHEMA)
    return (
        explode_page_records(
            pages.withColumn("ingested_at", format_iso_timestamp("fetched_at"))
        )
        .withColumns(reading_cols)
        .filter("ts != '' AND lat != 0 AND lon != 0")
        .select(COLLECTED_COLUMNS)
    )
