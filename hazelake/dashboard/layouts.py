"""Schemas and typed readers for the dashboard's exported files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from hazelake.lake.gold import GOLD_SCHEMA
from hazelake.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from hazelake.sources.csv_files import read_csv

_WINDOW_SCHEMA = build_schema(
    location_id=LONG, window_start=TIMESTAMP, pm25_avg=DOUBLE, samples=LONG
)

EXPORT_SCHEMAS = {
    "ts_15min": build_schema(
        _WINDOW_SCHEMA, category=STRING, hour=INT, dow=STRING, date=DATE
    ),
    "daily": build_schema(
        location_id=LONG,
        date=DATE,
        pm25_daily_avg=DOUBLE,
        intervals=LONG,
        exceed_epa_35=INT,
        exceed_who_15=INT,
    ),
    "latest_map": build_schema(
        location_id=LONG,
        lat=DOUBLE,
        lon=DOUBLE,
        last_seen=TIMESTAMP,
        pm25_avg=DOUBLE,
        latest_window=TIMESTAMP,
        category=STRING,
    ),
    "exceedance_30d": build_schema(
        location_id=LONG,
        who_exceed_days=LONG,
        epa_exceed_days=LONG,
        avg_pm25=DOUBLE,
        days=LONG,
    ),
    "snapshot": GOLD_SCHEMA,
}

# Schema of time-series files exported before the category and calendar columns were added.
LEGACY_TIMESERIES_SCHEMA = build_schema(build_schema(event_date=DATE), _WINDOW_SCHEMA)


def read_export(
    spark: SparkSession, export_dir: str, name: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the export `name` with its schema, regardless of the file's column order."""
    return read_csv(
        spark, [f"{export_dir}/{name}"], EXPORT_SCHEMAS[name], required_cols
    )


def read_timeseries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read time-series files with the legacy or current schema into one typed DataFrame."""
    df = read_csv(
        spark,
        paths,
        build_schema(_WINDOW_SCHEMA, category=STRING, date=DATE, event_date=DATE),
    )
    return df.withColumn("date", coalesce("date", "event_date")).drop("event_date")
