"""Store each location's latest position so that exports avoid a full scan of silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, to_date

from hazelake.lake.gold import drop_null_locations
from hazelake.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from hazelake.sources.table import (
    LOCATION_BUCKETS,
    Table,
    by_location_bucket,
    collect_partition_values,
)

POSITIONS_SCHEMA = build_schema(
    location_id=LONG, lat=DOUBLE, lon=DOUBLE, ts_ts=TIMESTAMP
)


def positions_table(
    spark: SparkSession, path: str, num_buckets: int = LOCATION_BUCKETS
) -> Table:
    """Return the positions table at `path`, which the map export can use in place of silver."""
    return Table(spark, path, POSITIONS_SCHEMA, by_location_bucket(num_buckets))


def latest_position_aggs() -> list[Column]:
    """Return the `lat`, `lon` and `last_seen` aggregates for a location's cleaned readings."""
    return [
        max_by("lat", "ts_ts").alias("lat"),
        max_by("lon", "ts_ts").alias("lon"),
        F.max("ts_ts").alias("last_seen"),
    ]


def get_latest_positions(silver: DataFrame) -> DataFrame:
    """Return each location's latest position and timestamp, regardless of pollutant or age."""
    return (
        drop_null_locations(silver).groupBy("location_id").agg(*latest_position_aggs())
    )


def position_rows(silver: DataFrame) -> DataFrame:
    """Return the latest positions with silver's column names, for use as map export input."""
    return get_latest_positions(silver).withColumnRenamed("last_seen", "ts_ts")


def rebuild_positions(table: Table, silver: DataFrame) -> None:
    """Overwrite the table with the latest positions in `silver`."""
    table.replace(position_rows(silver))


def update_positions(table: Table, silver: Table, merged_batch: DataFrame) -> None:
    """Update positions incrementally from the silver date partitions that `merged_batch` affected."""
    table.recover()
    if dates := collect_partition_values(merged_batch):
        unaffected_positions = table.read().filter(~to_date("ts_ts").isin(dates))
        readings = silver.read(dates).select(POSITIONS_SCHEMA.names)
        rebuild_positions(table, unaffected_positions.unionByName(readings))
