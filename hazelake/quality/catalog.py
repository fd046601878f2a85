"""Sensor and location metadata checks: catalog mismatches, shared sensors and position history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from hazelake.functions.geo import great_circle_km
from hazelake.lake.gold import drop_null_locations
from hazelake.operators.graphs import with_connected_components
from hazelake.operators.joins import null_safe_join
from hazelake.operators.runs import summarise_runs
from hazelake.sources.scratch import materialize

MOVE_THRESHOLD_KM = 0.5

_SENSOR_LOCATION_KEY = ["sensor_id", "location_id"]


def find_catalog_mismatches(
    readings: DataFrame, sensors: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find sensor-location pairs that are missing from or inconsistent with the catalog.

    Pairs are validated first, so distinct messages are counted only for the mismatches.
    """
    catalog_sensors = sensors.select(
        col("id").alias("sensor_id"),
        col("parent_location_id").alias("listed_location_id"),
    )
    catalog_locations = locations.select(
        col("id").alias("location_id"), lit(1).alias("listed")
    )
    mismatch_type = (
        when(isnull("listed_location_id"), "unknown_sensor")
        .when(isnull("location_id"), "no_location")
        .when(isnull("listed"), "unknown_location")
        .when(col("location_id") != col("listed_location_id"), "other_location")
    )
    sensor_readings = readings.filter("sensor_id IS NOT NULL")
    mismatches = materialize(
        sensor_readings.select(_SENSOR_LOCATION_KEY)
        .distinct()
        .join(catalog_sensors, "sensor_id", "left")
        .join(catalog_locations, "location_id", "left")
        .select(
            *_SENSOR_LOCATION_KEY, mismatch_type.alias("problem"), "listed_location_id"
        )
        .filter("problem IS NOT NULL")
    )
    grouped = null_safe_join(sensor_readings, mismatches, _SENSOR_LOCATION_KEY).groupBy(
        mismatches.columns
    )
    return grouped.agg(count_distinct("message_id").alias("messages"))


def group_linked_locations(readings: DataFrame) -> DataFrame:
    """Group locations into connected components linked by shared sensors.

    Each sensor links its locations to the one with the lowest ID rather than linking every pair.
    """
    pairs = materialize(
        drop_null_locations(readings).select(_SENSOR_LOCATION_KEY).distinct()
    )
    min_locations = (
        pairs.dropna().groupBy("sensor_id").agg(F.min("location_id").alias("a"))
    )
    edges = null_safe_join(
        pairs.withColumnRenamed("location_id", "b"), min_locations, ["sensor_id"]
    )
    sensor_counts = min_locations.groupBy(col("a").alias("location_id")).count()
    vertices = (
        pairs.select("location_id")
        .distinct()
        .join(sensor_counts, "location_id", "left")
    )
    components = with_connected_components(vertices, "location_id", edges, "group_id")
    group_stats = components.groupBy("group_id").agg(
        count("*").alias("group_locations"),
        zeroifnull(F.sum("count")).alias("group_sensors"),
    )
    return null_safe_join(
        components.select("location_id", "group_id"), group_stats, ["group_id"]
    )


def build_position_history(
    silver: DataFrame, threshold_km: float = MOVE_THRESHOLD_KM
) -> DataFrame:
    """Build SCD Type 2 position history per location; a move over `threshold_km` adds a version."""

    def has_moved(prev: Column, curr: Column) -> Column:
        return (
            great_circle_km(prev["lat"], prev["lon"], curr["lat"], curr["lon"])
            > threshold_km
        )

    runs = summarise_runs(
        drop_null_locations(silver), "location_id", "ts_ts", ["lat", "lon"], has_moved
    )
    versions = runs.select(
        "location_id",
        col("run_no").alias("version_no"),
        "first.lat",
        "first.lon",
        col("first.ts_ts").alias("valid_from"),
        col("rows").alias("readings"),
    )
    # Mobile sensors add about one version per reading, too many for a per-location window function.
    next_versions = versions.select(
        "location_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, ["location_id", "version_no"], "left").select(
        "location_id", "version_no", "lat", "lon", "valid_from", "valid_to", "readings"
    )
