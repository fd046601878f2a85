"""Spatial PM2.5 analyses: grid aggregation, neighbour comparison and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from hazelake.collectors.listings import extract_location_positions
from hazelake.functions.air_quality import exceeds, is_pm25
from hazelake.functions.geo import has_valid_coordinates
from hazelake.lake.gold import drop_null_locations
from hazelake.operators.joins import null_safe_join
from hazelake.operators.proximity import with_neighbour_median, with_regions
from hazelake.serving.views import DAY_KEY
from hazelake.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 10.0


def aggregate_daily_grid(silver: DataFrame) -> DataFrame:
    """Aggregate daily PM2.5 into one-degree grid cells, weighting locations equally."""
    per_location = (
        drop_null_locations(silver)
        .filter(is_pm25() & has_valid_coordinates())
        .groupBy(
            floor("lat").cast("int").alias("cell_lat"),
            floor("lon").cast("int").alias("cell_lon"),
            col("event_date").alias("date"),
            "location_id",
        )
        .agg(avg("value").alias("level"), count("*").alias("readings"))
    )
    return per_location.groupBy("cell_lat", "cell_lon", "date").agg(
        count("*").alias("locations"),
        F.sum("readings").alias("readings"),
        avg("level").alias("pm25_mean"),
        F.max("level").alias("pm25_max"),
    )


def compare_with_neighbours(
    daily: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return each daily mean with the count and exact median of neighbours within `radius_km`."""
    geolocated = daily.select(*DAY_KEY, "pm25_daily_avg").join(
        _get_valid_positions(locations), "location_id"
    )
    return with_neighbour_median(
        geolocated, "pm25_daily_avg", radius_km, scope=["date"]
    ).drop("lat", "lon")


def find_hotspots(
    daily: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group each day's WHO exceedances into connected components, linked within `radius_km`."""
    exceedances = daily.filter(exceeds("pm25_daily_avg", "WHO")).join(
        _get_valid_positions(locations), "location_id"
    )
    members = with_regions(
        materialize(exceedances), "location_id", radius_km, "region_id", scope=["date"]
    )
    region_keys = ["date", "region_id"]
    region_stats = members.groupBy(region_keys).agg(
        count("*").alias("region_size"), avg("pm25_daily_avg").alias("region_pm25")
    )
    return null_safe_join(
        members.select("date", "location_id", "region_id"), region_stats, region_keys
    )


def _get_valid_positions(locations: DataFrame) -> DataFrame:
    return (
        extract_location_positions(locations)
        .filter(has_valid_coordinates())
        .select("location_id", "lat", "lon")
    )
