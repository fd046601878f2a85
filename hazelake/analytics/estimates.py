"""Approximate aggregates from mergeable, bounded-size sketches, for very large archives.

Distinct counts use theta sketches. These retain the smallest id hashes, so they are exact up to
their capacity and unaffected by row order or duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from hazelake.collectors.listings import with_country
from hazelake.functions.air_quality import is_pm25
from hazelake.functions.time import month_start
from hazelake.lake.gold import drop_null_locations
from hazelake.lake.silver import filter_valid_readings
from hazelake.schemas import BINARY, DATE, STRING, build_schema
from hazelake.sources.table import Table, by_month

TRAILING_DAYS = 30

# A sketch keeps up to 2**14 hashes, or 128 KiB, for a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

SENSOR_SKETCH_SCHEMA = build_schema(country=STRING, date=DATE, sensors=BINARY)


def estimate_active_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct location and sensor counts per day, per month and overall.

    Readings are sketched once at daily grain; coarser grains merge the daily sketches.
    """
    daily_sketches = (
        drop_null_locations(filter_valid_readings(bronze))
        .groupBy("event_date")
        .agg(
            _sketch_agg("location_id").alias("locations"),
            _sketch_agg("sensor_id").alias("sensors"),
        )
    )
    period_starts = {
        "day": col("event_date"),
        "month": month_start("event_date"),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            theta_sketch_estimate(_sketch_union_agg("locations")).alias(
                "active_locations"
            ),
            theta_sketch_estimate(_sketch_union_agg("sensors")).alias("active_sensors"),
        )
    )


def write_sensor_sketches(bronze: DataFrame, locations: DataFrame, path: str) -> Table:
    """Overwrite the table at `path` with one sketch of active sensors per country and date."""
    readings = drop_null_locations(filter_valid_readings(bronze)).filter(
        "sensor_id IS NOT NULL"
    )
    sensor_dates = readings.select(
        "location_id", "sensor_id", col("event_date").alias("date")
    )
    sketches = (
        with_country(sensor_dates.distinct(), locations)
        .groupBy("country", "date")
        .agg(_sketch_agg("sensor_id").alias("sensors"))
    )
    table = Table(bronze.sparkSession, path, SENSOR_SKETCH_SCHEMA, by_month("date"))
    table.overwrite(sketches)
    return table


def estimate_trailing_sensor_counts(
    sketches: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct sensors per country over `[date - days, date]` for each sketch date."""
    trailing_window = (
        Window.partitionBy("country").orderBy(unix_date("date")).rangeBetween(-days, 0)
    )
    sensor_count = theta_sketch_estimate(
        _sketch_union_agg("sensors").over(trailing_window)
    )
    return sketches.select("country", "date", sensor_count.alias(f"sensors_{days}d"))


def estimate_monthly_quantiles(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of PM2.5 readings by country and month."""
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_country(drop_null_locations(silver).filter(is_pm25()), locations)
        .groupBy("country", month_start("event_date").alias("month"))
        .agg(
            count("*").alias("readings"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _sketch_agg(column: str) -> Column:
    return theta_sketch_agg(column, SKETCH_LG_NOM_ENTRIES)


def _sketch_union_agg(column: str) -> Column:
    return theta_union_agg(column, SKETCH_LG_NOM_ENTRIES)
