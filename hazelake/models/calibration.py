"""Linear calibration of sensors against a reference sensor at the same location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    least,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from hazelake.functions.air_quality import is_pm25
from hazelake.functions.time import floor_time
from hazelake.lake.gold import drop_null_locations
from hazelake.lake.silver import READING_KEY, clean_readings
from hazelake.operators.ranking import first_per_key
from hazelake.sources.scratch import materialize

MIN_PAIRED_HOURS = 10

# The value range must exceed this threshold (in µg/m³), or the regression would only fit noise.
MIN_SPAN = 0.01


def fit_sensor_calibrations(bronze: DataFrame) -> DataFrame:
    """Fit a least-squares line mapping each PM2.5 sensor's hourly means to its reference sensor's.

    Each location's reference is the sensor with the most hours of data, so every hourly mean joins
    to at most one reference value. Uses bronze because silver is deduplicated to one sensor per
    location and timestamp.
    """
    pm25_readings = drop_null_locations(bronze).filter(
        is_pm25() & isnotnull("sensor_id")
    )
    hourly_means = materialize(
        clean_readings(pm25_readings, [*READING_KEY, "sensor_id"])
        .groupBy("location_id", "sensor_id", floor_time("ts_ts", 60).alias("hour"))
        .agg(avg("value").alias("x"))
    )
    sensor_key = ["location_id", "sensor_id"]
    coverage_order = [desc("count"), "sensor_id"]
    reference_sensors = first_per_key(
        hourly_means.groupBy(sensor_key).count(), ["location_id"], coverage_order
    )
    reference_means = hourly_means.join(
        reference_sensors, sensor_key, "left_semi"
    ).withColumnsRenamed({"sensor_id": "reference_sensor_id", "x": "y"})
    value_range = least(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    return (
        hourly_means.join(reference_means, ["location_id", "hour"])
        .filter("sensor_id != reference_sensor_id")
        .groupBy(*sensor_key, "reference_sensor_id")
        .agg(
            count("*").alias("hours"),
            regr_slope("y", "x").alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            regr_r2("y", "x").alias("r_squared"),
            value_range.alias("span"),
        )
        .filter((col("hours") >= MIN_PAIRED_HOURS) & (col("span") > MIN_SPAN))
        .drop("span")
    )
