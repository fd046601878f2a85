"""Gap detection for the archive, so that backfills request only the missing dates."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
)

from hazelake.collectors.listings import Selection, select_sensors
from hazelake.lake.silver import filter_valid_readings


def find_missing_periods(
    bronze: DataFrame,
    sensors: DataFrame,
    locations: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    selection: Selection = Selection(),
) -> DataFrame:
    """Find date ranges in `[start_date, end_date]` with no valid readings, per selected sensor.

    Each sensor gets sentinel dates one day before and one day after the range, so leading and
    trailing gaps, and sensors with no readings at all, need no special handling.
    """
    selected_sensors = select_sensors(sensors, locations, selection)
    observed_dates = (
        filter_valid_readings(bronze)
        .filter(col("event_date").between(start_date, end_date))
        .select("sensor_id", "event_date")
        .distinct()
        .join(selected_sensors, "sensor_id", "left_semi")
    )
    sentinel_dates = array(date_sub(lit(start_date), 1), date_add(lit(end_date), 1))
    dates = observed_dates.unionByName(
        selected_sensors.select(
            "sensor_id", explode(sentinel_dates).alias("event_date")
        )
    )
    next_date = lead("event_date").over(
        Window.partitionBy("sensor_id").orderBy("event_date")
    )
    return dates.select(
        "sensor_id",
        date_add("event_date", 1).alias("first_date"),
        date_sub(next_date, 1).alias("last_date"),
        (datediff(next_date, "event_date") - 1).alias("days"),
    ).filter("days > 0")
