"""Restatements of published daily averages caused by late-arriving and corrected readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct, to_date, when

from hazelake.functions.air_quality import DAILY_LIMITS, exceeds, pm25_value
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations, with_window_start
from hazelake.lake.silver import READING_KEY, VERSION_COLUMNS, filter_valid_readings

_STATES = ("first", "final")


def compute_daily_restatements(bronze: DataFrame) -> DataFrame:
    """Compare daily means as of the next midnight with final values, and flag exceedance changes.

    A single pass over bronze selects both versions of each reading and averages each separately.
    """
    version = struct(*VERSION_COLUMNS, pm25_value().alias("level"))
    is_on_time = to_date("ingested_at_ts") <= F.col("event_date")
    deduplicated = (
        drop_null_locations(filter_valid_readings(bronze))
        .groupBy(*READING_KEY)
        .agg(
            F.max(when(is_on_time, version))["level"].alias("first"),
            F.max(version)["level"].alias("final"),
        )
    )
    windows = (
        with_window_start(deduplicated)
        .groupBy(*WINDOW_KEY)
        .agg(*[col for s in _STATES for col in _metric_columns(s, avg(s), count(s))])
    )
    daily_aggs = [
        col
        for s in _STATES
        for col in _metric_columns(s, avg(f"{s}_avg"), F.sum(f"{s}_samples"))
    ]
    return (
        windows.groupBy("location_id", to_date("window_start").alias("date"))
        .agg(*daily_aggs)
        .filter("first_samples + final_samples > 0")
        .withColumns(
            {
                f"{name.lower()}_changed": _exceedance_changed(name)
                for name in DAILY_LIMITS
            }
        )
    )


def _metric_columns(state: str, mean: Column, samples: Column) -> list[Column]:
    return [mean.alias(f"{state}_avg"), samples.alias(f"{state}_samples")]


def _exceedance_changed(threshold: str) -> Column:
    first, final = (
        exceeds(f"{state}_avg", threshold).eqNullSafe(True) for state in _STATES
    )
    return first != final
