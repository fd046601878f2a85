"""Build the datasets exported to the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    floor,
    hour,
    median,
    pi,
    to_date,
)

from hazelake.dashboard.positions import get_latest_positions
from hazelake.dashboard.scope import Scope
from hazelake.functions.air_quality import classify_pm25, exceed_day_aggs, exceeds
from hazelake.functions.time import weekday_name
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations
from hazelake.operators.ranking import top_n_rows
from hazelake.serving.views import compute_daily_means

TOP_LOCATIONS = 12
SNAPSHOT_ROWS = 5000

_RANKING_PRECISION = 1e-9


def build_timeseries(windows: DataFrame) -> DataFrame:
    """Return windows with an air-quality category and calendar columns from `window_start`."""
    return windows.select(
        *WINDOW_KEY,
        "pm25_avg",
        "samples",
        classify_pm25("pm25_avg").alias("category"),
        hour("window_start").alias("hour"),
        weekday_name("window_start").alias("dow"),
        to_date("window_start").alias("date"),
    )


def build_top_timeseries(scope: Scope, max_locations: int = TOP_LOCATIONS) -> DataFrame:
    """Build time series for the locations with the most in-scope windows; lower ids win ties."""
    window_counts = drop_null_locations(scope.windows).groupBy("location_id").count()
    top_locations = window_counts.orderBy(desc("count"), "location_id").limit(
        max_locations
    )
    return build_timeseries(
        scope.windows.join(top_locations, "location_id", "left_semi")
    )


def build_daily_exceedance(scope: Scope) -> DataFrame:
    """Compute daily means with 0/1 exceedance flags. `intervals` counts samples, not windows."""
    flags = {
        "exceed_epa_35": exceeds("pm25_daily_avg", "EPA").cast("int"),
        "exceed_who_15": exceeds("pm25_daily_avg", "WHO").cast("int"),
    }
    return (
        compute_daily_means(scope.windows)
        .withColumnRenamed("samples", "intervals")
        .withColumns(flags)
    )


def latest_map(scope: Scope, silver: DataFrame) -> DataFrame:
    """Return each location's latest position and median PM2.5 over the last 24 hours of data.

    The median is null without recent data. Each location has at most 97 windows, so the exact
    median is computed directly.
    """
    medians = (
        drop_null_locations(scope.last_24_hours())
        .groupBy("location_id")
        .agg(
            median("pm25_avg").alias("pm25_avg"),
            F.max("window_start").alias("latest_window"),
        )
    )
    marks = get_latest_positions(silver).join(medians, "location_id", "left")
    return marks.withColumn("category", classify_pm25("pm25_avg"))


def build_leaderboard(scope: Scope) -> DataFrame:
    """Compute exceedance days and mean PM2.5 per location over the last 30 days of data."""
    return (
        compute_daily_means(scope.last_30_days())
        .groupBy("location_id")
        .agg(
            *exceed_day_aggs(),
            avg("pm25_daily_avg").alias("avg_pm25"),
            count("*").alias("days"),
        )
    )


def mean_level_sort_order() -> list[Column]:
    """Return sort keys for descending mean PM2.5, breaking ties by ascending location id.

    Floating-point summation order varies between runs, so equal means can differ in their last
    digits. Quantizing them makes the ranking deterministic. The bucket boundaries are offset by
    an irrational number because a mean of decimals can fall exactly on a rounding boundary.
    """
    return [
        floor(col("avg_pm25") / _RANKING_PRECISION + pi()).desc(),
        asc("location_id"),
    ]


def leaderboard_sort_order() -> list[Column]:
    """Return the leaderboard sort keys: most WHO exceedance days first, then highest mean."""
    return [desc("who_exceed_days"), *mean_level_sort_order()]


def build_latest_snapshot(gold: DataFrame, max_rows: int = SNAPSHOT_ROWS) -> DataFrame:
    """Return the latest gold windows, numbered chronologically by `row_no`."""
    sort_cols = ["window_start", "location_id"]
    return top_n_rows(
        gold, [desc(name) for name in sort_cols], max_rows, "row_no", sort_cols
    )
