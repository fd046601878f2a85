"""Per-location time-series analyses of windowed and daily averages.

These use window functions partitioned by location. Gold holds at most 96 windows per location
per day, so partition size does not grow with the number of raw readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    min_by,
    size,
    sort_array,
    stddev_pop,
    struct,
    unix_seconds,
)

from hazelake.dashboard.scope import DISPLAY_RANGE
from hazelake.functions.air_quality import (
    CATEGORY_CEILINGS,
    classify_pm25,
    explode_thresholds,
)
from hazelake.functions.time import DAY_SECONDS, WINDOW_MINUTES, minutes_interval
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations
from hazelake.operators.runs import number_runs

EPISODE_LEVEL = CATEGORY_CEILINGS["Moderate"]
EPISODE_GAP_MINUTES = 180

CLIP_SIGMAS = 3
CLIP_ITERATIONS = 10

# Prevents floating-point error from clipping a constant series.
_CLIP_TOLERANCE = 1e-6


def find_exceedance_streaks(daily: DataFrame) -> DataFrame:
    """Find streaks of consecutive calendar days above each limit. A missing day ends a streak."""
    keys = ["location_id", "threshold"]
    exceedances = daily.select("*", explode_thresholds()).filter(
        col("pm25_daily_avg") > col("limit")
    )
    runs = number_runs(
        exceedances,
        keys,
        "date",
        [],
        lambda prev, curr: datediff(curr["date"], prev["date"]) > 1,
    )
    return (
        runs.groupBy(*keys, "run_no")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            avg("pm25_daily_avg").alias("pm25_mean"),
            F.max("pm25_daily_avg").alias("pm25_peak"),
        )
        .drop("run_no")
    )


def find_episodes(
    windows: DataFrame,
    threshold: float = EPISODE_LEVEL,
    max_gap_minutes: int = EPISODE_GAP_MINUTES,
) -> DataFrame:
    """Find runs of windows at or above `threshold`, split at gaps over `max_gap_minutes`."""

    def starts_new_run(prev: Column, curr: Column) -> Column:
        exceeds_max_gap = curr["window_start"] > prev[
            "window_start"
        ] + minutes_interval(max_gap_minutes)
        return (prev["pm25_avg"] < threshold) | exceeds_max_gap

    earliest_peak = min_by("window_start", struct(-col("pm25_avg"), "window_start"))
    return (
        number_runs(
            drop_null_locations(windows),
            ["location_id"],
            "window_start",
            ["pm25_avg"],
            starts_new_run,
        )
        .filter(col("pm25_avg") >= threshold)
        .groupBy("location_id", "run_no")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + minutes_interval(WINDOW_MINUTES)).alias(
                "episode_end"
            ),
            count("*").alias("windows"),
            avg("pm25_avg").alias("pm25_mean"),
            F.max("pm25_avg").alias("pm25_peak"),
            earliest_peak.alias("peak_window"),
        )
        .drop("run_no")
    )


def compute_rolling_medians(windows: DataFrame) -> DataFrame:
    """Compute the map's rolling 24-hour median and category over windows in `DISPLAY_RANGE`."""
    trailing_24h = (
        Window.partitionBy("location_id")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-DAY_SECONDS, 0)
    )
    valid_windows = drop_null_locations(windows).filter(
        col("pm25_avg").between(*DISPLAY_RANGE)
    )
    with_frame = valid_windows.withColumn(
        "frame", sort_array(collect_list("pm25_avg").over(trailing_24h))
    )
    medians = with_frame.select(
        *WINDOW_KEY,
        size("frame").cast("long").alias("windows"),
        expr(
            "(frame[int((size(frame) - 1) / 2)] + frame[int(size(frame) / 2)]) / 2"
        ).alias("median_24h"),
    )
    return medians.withColumn("category", classify_pm25("median_24h"))


def compute_sigma_clipped_baselines(
    windows: DataFrame, sigmas: float = CLIP_SIGMAS, iterations: int = CLIP_ITERATIONS
) -> DataFrame:
    """Compute each location's baseline PM2.5 by iterative sigma clipping.

    All iterations partition by location, so they share a single shuffle. Once an iteration
    removes no outliers, the result has converged and the remaining iterations are no-ops.
    """
    by_location = Window.partitionBy("location_id")
    deviation = F.abs(col("level") - avg("level").over(by_location))
    is_outlier = (
        deviation > sigmas * stddev_pop("level").over(by_location) + _CLIP_TOLERANCE
    )
    levels = drop_null_locations(windows).selectExpr(
        "location_id", "pm25_avg AS level", "0 AS removed_in"
    )
    for iteration in range(1, iterations + 1):
        levels = levels.withColumn("outlier", is_outlier).selectExpr(
            "location_id",
            "if(outlier, NULL, level) AS level",
            f"if(outlier, {iteration}, removed_in) AS removed_in",
        )
    return levels.groupBy("location_id").agg(
        F.max("removed_in").alias("rounds"),
        count("level").alias("kept"),
        count_if(isnull("level")).alias("removed"),
        avg("level").alias("baseline"),
        F.max("level").alias("kept_max"),
    )
