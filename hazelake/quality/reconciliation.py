"""Reconciliation checks for data loss and discrepancies between layers and outputs."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    struct,
    when,
)

from hazelake.dashboard.scope import Scope, build_dashboard_scope
from hazelake.functions.air_quality import PM25, exceeds, is_pm25
from hazelake.functions.time import WINDOW_MINUTES, seconds_between
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations, with_window_start
from hazelake.lake.silver import READING_KEY, VERSION_COLUMNS, filter_valid_readings
from hazelake.serving.views import compute_daily_means, filter_exceedance_period

# The trend sheet requires at least one day's worth of windows per location.
TREND_MINIMUM_WINDOWS = 96


def find_pm25_lost_to_dedup(bronze: DataFrame) -> DataFrame:
    """Count PM2.5 readings per location superseded in silver by a different or null pollutant."""
    latest_parameter = F.max(struct(*VERSION_COLUMNS, "parameter_id"))["parameter_id"]
    pm25_keys = (
        drop_null_locations(filter_valid_readings(bronze))
        .groupBy(*READING_KEY)
        .agg(
            bool_or(is_pm25()).alias("has_pm25"),
            latest_parameter.alias("winning_parameter"),
        )
        .filter("has_pm25")
    )
    loss_counts = pm25_keys.groupBy("location_id").agg(
        count("*").alias("pm25_instants"),
        count_if(col("winning_parameter") != PM25).alias("lost_to_other"),
        count_if(isnull("winning_parameter")).alias("lost_to_unknown"),
    )
    total_lost = col("lost_to_other") + col("lost_to_unknown")
    return loss_counts.withColumn("lost_share", total_lost / col("pm25_instants"))


def compare_unfiltered_and_pm25_gold(silver: DataFrame) -> DataFrame:
    """Compare all-pollutant and PM2.5-only window aggregates for each location."""
    windows = (
        with_window_start(drop_null_locations(silver))
        .groupBy(*WINDOW_KEY)
        .agg(
            avg("value").alias("plain"),
            avg(when(is_pm25(), col("value"))).alias("gated"),
            count_if(is_pm25()).between(1, count("*") - 1).alias("mixed"),
        )
    )
    return windows.groupBy("location_id").agg(
        count("plain").alias("plain_windows"),
        count("gated").alias("gated_windows"),
        count_if("mixed").alias("mixed_windows"),
        avg("plain").alias("plain_mean"),
        avg("gated").alias("gated_mean"),
    )


def reconcile_view_with_export(
    gold: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Compare each location's 30-day counts in the serving view and the exported leaderboard.

    The view looks back from `as_of` and includes every window; the export looks back from the
    latest data and excludes implausible means.
    """

    def count_days(daily: DataFrame, prefix: str) -> DataFrame:
        return daily.groupBy("location_id").agg(
            count("*").alias(f"{prefix}_days"),
            count_if(exceeds("pm25_daily_avg", "WHO")).alias(f"{prefix}_who_days"),
        )

    view_counts = count_days(
        filter_exceedance_period(compute_daily_means(gold), as_of), "view"
    )
    exported = build_dashboard_scope(gold, lookback_days=None).last_30_days()
    counts_match = expr(
        "view_days <=> export_days AND view_who_days <=> export_who_days"
    )
    return view_counts.join(
        count_days(compute_daily_means(exported), "export"), "location_id", "full"
    ).select(
        "location_id",
        "view_days",
        "export_days",
        "view_who_days",
        "export_who_days",
        counts_match.alias("agrees"),
    )


def compute_window_coverage(scope: Scope) -> DataFrame:
    """Compute each location's coverage between its first and last in-scope windows."""
    min_start = F.min("window_start")
    max_start = F.max("window_start")
    window_count = count("*")
    expected_count = seconds_between(min_start, max_start) / (WINDOW_MINUTES * 60) + 1
    return (
        drop_null_locations(scope.windows)
        .groupBy("location_id")
        .agg(
            window_count.alias("windows"),
            F.sum("samples").alias("total_samples"),
            count_distinct("event_date").alias("days"),
            min_start.alias("first_window"),
            max_start.alias("last_window"),
            (window_count / expected_count).alias("coverage"),
            (window_count >= TREND_MINIMUM_WINDOWS).alias("has_minimum"),
        )
    )
