"""Compute the metrics displayed on the dashboard's sheets.

Inputs are the dashboard assets, either freshly computed or read back from their exports.
Functions with a `by` argument compute their result per group, for example per watchlist.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    month,
    zeroifnull,
)

from hazelake.dashboard.assets import mean_level_sort_order, build_leaderboard
from hazelake.dashboard.scope import Scope
from hazelake.functions.air_quality import (
    DAILY_LIMITS,
    explode_thresholds,
    exceed_days_column,
)
from hazelake.functions.time import week_start, weekday_name
from hazelake.operators.joins import salted_join
from hazelake.operators.ordered import quantile, rank_values
from hazelake.operators.ranking import top_n_per_key, top_n_rows

ROLLING_POINTS = 8
MAX_ROLLING_POINTS = 32
SHEET_LOCATIONS = 25


def filter_by_locations(df: DataFrame, location_ids: Iterable[int]) -> DataFrame:
    """Apply a sheet's location filter."""
    return df.filter(col("location_id").isin(list(location_ids)))


def join_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Join each row to every watchlist (`list_id`) that contains its location."""
    memberships = watchlists.select("list_id", "location_id").distinct()
    return salted_join(df, memberships, ["location_id"])


def with_rolling_mean(
    series: DataFrame, value_col: str, k: int = ROLLING_POINTS, by: Sequence[str] = ()
) -> DataFrame:
    """Add `rolling_pm25`, the mean of `value_col` over the last `k` rows, and row count `points`.

    The frame is row-based, not time-based. A series has one row per window start, so a year is
    at most 35,041 rows regardless of the number of underlying readings and locations.
    """
    if k not in range(1, MAX_ROLLING_POINTS + 1):
        raise ValueError(
            f"k must be a whole number from 1 to {MAX_ROLLING_POINTS}, not {k}"
        )
    window_spec = Window.partitionBy(*by).orderBy("window_start").rowsBetween(1 - k, 0)
    return series.withColumns(
        {
            "rolling_pm25": avg(value_col).over(window_spec),
            "points": count("*").over(window_spec).cast("int"),
        }
    )


def build_trend(
    windows: DataFrame, k: int = ROLLING_POINTS, by: Sequence[str] = ()
) -> DataFrame:
    """Average PM2.5 across locations per window start and add a `k`-point rolling mean."""
    window_means = windows.groupBy(*by, "window_start").agg(
        count("*").alias("locations"), avg("pm25_avg").alias("pm25_mean")
    )
    return with_rolling_mean(window_means, "pm25_mean", k, by).drop("points")


def build_calendar(
    daily: DataFrame, first_weekday: str = "sunday", by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean daily PM2.5 by weekday (Sunday = 1) and the month in which the week starts.

    The sheet sorts by `weekday_sort_key`, the weekday index summed over that weekday's input rows.
    """
    daily_totals = daily.groupBy(*by, "date").agg(
        count("*").alias("locations"), F.sum("pm25_daily_avg").alias("total")
    )
    cells = daily_totals.groupBy(
        *by,
        dayofweek("date").alias("weekday_index"),
        month(week_start("date", first_weekday)).alias("month"),
        weekday_name("date").alias("weekday"),
    ).agg(
        F.sum("locations").alias("location_days"),
        (F.sum("total") / F.sum("locations")).alias("pm25_mean"),
    )
    weekday_total = F.sum("location_days").over(
        Window.partitionBy(*by, "weekday_index")
    )
    return cells.withColumn("weekday_sort_key", col("weekday_index") * weekday_total)


def build_category_marks(latest_map: DataFrame) -> DataFrame:
    """Build one map mark per location and category, placed by coordinates and sized by PM2.5."""
    return latest_map.groupBy("location_id", "category").agg(
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
        F.sum("pm25_avg").alias("pm25_avg"),
    )


def build_threshold_marks(
    latest_map: DataFrame, thresholds: Iterable[str] = DAILY_LIMITS
) -> DataFrame:
    """Flag whether each map location exceeds each threshold; null if it has no recent data."""
    return latest_map.select("*", explode_thresholds(thresholds)).select(
        "location_id",
        "threshold",
        "lat",
        "lon",
        col("pm25_avg").alias("pm25_median"),
        (col("pm25_avg") > col("limit")).alias("over_limit"),
    )


def rank_most_polluted(
    leaderboard: DataFrame,
    thresholds: Iterable[str] = DAILY_LIMITS,
    n: int = SHEET_LOCATIONS,
) -> DataFrame:
    """Return the top `n` locations by mean PM2.5, with their exceedance days per threshold.

    `sheet_row` is the display order, which is by descending location id.
    """
    top_locations = top_n_rows(
        _filter_positive_pm25(leaderboard),
        mean_level_sort_order(),
        n,
        "sheet_row",
        [desc("location_id")],
    )
    exceedance_cols = [col(exceed_days_column(name)).alias(name) for name in thresholds]
    unpivoted = top_locations.unpivot(
        ["location_id", "avg_pm25", "sheet_row"],
        exceedance_cols,
        "threshold",
        "exceed_days",
    )
    return unpivoted.select(
        "threshold", "location_id", "avg_pm25", "exceed_days", "sheet_row"
    )


def rank_most_polluted_by_group(
    leaderboard: DataFrame, by: Sequence[str], n: int = SHEET_LOCATIONS
) -> DataFrame:
    """Return the top `n` locations by mean PM2.5 in each group, with their rank as `place`."""
    top_locations = top_n_per_key(
        _filter_positive_pm25(leaderboard), by, mean_level_sort_order(), n, "place"
    )
    return top_locations.select(
        *by, "location_id", "place", "avg_pm25", "who_exceed_days"
    )


def compute_kpis(scope: Scope, silver: DataFrame) -> DataFrame:
    """Return the KPIs as exactly one row. For empty input, counts are 0 and other values null."""
    activity = silver.agg(
        count_distinct("location_id").alias("active_locations"),
        F.max("ingested_at_ts").alias("last_ingest"),
    )
    recent_windows = scope.last_24_hours().select(
        "location_id", "window_start", "pm25_avg"
    )
    median_24h = rank_values(recent_windows, [], "pm25_avg").agg(
        quantile("pm25_avg", 0.5).alias("median_24h")
    )
    exceedance_cols = [exceed_days_column(threshold) for threshold in DAILY_LIMITS]
    exceedance_totals = build_leaderboard(scope).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in exceedance_cols]
    )
    partial_kpis = activity.unionByName(
        median_24h, allowMissingColumns=True
    ).unionByName(exceedance_totals, allowMissingColumns=True)
    kpi_cols = ["active_locations", "median_24h", *exceedance_cols, "last_ingest"]
    return partial_kpis.agg(*[F.max(name).alias(name) for name in kpi_cols])


def _filter_positive_pm25(leaderboard: DataFrame) -> DataFrame:
    return leaderboard.filter("avg_pm25 > 0")
