"""Run the dashboard's exports and sheets on a dataset directory, writing to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazelake.dashboard import assets, exports, sheets
from hazelake.dashboard.layouts import read_export
from hazelake.dashboard.scope import load_archive_scope, build_dashboard_scope
from hazelake.dashboard.sheets import ROLLING_POINTS
from hazelake.dashboard.workbook import build_workbook
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations
from hazelake.lake.inputs import load_archive_gold, load_gold_and_positions
from hazelake.operators.ordered import number_in_file_order
from hazelake.sources.dataset import read_input
from hazelake.sources.scratch import materialize, scratch_path


def dashboard_assets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard exports and return their record and location counts."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    exported = exports.export_dashboard(gold, positions, scratch_path(spark, "exports"))
    return exports.build_inventory(exported)


def export_top_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 15-minute time series of the twelve locations with the most windows."""
    return exports.export_timeseries(
        load_archive_scope(spark, data_dir), scratch_path(spark, "exports")
    )


def export_daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last year's daily means with WHO and EPA exceedance flags."""
    return exports.export_daily(
        load_archive_scope(spark, data_dir), scratch_path(spark, "exports")
    )


def export_latest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each location's latest position and median PM2.5 over the last 24 hours of data."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    return exports.export_map(
        build_dashboard_scope(gold), positions, scratch_path(spark, "exports")
    )


def export_exceedance_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all locations ranked by their recent WHO exceedance days."""
    scope = load_archive_scope(spark, data_dir)
    leaderboard = exports.export_leaderboard(scope, scratch_path(spark, "exports"))
    return number_in_file_order(leaderboard, "place")


def export_newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest 5,000 gold windows, oldest first."""
    gold = materialize(load_archive_gold(spark, data_dir))
    return exports.export_snapshot(gold, scratch_path(spark, "exports")).windows


def dashboard_sheets_from_exports(
    spark: SparkSession,
    data_dir: str,
    k: int = ROLLING_POINTS,
    threshold: str = "WHO",
    locations: Sequence[int] | None = None,
) -> DataFrame:
    """Export the dashboard, then build its trend, calendar and leaderboard from the files alone."""
    export_dir = scratch_path(spark, "exports")
    exports.export_dashboard(*load_gold_and_positions(spark, data_dir), export_dir)
    return build_workbook(spark, export_dir, k, threshold, locations).marks()


def kpi_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: active locations, 24-hour median, exceedance days and last ingest time."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    return sheets.compute_kpis(build_dashboard_scope(gold), positions)


def map_category_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map sheet's marks, coloured by category, from the exported map file."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    export_dir = scratch_path(spark, "exports")
    exports.export_map(build_dashboard_scope(gold), positions, export_dir)
    return sheets.build_category_marks(read_export(spark, export_dir, "latest_map"))


def map_threshold_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each map location exceeds the WHO and EPA limits."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    return sheets.build_threshold_marks(
        assets.latest_map(build_dashboard_scope(gold), positions)
    )


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily PM2.5 by weekday and month."""
    return sheets.build_calendar(
        assets.build_daily_exceedance(load_archive_scope(spark, data_dir))
    )


def leaderboard_top_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most polluted locations of the last 30 days, with exceedance days per limit."""
    return sheets.rank_most_polluted(
        assets.build_leaderboard(load_archive_scope(spark, data_dir))
    )


def trend_rolling_mean(
    spark: SparkSession, data_dir: str, k: int = ROLLING_POINTS
) -> DataFrame:
    """Compute the trend across the exported locations with a `k`-point rolling mean."""
    return sheets.build_trend(
        assets.build_top_timeseries(load_archive_scope(spark, data_dir)), k
    )


def location_rolling_mean(
    spark: SparkSession, data_dir: str, k: int = ROLLING_POINTS
) -> DataFrame:
    """Compute each location's rolling mean over its last `k` windows."""
    series = drop_null_locations(load_archive_scope(spark, data_dir).windows).select(
        *WINDOW_KEY, "pm25_avg"
    )
    return sheets.with_rolling_mean(series, "pm25_avg", k, by=["location_id"])


def watchlist_trend(
    spark: SparkSession, data_dir: str, k: int = ROLLING_POINTS
) -> DataFrame:
    """Compute each watchlist's trend with a `k`-point rolling mean."""
    watchlists = read_input(spark, data_dir, "watchlists")
    windows = sheets.join_watchlists(
        load_archive_scope(spark, data_dir).windows, watchlists
    )
    return sheets.build_trend(windows, k, by=["list_id"])


def watchlist_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most polluted locations of the last 30 days in each watchlist."""
    watchlists = read_input(spark, data_dir, "watchlists")
    leaderboard = assets.build_leaderboard(load_archive_scope(spark, data_dir))
    return sheets.rank_most_polluted_by_group(
        sheets.join_watchlists(leaderboard, watchlists), ["list_id"]
    )


def watchlist_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily PM2.5 by weekday and month for each watchlist."""
    watchlists = read_input(spark, data_dir, "watchlists")
    daily = assets.build_daily_exceedance(load_archive_scope(spark, data_dir))
    return sheets.build_calendar(
        sheets.join_watchlists(daily, watchlists), by=["list_id"]
    )
