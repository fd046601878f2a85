"""Analytics queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import estimates, series, spatial, summaries
from hazelake.dashboard.scope import load_archive_scope
from hazelake.lake.inputs import (
    load_archive_bronze,
    load_archive_gold,
    load_archive_silver,
)
from hazelake.serving.views import compute_daily_means
from hazelake.sources.dataset import read_input
from hazelake.sources.scratch import scratch_path


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median PM2.5 by country, weekday and hour."""
    windows = load_archive_scope(spark, data_dir).windows
    return summaries.aggregate_by_weekday_hour(windows, _locations(spark, data_dir))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 and exceedance days by country and month, with subtotals and a grand total."""
    return summaries.rollup_by_country_month(
        _load_daily_means(spark, data_dir), _locations(spark, data_dir)
    )


def annual_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's annual mean, 98th percentile, worst day and exceedance days."""
    return summaries.compute_annual_summaries(_load_daily_means(spark, data_dir))


def category_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of windows in each air-quality category, by location and month."""
    return summaries.compute_category_shares(
        load_archive_scope(spark, data_dir).windows
    )


def exceedance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's streaks of consecutive days above the WHO and EPA limits."""
    return series.find_exceedance_streaks(_load_daily_means(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's episodes of air quality worse than Moderate, with their peaks."""
    return series.find_episodes(load_archive_gold(spark, data_dir))


def rolling_24h_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's rolling 24-hour median and category per location and window."""
    return series.compute_rolling_medians(load_archive_gold(spark, data_dir))


def clipped_location_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's baseline PM2.5, sigma-clipped to remove smoke episodes and spikes."""
    return series.compute_sigma_clipped_baselines(load_archive_gold(spark, data_dir))


def map_grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily PM2.5 per one-degree grid cell."""
    return spatial.aggregate_daily_grid(load_archive_silver(spark, data_dir))


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily PM2.5 with the median of its neighbours within 10 km."""
    return spatial.compare_with_neighbours(
        _load_daily_means(spark, data_dir), _locations(spark, data_dir)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected regions of nearby locations that exceed the WHO limit on the same day."""
    return spatial.find_hotspots(
        _load_daily_means(spark, data_dir), _locations(spark, data_dir)
    )


def approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active location and sensor counts per day, per month and overall."""
    return estimates.estimate_active_counts(load_archive_bronze(spark, data_dir))


def approx_rolling_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 30-day active sensor counts per country from stored daily sketches."""
    bronze = load_archive_bronze(spark, data_dir)
    path = scratch_path(spark, "sketches")
    sketches = estimates.write_sensor_sketches(
        bronze, _locations(spark, data_dir), path
    )
    return estimates.estimate_trailing_sensor_counts(sketches.read())


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of PM2.5 by country and month."""
    return estimates.estimate_monthly_quantiles(
        load_archive_silver(spark, data_dir), _locations(spark, data_dir)
    )


def _load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_means(load_archive_gold(spark, data_dir))


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_locations")
