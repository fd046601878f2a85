"""Queries that fit models on a dataset directory and save them to scratch storage."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hazelake.lake.inputs import load_archive_bronze, load_archive_gold
from hazelake.models.calibration import fit_sensor_calibrations
from hazelake.models.next_day import forecast_exceedances, forecast_levels
from hazelake.models.profiles import cluster_profiles, build_daily_profiles
from hazelake.sources.scratch import scratch_path

TEST_START_DATE = datetime.date(2025, 8, 18)


def next_day_pm25_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Forecast daily mean PM2.5 from `test_from` onward, training on earlier days."""
    windows = load_archive_gold(spark, data_dir)
    model_path = scratch_path(spark, "model")
    return forecast_levels(windows, test_from, model_path).predictions


def next_day_exceedance_risk(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Predict WHO exceedance probabilities from `test_from` onward, training on earlier days."""
    windows = load_archive_gold(spark, data_dir)
    model_path = scratch_path(spark, "model")
    return forecast_exceedances(windows, test_from, model_path).predictions


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by daily PM2.5 profile, such as rush-hour or evening-heating patterns."""
    profiles = build_daily_profiles(load_archive_gold(spark, data_dir))
    return cluster_profiles(profiles, scratch_path(spark, "model"))


def sensor_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each PM2.5 sensor against its location's best-covered sensor."""
    return fit_sensor_calibrations(load_archive_bronze(spark, data_dir))
