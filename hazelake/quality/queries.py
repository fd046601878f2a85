"""Entry points for running the data quality reports on a dataset directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hazelake.dashboard.scope import load_archive_scope
from hazelake.lake.inputs import (
    load_archive_bronze,
    load_archive_gold,
    load_archive_silver,
)
from hazelake.quality import (
    arrivals,
    catalog,
    payloads,
    reconciliation,
    restatements,
    rules,
)
from hazelake.serving.queries import AS_OF
from hazelake.sources.dataset import read_input, read_inputs
from hazelake.sources.scratch import materialize, scratch_path


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the failure rate of each null and range rule by ingest date."""
    return rules.write_rule_report(
        load_archive_bronze(spark, data_dir), scratch_path(spark, "report")
    )


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages excluded from silver and return them with their reject reasons."""
    path = scratch_path(spark, "quarantine")
    rejects = rules.quarantine_rejects(load_archive_bronze(spark, data_dir), path)
    return rejects.select(
        "message_id", "location_id", "ts", "reason", "superseded_by", "copies"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed messages, unknown keys and type changes in the topic by day."""
    return payloads.profile_schema_drift(read_input(spark, data_dir, "topic_messages"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to first ingestion for each location."""
    return arrivals.compute_ingest_lags(load_archive_bronze(spark, data_dir))


def repeat_and_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polling duplicates and value corrections for each sensor."""
    return arrivals.count_duplicates_and_revisions(load_archive_bronze(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reports the same value."""
    return arrivals.find_stuck_runs(load_archive_bronze(spark, data_dir))


def location_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a day and catalog locations with no valid readings."""
    locations = read_input(spark, data_dir, "api_locations")
    return arrivals.find_outages(load_archive_bronze(spark, data_dir), locations)


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported sensors and locations that are missing from or conflict with the catalog."""
    tables = read_inputs(
        spark, data_dir, "measurements", "api_sensors", "api_locations"
    )
    return catalog.find_catalog_mismatches(*tables)


def linked_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location IDs that are connected by shared sensors."""
    return catalog.group_linked_locations(read_input(spark, data_dir, "measurements"))


def location_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's positions with their validity periods."""
    return catalog.build_position_history(load_archive_silver(spark, data_dir))


def dedup_lost_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PM2.5 readings missing from gold because deduplication kept another pollutant's row."""
    return reconciliation.find_pm25_lost_to_dedup(load_archive_bronze(spark, data_dir))


def gold_variant_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the all-pollutant and PM2.5-only gold tables for each location."""
    return reconciliation.compare_unfiltered_and_pm25_gold(
        load_archive_silver(spark, data_dir)
    )


def view_export_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Reconcile the serving view's 30-day counts with the exported leaderboard."""
    return reconciliation.reconcile_view_with_export(
        materialize(load_archive_gold(spark, data_dir)), as_of
    )


def location_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's window coverage and whether it meets the trend sheet's minimum."""
    return reconciliation.compute_window_coverage(load_archive_scope(spark, data_dir))


def daily_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily average as of the next midnight refresh with its final value."""
    return restatements.compute_daily_restatements(load_archive_bronze(spark, data_dir))
