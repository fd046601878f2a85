"""Scheduled pipeline runs on a dataset directory, using a lakehouse in scratch space."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from hazelake.collectors.history import extract_history_readings
from hazelake.collectors.live import extract_live_readings
from hazelake.dashboard.exports import build_inventory
from hazelake.lake.inputs import load_gold_and_positions
from hazelake.operators.batches import split_by_range
from hazelake.operators.ordered import number_in_file_order
from hazelake.operators.sizing import bounded_tasks
from hazelake.plans import audits, runs
from hazelake.plans.lakehouse import Lakehouse
from hazelake.serving.queries import AS_OF
from hazelake.sources.dataset import input_path, read_input, read_inputs
from hazelake.sources.scratch import scratch_path
from hazelake.sources.topic import FolderTopic

FETCH_DAY = datetime.date(2025, 9, 5)


def lakehouse_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold, and reconcile the stored tables' row counts by date."""
    lake = Lakehouse(spark, scratch_path(spark, "lakehouse"))
    runs.run_batch(lake, read_input(spark, data_dir, "measurements"))
    return audits.count_rows_by_layer(lake)


def lakehouse_incremental_run(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF, updates: int = 3
) -> DataFrame:
    """Run a full load from the archive, apply topic messages in daily batches, and audit outputs.

    The full load uses `as_of` as its reference date, and each update advances it by one day.
    """
    lake = Lakehouse(spark, scratch_path(spark, "lakehouse"))
    runs.rebuild_layers(lake, [input_path(data_dir, "measurements")])
    published = runs.run_serving(lake, as_of)
    topic = FolderTopic(spark, lake.path("topic"))
    messages = read_input(spark, data_dir, "topic_messages")
    batches = split_by_range(messages, unix_micros("appended_at"), updates)
    for day_offset, batch in enumerate(batches, 1 + updates - len(batches)):
        topic.append(batch)
        published = runs.run_update(
            lake, topic, as_of + datetime.timedelta(days=day_offset)
        )
    return audits.audit_location_metrics(lake, published)


def refresh_then_export(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Refresh the views, export the dashboard, and reconcile the daily view with its export."""
    gold, positions = load_gold_and_positions(spark, data_dir)
    published = runs.refresh_and_export(
        gold, positions, scratch_path(spark, "daily-run"), as_of
    )
    return audits.reconcile_daily_view_with_file(published)


def topic_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and archive through every layer and return the exported leaderboard."""
    lake = Lakehouse(spark, scratch_path(spark, "lakehouse"))
    topic = FolderTopic(spark, lake.path("topic"))
    topic.append(read_input(spark, data_dir, "topic_messages"))
    archive_path = input_path(data_dir, "measurements")
    return number_in_file_order(
        runs.run_topic_to_leaderboard(lake, topic, archive_path), "place"
    )


def api_to_dashboard_run(
    spark: SparkSession, data_dir: str, as_of: datetime.date = FETCH_DAY
) -> DataFrame:
    """Run the pipeline end to end from fetched API pages and return an inventory of each stage.

    The backfill covers the year ending on `as_of`, inclusive.
    """
    lake = Lakehouse(spark, scratch_path(spark, "lakehouse"))
    latest_pages = read_input(spark, data_dir, "latest_pages")
    history_inputs = read_inputs(
        spark, data_dir, "history_pages", "api_sensors", "api_locations"
    )
    feeds = [
        extract_live_readings(latest_pages),
        extract_history_readings(
            *history_inputs, end=str(as_of + datetime.timedelta(days=1))
        ),
    ]
    with bounded_tasks(latest_pages, *history_inputs):
        stages = runs.run_platform(
            lake, FolderTopic(spark, lake.path("topic")), feeds, as_of
        )
    return build_inventory(stages, "stage")
