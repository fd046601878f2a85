"""Queries that replay a dataset's recorded topic through the streaming jobs in scratch space."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazelake.lake.bronze import DATED_READING_SCHEMA, parse_messages
from hazelake.schemas import READING_SCHEMA
from hazelake.sources.dataset import read_input
from hazelake.sources.scratch import scratch_path
from hazelake.sources.topic import FolderTopic
from hazelake.streaming import monitoring, readings
from hazelake.streaming.appends import BronzeIngestJob, ClosedWindowsJob
from hazelake.streaming.jobs import StreamJob, UpsertJob
from hazelake.streaming.replay import (
    replay,
    replay_outage,
    replay_polls,
    replay_with_exports,
)


def stream_live_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polled pages through the collector and return the readings it publishes."""
    published_messages = replay_polls(
        read_input(spark, data_dir, "latest_pages"), scratch_path(spark, "polls")
    )
    return parse_messages(published_messages).select(READING_SCHEMA.names)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after streaming the entire topic into it."""
    return _replay_append_job(spark, data_dir, BronzeIngestJob).select(
        DATED_READING_SCHEMA.names
    )


def bronze_stream_resume(
    spark: SparkSession,
    data_dir: str,
    started_at: str = "2025-09-01T06:00:00Z",
    stopped_at: str = "2025-09-02T12:00:00Z",
) -> DataFrame:
    """Summarize bronze after ingestion starts from the latest offset, stops and resumes."""
    messages = read_input(spark, data_dir, "topic_messages")
    return replay_outage(
        messages, scratch_path(spark, "ingest"), started_at, stopped_at
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute PM2.5 windows finalized by the watermark."""
    return _replay_append_job(spark, data_dir, ClosedWindowsJob)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table maintained by streaming upserts."""
    return _replay_upsert_job(spark, data_dir, readings.LiveSilver).select(
        "location_id",
        "ts_ts",
        "message_id",
        "sensor_id",
        "parameter_id",
        "value",
        "lat",
        "lon",
        "ingested_at_ts",
        "event_date",
    )


def stream_gold_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute PM2.5 windows, updated for late and corrected readings."""
    return _replay_upsert_job(spark, data_dir, readings.LiveGold)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily health threshold alerts that are active when the stream ends."""
    return _replay_upsert_job(spark, data_dir, readings.ExceedanceAlerts)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live map: each location's latest position and latest PM2.5 value."""
    return _replay_upsert_job(spark, data_dir, readings.LiveMap)


def stream_country_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mean PM2.5 over one-hour windows sliding every 15 minutes."""
    locations = read_input(spark, data_dir, "api_locations")
    return _replay_upsert_job(
        spark, data_dir, readings.CountryMeans, locations=locations
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly topic volume and counts of unreadable, rejected and late messages."""
    return _replay_upsert_job(spark, data_dir, monitoring.FeedHealthJob)


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's activity sessions."""
    return _replay_upsert_job(spark, data_dir, monitoring.SensorSessionsJob)


def live_dashboard_export(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[str] = ("2025-09-02", "2025-09-03"),
) -> DataFrame:
    """Return the maps exported from the running stream at each cutoff and at the end."""
    messages = read_input(spark, data_dir, "topic_messages")
    exports = replay_with_exports(messages, scratch_path(spark, "stream"), cut_offs)
    maps = [
        export["latest_map"].select(lit(export_number).alias("export_no"), "*")
        for export_number, export in enumerate(exports, 1)
    ]
    return reduce(DataFrame.unionByName, maps).drop("latest_window", "category")


def _replay_append_job(
    spark: SparkSession, data_dir: str, kind: type[StreamJob]
) -> DataFrame:
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    job = kind(topic, scratch_path(spark, "table"), scratch_path(spark, "checkpoint"))
    return replay(read_input(spark, data_dir, "topic_messages"), topic, job)


def _replay_upsert_job(
    spark: SparkSession, data_dir: str, kind: type[UpsertJob], **options
) -> DataFrame:
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    job = kind(topic, scratch_path(spark, "stream"), **options)
    return replay(read_input(spark, data_dir, "topic_messages"), topic, job)
