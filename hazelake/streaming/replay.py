"""Replay recorded input through a streaming job to rebuild its table or test its behavior."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, zeroifnull

from hazelake.operators.batches import split_by_range
from hazelake.operators.joins import null_safe_join
from hazelake.sources.scratch import materialize
from hazelake.sources.topic import FolderTopic
from hazelake.streaming.appends import BronzeIngestJob
from hazelake.streaming.collector import start_page_collector
from hazelake.streaming.exports import export_live_dashboard
from hazelake.streaming.jobs import StreamJob
from hazelake.streaming.readings import LiveGold

REPLAY_BATCHES = 3

_BRONZE_SUMMARY_KEY = ("topic_partition", "event_date")


def replay(
    messages: DataFrame,
    topic: FolderTopic,
    job: StreamJob,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay recorded messages through a job in append-time order and return its output.

    The job stops after each batch and resumes from its checkpoint.
    """
    for batch_df in split_by_range(messages, unix_micros("appended_at"), num_batches):
        topic.append(batch_df)
        job.catch_up()
    return job.read()


def replay_polls(
    pages: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay recorded pages through the collector in batches and return the published messages."""
    topic = FolderTopic(pages.sparkSession, f"{folder}/topic")
    for batch_df in split_by_range(pages, unix_micros("fetched_at"), num_batches):
        batch_df.write.parquet(f"{folder}/pages", mode="append")
        start_page_collector(
            f"{folder}/pages", topic, f"{folder}/checkpoint"
        ).awaitTermination()
    return topic.read()


def replay_outage(
    messages: DataFrame, folder: str, started_at: str, stopped_at: str
) -> DataFrame:
    """Simulate bronze ingestion that starts from the latest offset, stops and restarts.

    Return the total (`messages`) and `after_restart` message counts per topic partition and date.
    """
    before_start = col("appended_at") < lit(started_at).cast("timestamp")
    before_stop = col("appended_at") < lit(stopped_at).cast("timestamp")
    topic = FolderTopic(messages.sparkSession, f"{folder}/topic")
    job = BronzeIngestJob(
        topic, f"{folder}/bronze", f"{folder}/checkpoint", from_beginning=False
    )

    topic.append(messages.filter(before_start))
    query = job.start(every="0 seconds")
    try:
        topic.append(messages.filter(~before_start & before_stop))
        query.processAllAvailable()
    finally:
        query.stop()
    first_run_counts = materialize(job.read().groupBy(*_BRONZE_SUMMARY_KEY).count())

    topic.append(messages.filter(~before_start & ~before_stop))
    job.catch_up()
    after_restart = (col("messages") - zeroifnull("count")).alias("after_restart")
    return null_safe_join(
        _summarize_bronze(job.read()), first_run_counts, _BRONZE_SUMMARY_KEY, "left"
    ).select(
        *_BRONZE_SUMMARY_KEY,
        "messages",
        after_restart,
        "first_message_id",
        "last_message_id",
    )


def replay_with_exports(
    messages: DataFrame, folder: str, cut_offs: Sequence[str]
) -> list[dict[str, DataFrame]]:
    """Export the dashboard at each ISO-8601 cutoff and at the end, while `LiveGold` is running."""
    spark = messages.sparkSession
    job_folder = f"{folder}/live"
    cutoff_conditions = [
        col("appended_at") >= lit(cutoff).cast("timestamp") for cutoff in cut_offs
    ]
    batch_number = sum(
        (condition.cast("int") for condition in cutoff_conditions), lit(1)
    )
    topic = FolderTopic(spark, f"{folder}/topic")
    exports = []
    query = LiveGold(topic, job_folder).start(every="0 seconds")
    try:
        for export_number in range(1, len(cut_offs) + 2):
            topic.append(messages.filter(batch_number == export_number))
            query.processAllAvailable()
            exports.append(
                export_live_dashboard(
                    spark, job_folder, f"{folder}/export-{export_number}"
                )
            )
    finally:
        query.stop()
    return exports


def _summarize_bronze(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(*_BRONZE_SUMMARY_KEY).agg(
        count("*").alias("messages"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )
