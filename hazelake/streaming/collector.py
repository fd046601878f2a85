"""Run the live collector as a file stream over the landing directory for polled pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazelake.collectors.live import extract_live_readings
from hazelake.collectors.publishing import to_payloads
from hazelake.schemas import LATEST_PAGES_SCHEMA
from hazelake.session import configure
from hazelake.sources.topic import Topic
from hazelake.streaming.jobs import start_stream


def start_page_collector(
    pages_folder: str,
    topic: Topic,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish readings from new page files every `trigger_interval`, or until caught up if unset.

    Delivery is at-least-once: an interrupted batch is republished. Silver deduplicates these
    readings as it does for repeated polls.
    """

    def publish_batch(payloads: DataFrame, batch_id: int) -> None:
        topic.publish(payloads)

    pages = (
        configure(topic.spark)
        .readStream.schema(LATEST_PAGES_SCHEMA)
        .parquet(pages_folder)
    )
    writer = to_payloads(extract_live_readings(pages)).writeStream.foreachBatch(
        publish_batch
    )
    return start_stream(writer, checkpoint, trigger_interval)
