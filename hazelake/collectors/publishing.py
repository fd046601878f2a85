"""Publish collected readings to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from hazelake.schemas import READING_SCHEMA
from hazelake.sources.scratch import materialize
from hazelake.sources.topic import Topic

log = logging.getLogger(__name__)

FEED_NAME = "airfeed"

# Reading columns plus lineage: the source page and the record's position within it.
COLLECTED_COLUMNS = ["page_id", "record_no", *READING_SCHEMA.names]


@dataclass(frozen=True)
class PublishResult:
    """The published readings and their count."""

    readings: DataFrame
    sent: int


def to_payloads(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON `payload` of exactly the nine fields, including nulls."""
    payload = to_json(struct(*READING_SCHEMA.names), {"ignoreNullFields": "false"})
    return readings.select(payload.alias("payload"))


def publish(readings: DataFrame, topic: Topic) -> PublishResult:
    """Publish one message per reading.

    Publishing cannot be rolled back, so all readings are materialized first.
    """
    materialized = materialize(readings)
    topic.publish(to_payloads(materialized))
    sent_count = materialized.count()
    log.info("sent %d messages", sent_count)
    return PublishResult(materialized, sent_count)
