"""The measurement topic, backed by Kafka or by a Parquet directory that emulates it.

Both are read as a stream of `message_id`, `topic_partition`, `appended_at` and `payload`.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from hazelake.schemas import INT, TOPIC_MESSAGES_SCHEMA, build_schema
from hazelake.session import configure
from hazelake.sources import files
from hazelake.sources.table import empty_dataframe

_MAX_KAFKA_PARTITIONS = 2**16
_SEGMENT_PREFIX = "segment="
_START_MARKER = "first-segment-"


class Topic(Protocol):
    """An append-only log of JSON messages."""

    spark: SparkSession

    def publish(self, payloads: DataFrame) -> None:
        """Append one message for each value in the `payload` column."""

    def stream(self, checkpoint: str, from_beginning: bool = True) -> DataFrame:
        """Return a streaming DataFrame of messages for the query checkpointed at `checkpoint`.

        `from_beginning` applies only on the query's first start: if false, messages already in
        the topic are permanently skipped.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` are passed through to it."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads: DataFrame) -> None:
        writer = payloads.select(col("payload").alias("value")).write.format("kafka")
        writer.options(
            **{"topic": self.name, "kafka.acks": "all"} | self._connection()
        ).save()

    def stream(self, checkpoint: str, from_beginning: bool = True) -> DataFrame:
        parallelism = configure(self.spark).sparkContext.defaultParallelism
        reader = self.spark.readStream.format("kafka").option(
            "minPartitions", parallelism
        )
        starting_offsets = "earliest" if from_beginning else "latest"
        records = reader.load(
            subscribe=self.name, startingOffsets=starting_offsets, **self._connection()
        )
        return kafka_records_to_messages(records)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase with the offset."""
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic stored as a directory of numbered Parquet segments, one per append."""

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, a timestamp and a new, higher ID."""
        segment_path = f"{self.path}/{_SEGMENT_PREFIX}{self._next_segment()}"
        messages.select(TOPIC_MESSAGES_SCHEMA.names).write.parquet(segment_path)

    def publish(self, payloads: DataFrame) -> None:
        metadata_columns = {
            "message_id": monotonically_increasing_id() + self._next_id(),
            "topic_partition": lit(0),
            "appended_at": current_timestamp(),
        }
        self.append(payloads.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        if not files.exists(configure(self.spark), self.path):
            return empty_dataframe(self.spark, TOPIC_MESSAGES_SCHEMA)
        messages = self.spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(self.path)
        return messages.select(TOPIC_MESSAGES_SCHEMA.names)

    def stream(self, checkpoint: str, from_beginning: bool = True) -> DataFrame:
        self._create()
        reader = self.spark.readStream.schema(
            build_schema(TOPIC_MESSAGES_SCHEMA, segment=INT)
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        segment_filter = col("segment") >= self._first_segment(
            checkpoint, from_beginning
        )
        return reader.parquet(self.path).filter(segment_filter).drop("segment")

    def _create(self) -> None:
        """Write an empty first segment so partition discovery works before any message arrives."""
        if not files.exists(configure(self.spark), f"{self.path}/{_SEGMENT_PREFIX}0"):
            self.append(empty_dataframe(self.spark, TOPIC_MESSAGES_SCHEMA))

    def _next_id(self) -> int:
        """Return the next message ID.

        IDs increase across segments, so the search stops at the latest non-empty segment.
        """
        for segment_number in sorted(
            _list_numeric_suffixes(configure(self.spark), self.path, _SEGMENT_PREFIX),
            reverse=True,
        ):
            segment_path = f"{self.path}/{_SEGMENT_PREFIX}{segment_number}"
            messages = self.spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(
                segment_path
            )
            (max_id,) = messages.agg(F.max("message_id")).first()
            if max_id is not None:
                return max_id + 1
        return 0

    def _next_segment(self) -> int:
        return (
            max(
                _list_numeric_suffixes(self.spark, self.path, _SEGMENT_PREFIX),
                default=-1,
            )
            + 1
        )

    def _first_segment(self, checkpoint: str, from_beginning: bool) -> int:
        """Return the query's starting segment.

        File sources have no starting offset, so the first run writes a marker to the checkpoint.
        """
        if saved_segments := _list_numeric_suffixes(
            self.spark, checkpoint, _START_MARKER
        ):
            return saved_segments[0]
        start_segment = 0 if from_beginning else self._next_segment()
        files.touch(self.spark, f"{checkpoint}/{_START_MARKER}{start_segment}")
        return start_segment


def _list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return [
        int(name.removeprefix(prefix))
        for name in files.list_child_names(spark, folder, prefix)
    ]
