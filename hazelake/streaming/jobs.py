"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazelake.lake.bronze import parse_messages
from hazelake.sources.live_table import NUM_SLOTS, LiveTableSpec, LiveTable
from hazelake.sources.topic import Topic


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. `1 minute`), or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """A streaming query over the topic that resumes from the offsets stored in `checkpoint`."""

    def __init__(
        self, topic: Topic, checkpoint: str, from_beginning: bool = True
    ) -> None:
        self.spark = topic.spark
        self.topic = topic
        self.checkpoint = checkpoint
        self.from_beginning = from_beginning

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job. `every` is the trigger interval; see `start_stream`."""
        bronze = parse_messages(self.topic.stream(self.checkpoint, self.from_beginning))
        return start_stream(self.writer(bronze), self.checkpoint, every)

    def catch_up(self) -> None:
        """Process all currently available messages, then stop."""
        self.start().awaitTermination()

    @abstractmethod
    def writer(self, bronze: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink for the stream of parsed messages."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of its latest batch."""


class UpsertJob(StreamJob):
    """A streaming job that upserts rows. `folder` contains its tables and checkpoint.

    `fold_every` is the number of batches after which changes are compacted into the base tables. It
    must not change while the folder is in use.
    """

    layout: LiveTableSpec

    def __init__(self, topic: Topic, folder: str, fold_every: int = NUM_SLOTS) -> None:
        super().__init__(topic, f"{folder}/checkpoint")
        self.folder = folder
        self.fold_every = fold_every
        self._cached: list[DataFrame] = []

    def writer(self, bronze: DataFrame) -> DataStreamWriter:
        return (
            self.transform(bronze)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        for table in self.tables():
            table.begin_batch(batch_id)
        try:
            self.apply(rows, batch_id)
        finally:
            while self._cached:
                self._cached.pop().unpersist()

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame for reuse until the current batch finishes."""
        self._cached.append(df.persist())
        return df

    def read(self) -> DataFrame:
        return self.table.read()

    def transform(self, bronze: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`."""
        return bronze

    def tables(self) -> list[LiveTable]:
        """Return all tables that `apply` writes to."""
        return [self.table]

    @property
    def table(self) -> LiveTable:
        """The job's output table."""
        return self.layout.open(self.spark, self.folder, self.fold_every)

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changes for one micro-batch."""
