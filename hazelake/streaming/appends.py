"""Append-only Parquet streaming jobs. The file sink's metadata log ensures exactly-once writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from hazelake.functions.air_quality import is_pm25
from hazelake.functions.time import WINDOW_MINUTES, minutes_interval
from hazelake.lake.bronze import bronze_table
from hazelake.lake.gold import conform_to_gold, gold_table, window_aggs
from hazelake.lake.silver import VERSION_COLUMNS, filter_valid_readings
from hazelake.sources.table import Table
from hazelake.sources.topic import Topic
from hazelake.streaming.jobs import StreamJob

ALLOWED_LATENESS_MINUTES = 180


class BronzeIngestJob(StreamJob):
    """Ingests every topic message into the bronze table at `path`."""

    def __init__(
        self, topic: Topic, path: str, checkpoint: str, from_beginning: bool = True
    ) -> None:
        super().__init__(topic, checkpoint, from_beginning)
        self.table = bronze_table(self.spark, path)

    def writer(self, bronze: DataFrame) -> DataStreamWriter:
        return _build_append_writer(self.table, bronze.hint("rebalance", "event_date"))

    def read(self) -> DataFrame:
        return self.table.read()


class ClosedWindowsJob(StreamJob):
    """Appends each 15-minute PM2.5 window to the gold table at `path` once it is final.

    A window closes when a reading arrives with an event time `lateness_minutes` past its end. Until
    then it accepts all readings, and corrections replace earlier values as in silver. Readings for
    a closed window are dropped, and state is kept only for open windows. A future-dated reading
    caused by clock skew is buffered in its own window and does not close other windows early.
    """

    def __init__(
        self,
        topic: Topic,
        path: str,
        checkpoint: str,
        lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    ) -> None:
        super().__init__(topic, checkpoint)
        self.table = gold_table(self.spark, path)
        self.lateness_minutes = lateness_minutes

    def writer(self, bronze: DataFrame) -> DataStreamWriter:
        # Spark uses the minimum of the two watermarks. Heartbeat rows have no pollutant, so they
        # are excluded from the PM2.5 windows.
        watermark_delay = f"{self.lateness_minutes} minutes"
        readings = filter_valid_readings(bronze).withWatermark("ts_ts", watermark_delay)
        heartbeats = self._ticks(bronze).withWatermark("ts_ts", watermark_delay)
        events = readings.unionByName(heartbeats, allowMissingColumns=True)
        # Group by the timestamp as epoch microseconds so that only the window determines lateness.
        window = F.window("ts_ts", f"{WINDOW_MINUTES} minutes")
        deduplicated = (
            events.groupBy(window, "location_id", unix_micros("ts_ts"))
            .agg(
                F.max(struct(*VERSION_COLUMNS, "parameter_id", "value")).alias("winner")
            )
            .select("window", "location_id", "winner.parameter_id", "winner.value")
        )
        windows = (
            deduplicated.filter(is_pm25())
            .groupBy("location_id", "window")
            .agg(*window_aggs())
            .withColumn("window_start", col("window.start"))
        )
        return _build_append_writer(self.table, conform_to_gold(windows))

    def read(self) -> DataFrame:
        return self.table.read()

    def _ticks(self, bronze: DataFrame) -> DataFrame:
        """Return watermark heartbeats capped at append time, excluding far-future readings."""
        within_skew_tolerance = col("ts_ts") <= col("appended_at") + minutes_interval(
            self.lateness_minutes
        )
        capped_event_time = least("ts_ts", "appended_at").alias("ts_ts")
        return (
            filter_valid_readings(bronze)
            .filter(within_skew_tolerance)
            .select(capped_event_time)
        )


def _build_append_writer(table: Table, df: DataFrame) -> DataStreamWriter:
    writer = (
        df.select(table.schema.names).writeStream.format("parquet").outputMode("append")
    )
    return writer.partitionBy(table.partitioning.column).option("path", table.path)
