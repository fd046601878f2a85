"""Monitoring jobs for hourly feed health metrics and sensor activity sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from hazelake.functions.time import (
    DAY_SECONDS,
    floor_time,
    minutes_interval,
    seconds_between,
)
from hazelake.lake.silver import is_valid_reading
from hazelake.operators.ordered import cumulative_sum
from hazelake.schemas import INT, LONG, TIMESTAMP, build_schema
from hazelake.sources.live_table import KeyFilter, LiveTableSpec
from hazelake.sources.table import by_month
from hazelake.streaming.jobs import UpsertJob

SESSION_GAP_MINUTES = 90

FEED_HEALTH_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    topic_partition=INT,
    messages=LONG,
    unreadable=LONG,
    rejected=LONG,
    usable=LONG,
    late=LONG,
    newest_ts=TIMESTAMP,
)
SESSIONS_SCHEMA = build_schema(
    sensor_id=LONG, session_start=TIMESTAMP, session_end=TIMESTAMP, messages=LONG
)


class FeedHealthJob(UpsertJob):
    """Counts each topic partition's unreadable, rejected, usable and late messages by hour.

    The counters are kept in Spark's state store, with one small row per hour and partition.
    """

    layout = LiveTableSpec(
        "health",
        FEED_HEALTH_SCHEMA,
        by_month("hour_start"),
        ("hour_start", "topic_partition"),
    )

    def transform(self, bronze: DataFrame) -> DataFrame:
        is_readable = col("readable")
        is_valid = is_valid_reading()
        is_late = seconds_between("ts_ts", "appended_at") > DAY_SECONDS
        hour_start = date_trunc("hour", "appended_at").alias("hour_start")
        return bronze.groupBy(hour_start, "topic_partition").agg(
            count("*").alias("messages"),
            count_if(~is_readable).alias("unreadable"),
            count_if(is_readable & ~is_valid).alias("rejected"),
            count_if(is_valid).alias("usable"),
            count_if(is_valid & is_late).alias("late"),
            F.max(when(is_valid, col("ts_ts"))).alias("newest_ts"),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch_id, rows)


class SensorSessionsJob(UpsertJob):
    """Sessionizes each sensor's messages, starting a new session after a gap of over 90 minutes.

    A late message may extend a session or merge two, in which case the merged one replaces both.
    """

    layout = LiveTableSpec(
        "sessions",
        SESSIONS_SCHEMA,
        by_month("session_start"),
        ("sensor_id", "session_start"),
    )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        partial_sessions = self.cached(_build_partial_sessions(rows))
        stored = self.table.lookup_before(
            batch_id, _make_session_gap_filter(partial_sessions)
        )
        self.table.write_batch(batch_id, _session_changes(stored, partial_sessions))


def _build_partial_sessions(bronze: DataFrame) -> DataFrame:
    """Pre-aggregate messages into one partial session per sensor and time bucket.

    Buckets are as long as the session gap, so messages in a bucket always belong to one session.
    This limits each sensor to 16 rows per day regardless of message volume.
    """
    return (
        bronze.filter("sensor_id IS NOT NULL AND ts_ts IS NOT NULL")
        .groupBy("sensor_id", floor_time("ts_ts", SESSION_GAP_MINUTES))
        .agg(
            F.min("ts_ts").alias("session_start"),
            F.max("ts_ts").alias("session_end"),
            count("*").alias("messages"),
        )
        .select(SESSIONS_SCHEMA.names)
    )


def _make_session_gap_filter(spells: DataFrame) -> KeyFilter:
    """Build a filter for stored sessions that could merge with the partial sessions in `spells`.

    It keeps sessions ending at most one session gap before their sensor's first partial session.
    `session_end` never decreases, so a session's current version matches if any version does. The
    batch-wide lower bound is a literal, so predicate pushdown can skip older row groups.
    """
    lower_bound = F.min("session_start") - minutes_interval(SESSION_GAP_MINUTES)
    sensor_bounds = spells.groupBy(col("sensor_id").alias("active_id")).agg(
        lower_bound.alias("bound")
    )
    batch_lower_bound = timestamp_micros(
        lit(spells.agg(unix_micros(lower_bound)).first()[0])
    )
    join_condition = expr("sensor_id = active_id AND session_end >= bound")
    is_recent = col("session_end") >= batch_lower_bound
    return lambda sessions: sessions.filter(is_recent).join(
        sensor_bounds, join_condition, "left_semi"
    )


def _session_changes(stored: DataFrame, spells: DataFrame) -> DataFrame:
    """Merge the partial sessions in `spells` with the stored sessions.

    Return upserts for new or changed sessions and a tombstone for each superseded stored session.
    """
    intervals = stored.withColumn("is_new", lit(False)).unionByName(
        spells.withColumn("is_new", lit(True))
    )
    order_columns = ["session_start", "is_new"]
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy(order_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    session_expiry = F.max("session_end").over(preceding_window) + minutes_interval(
        SESSION_GAP_MINUTES
    )
    session_window = Window.partitionBy("sensor_id", "session_no")
    return (
        intervals.withColumn(
            "opens", coalesce(col("session_start") > session_expiry, lit(True))
        )
        .withColumn(
            "session_no",
            cumulative_sum(col("opens").cast("int"), ["sensor_id"], order_columns),
        )
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "messages": F.sum("messages").over(session_window),
                "changed": F.max("is_new").over(session_window),
                "deleted": ~col("opens"),
            }
        )
        .filter("changed AND (opens OR NOT is_new)")
    )
