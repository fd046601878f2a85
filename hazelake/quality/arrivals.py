"""Ingestion quality checks: lag, duplicates, revisions, stuck sensors and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from hazelake.functions.time import DAY_SECONDS, seconds_between
from hazelake.lake.gold import drop_null_locations
from hazelake.lake.silver import (
    READING_KEY,
    deduplicate_readings,
    filter_valid_readings,
)
from hazelake.operators.ordered import quantile, rank_values
from hazelake.operators.runs import summarise_runs
from hazelake.sources.scratch import materialize

MIN_STUCK_READINGS = 6
OUTAGE_HOURS = 24

_SENSOR_SLOT_KEY = ("ts_ts", "sensor_id")


def compute_ingest_lags(bronze: DataFrame) -> DataFrame:
    """Summarise the lag in seconds from event time to first ingestion for each location."""
    lags = (
        drop_null_locations(bronze)
        .filter("ts_ts IS NOT NULL")
        .groupBy(*READING_KEY)
        .agg(seconds_between("ts_ts", F.min("ingested_at_ts")).alias("lag"))
    )
    return (
        rank_values(lags, ["location_id"], "lag")
        .groupBy("location_id")
        .agg(
            count("*").alias("readings"),
            quantile("lag", 0.5).alias("median_lag_s"),
            quantile("lag", 0.95).alias("p95_lag_s"),
            F.max("lag").alias("max_lag_s"),
            count_if(col("lag") < 0).alias("early"),
            count_if(col("lag") > DAY_SECONDS).alias("over_a_day"),
        )
    )


def count_duplicates_and_revisions(bronze: DataFrame) -> DataFrame:
    """Count each sensor's slots (event timestamps) with duplicate messages or revised values."""
    version = struct("ingested_at_ts", "message_id", "value")
    slot_stats = (
        _filter_sensor_readings(bronze)
        .select(*_SENSOR_SLOT_KEY, "ingested_at_ts", "message_id", "value")
        .distinct()
        .groupBy(*_SENSOR_SLOT_KEY)
        .agg(
            count("*").alias("sent"),
            (F.min("value") != F.max("value")).alias("revised"),
            F.abs(F.max(version)["value"] - F.min(version)["value"]).alias("revision"),
        )
    )
    return slot_stats.groupBy("sensor_id").agg(
        F.sum("sent").alias("messages"),
        count("*").alias("slots"),
        count_if(col("sent") > 1).alias("repeated_slots"),
        count_if("revised").alias("revised_slots"),
        F.max("sent").alias("most_messages"),
        F.max("revision").alias("largest_revision"),
    )


def find_stuck_runs(
    bronze: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive identical values for each sensor."""

    def has_changed(prev: Column, curr: Column) -> Column:
        return prev["value"] != curr["value"]

    readings = deduplicate_readings(_filter_sensor_readings(bronze), _SENSOR_SLOT_KEY)
    runs = summarise_runs(
        readings, "sensor_id", "ts_ts", ["value"], has_changed, min_readings
    )
    return runs.select(
        "sensor_id",
        col("first.ts_ts").alias("run_start"),
        col("last.ts_ts").alias("run_end"),
        "first.value",
        col("rows").alias("readings"),
    )


def find_outages(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Find gaps of over a day (`ended` or `ongoing`) and catalog locations with no data (`never`).

    Such a gap always crosses midnight, so only each date's first and last timestamps are compared.
    """
    daily_bounds = materialize(
        drop_null_locations(filter_valid_readings(bronze))
        .groupBy("location_id", "event_date")
        .agg(F.min("ts_ts").alias("first_seen"), F.max("ts_ts").alias("last_seen"))
    )
    resumed_at = lead("first_seen").over(
        Window.partitionBy("location_id").orderBy("event_date")
    )
    max_ts = daily_bounds.agg(F.max("last_seen")).scalar()
    gaps = daily_bounds.withColumn("resumed_at", resumed_at).select(
        "location_id",
        "last_seen",
        when(isnull("resumed_at"), "ongoing").otherwise("ended").alias("status"),
        "resumed_at",
        (seconds_between("last_seen", coalesce("resumed_at", max_ts)) / 3600).alias(
            "hours"
        ),
    )
    catalog = locations.select(
        col("id").alias("location_id"), lit("never").alias("status")
    )
    never_seen = catalog.join(
        daily_bounds.select("location_id").distinct(), "location_id", "left_anti"
    )
    outages = gaps.filter(col("hours") > OUTAGE_HOURS)
    return outages.unionByName(never_seen, allowMissingColumns=True)


def _filter_sensor_readings(bronze: DataFrame) -> DataFrame:
    return filter_valid_readings(bronze).filter("sensor_id IS NOT NULL")
