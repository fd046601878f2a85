"""Retract readings of faulty or unknown sensors from the silver and gold tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, nullifzero, when

from hazelake.functions.air_quality import is_pm25
from hazelake.lake.bronze import BRONZE_SCHEMA
from hazelake.lake.gold import (
    WINDOW_KEY,
    pm25_windows,
    get_stored_window_minutes,
    with_window_start,
)
from hazelake.lake.silver import clean_readings, get_dedup_key
from hazelake.lake.withdrawals import (
    record_withdrawn_sensors,
    read_withdrawn_sensors,
    exclude_sensors,
)
from hazelake.operators.sieve import bloom_semi_join
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)


def retract_sensors(
    bronze: DataFrame, silver: Table, gold: Table, sensors: DataFrame
) -> DataFrame:
    """Update silver and gold to match a rebuild without the `sensor_id` values in `sensors`.

    Readings those sensors had superseded are restored from `bronze`, which is not modified. The
    sensor IDs are stored with silver so later merges, rebuilds and retractions also exclude them.
    Returns each window whose readings changed, with its `action` and old and new aggregates.

    Only dates with withdrawn readings in silver are rewritten. Silver is written last, so a rerun
    after a failure finds the same partitions, and a rerun after a success finds none.
    """
    key = get_dedup_key(silver)
    window_minutes = get_stored_window_minutes(gold)
    record_withdrawn_sensors(silver, materialize(sensors.select("sensor_id")))
    withdrawn_sensors = read_withdrawn_sensors(silver)
    silver.recover()
    retracted = materialize(
        silver.read().join(withdrawn_sensors, "sensor_id", "left_semi")
    )
    dates = collect_partition_values(retracted)

    def exclude_withdrawn(readings: DataFrame) -> DataFrame:
        return exclude_sensors(readings, withdrawn_sensors).select(BRONZE_SCHEMA.names)

    candidates = bloom_semi_join(
        bronze.filter(col("event_date").isin(dates)), retracted.select(*key)
    )
    restored = materialize(clean_readings(exclude_withdrawn(candidates), key))
    unchanged = exclude_withdrawn(silver.read(dates))
    changes = materialize(
        _compute_window_changes(unchanged, retracted, restored, window_minutes)
    )
    if dates:
        updated_readings = unchanged.unionByName(restored)
        gold.replace(pm25_windows(updated_readings, window_minutes), dates)
        silver.amend(dates, withdrawn_sensors, restored)
    log.info("withdrew readings from %d dates of %s", len(dates), silver.path)
    return changes


def _compute_window_changes(
    unchanged: DataFrame, retracted: DataFrame, restored: DataFrame, window_minutes: int
) -> DataFrame:
    def select_pm25(readings: DataFrame, *aliases: str) -> DataFrame:
        windowed = with_window_start(readings.filter(is_pm25()), window_minutes)
        return windowed.select(
            *WINDOW_KEY, *[col("value").alias(alias) for alias in aliases]
        )

    changed_values = select_pm25(retracted, "old").unionByName(
        select_pm25(restored, "new"), allowMissingColumns=True
    )
    unchanged_values = bloom_semi_join(
        select_pm25(unchanged, "old", "new"), changed_values.select(*WINDOW_KEY)
    )
    action = when(count("old") == 0, "insert").when(count("new") == 0, "delete")
    return (
        changed_values.unionByName(unchanged_values)
        .groupBy(*WINDOW_KEY)
        .agg(
            action.otherwise("update").alias("action"),
            avg("old").alias("old_pm25_avg"),
            nullifzero(count("old")).alias("old_samples"),
            avg("new").alias("pm25_avg"),
            nullifzero(count("new")).alias("samples"),
        )
    )
