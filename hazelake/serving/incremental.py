"""Incremental updates to the serving table and views after a batch.

Each function takes the silver table after `merge_into_silver` and the rows that the merge
returned. It recomputes the affected keys even if the merge kept the existing rows, so the merge
and update are idempotent and can be rerun after an interruption at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnotnull, isnull, when

from hazelake.functions.air_quality import PM25, is_pm25
from hazelake.lake.gold import (
    WINDOW_KEY,
    recompute_windows,
    drop_null_locations,
    pm25_windows,
    with_window_start,
)
from hazelake.operators.newest import with_fallback_to_history
from hazelake.operators.sieve import bloom_semi_join
from hazelake.serving.views import daily_view, latest_view
from hazelake.serving.windows import to_serving_rows
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table, collect_partition_values


def upsert_serving_windows(
    serving: Table, silver: Table, merged: DataFrame
) -> DataFrame:
    """Insert, update or delete the windows whose readings changed, and return the changes.

    A window is updated even if a correction leaves its mean unchanged.
    """
    involves_pm25 = is_pm25() | (col("stored_parameter_id") == PM25)
    affected = materialize(
        with_window_start(drop_null_locations(merged))
        .groupBy(*WINDOW_KEY)
        .agg(
            bool_or((col("outcome") != "kept") & involves_pm25).alias(
                "readings_changed"
            )
        )
    )
    serving.recover()
    existing = bloom_semi_join(
        serving.read(serving.partitions_of(affected)), affected.select(*WINDOW_KEY)
    )
    existing = existing.select(
        *WINDOW_KEY,
        col("pm25_avg").alias("old_pm25_avg"),
        col("samples").cast("long").alias("old_samples"),
    )
    # An interrupted run can leave stale aggregates even when this merge changed nothing.
    is_stale = expr("samples != old_samples OR abs(pm25_avg - old_pm25_avg) > 1e-9")
    action = (
        when(isnull("old_samples"), when(isnotnull("samples"), "insert"))
        .when(isnull("samples"), "delete")
        .when(col("readings_changed") | is_stale, "update")
    )
    changes = materialize(
        affected.join(existing, list(WINDOW_KEY), "left")
        .join(recompute_windows(silver, affected), list(WINDOW_KEY), "left")
        .withColumn("action", action)
        .filter("action IS NOT NULL")
    )
    serving.upsert(changes, to_serving_rows(changes.filter("action != 'delete'")))
    return changes.select(
        *WINDOW_KEY, "action", "old_pm25_avg", "old_samples", "pm25_avg", "samples"
    )


def update_daily_view(view: Table, silver: Table, merged: DataFrame) -> DataFrame:
    """Recompute the daily view for the affected (location, date) keys and return those keys."""
    affected = materialize(
        drop_null_locations(merged).select("location_id", "event_date").distinct()
    )
    readings = bloom_semi_join(
        silver.read(collect_partition_values(affected)), affected
    )
    keys = affected.withColumnRenamed("event_date", "date")
    view.upsert(keys, daily_view(pm25_windows(readings)))
    return keys


def update_latest_view(view: Table, silver: Table, merged: DataFrame) -> DataFrame:
    """Update locations that have a reading in or after their latest window, or no window yet.

    Returns those locations with their `previous_last_seen`. Readings for older windows are
    skipped, and older partitions are read only for locations whose latest window was deleted.
    """
    view.recover()
    previous = view.read(view.partitions_of(drop_null_locations(merged))).select(
        "location_id", "last_seen"
    )
    affected_windows = materialize(
        with_window_start(drop_null_locations(merged))
        .select(*WINDOW_KEY)
        .distinct()
        .join(previous, "location_id", "left")
        .filter("last_seen IS NULL OR window_start >= last_seen")
    )
    affected_locations = affected_windows.select("location_id", "last_seen").distinct()
    candidates = affected_windows.select(*WINDOW_KEY).union(affected_locations.dropna())
    recomputed = materialize(latest_view(recompute_windows(silver, candidates)))

    def load_from_history(locations: DataFrame, dates: list) -> DataFrame:
        return latest_view(pm25_windows(bloom_semi_join(silver.read(dates), locations)))

    latest = with_fallback_to_history(
        affected_locations,
        recomputed,
        "location_id",
        "last_seen",
        silver.dates,
        load_from_history,
    )
    view.upsert(affected_locations, latest)
    return affected_locations.withColumnRenamed("last_seen", "previous_last_seen")
