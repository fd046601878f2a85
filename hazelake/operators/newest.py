"""Incremental maintenance of the latest row per key when rows can also be deleted."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, isnull, to_date

from hazelake.sources.scratch import materialize
from hazelake.sources.table import collect_partition_values

INITIAL_LOOKBACK_DAYS = 8
LOOKBACK_GROWTH_FACTOR = 4

Dates = list[datetime.date]


def with_fallback_to_history(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    time_col: str,
    list_history_dates: Callable[[], Dates],
    read_latest: Callable[[DataFrame, Dates], DataFrame],
) -> DataFrame:
    """Complete `updates` from history for keys whose latest row was deleted.

    `updates` holds the latest rows found at the stored timestamps and at those of a batch. That
    is sufficient unless the batch deleted a key's stored row without adding a newer one. Only
    for those keys is `read_latest` called to fetch their latest rows on given dates. The lookback
    from each key's stored date grows exponentially, until a row is found or the dates from
    `list_history_dates` are exhausted.
    """
    update_times = updates.select(key, col(time_col).alias("_found"))
    has_regressed = isnotnull(time_col) & (
        isnull("_found") | (col("_found") < col(time_col))
    )
    pending = (
        stored.select(key, time_col)
        .join(update_times, key, "left")
        .filter(has_regressed)
    )
    pending = pending.select(key, to_date(time_col).alias("_from"))
    if not (start_dates := collect_partition_values(pending, "_from")):
        return updates

    result, history, lookback = (
        updates.join(pending, key, "left_anti"),
        list_history_dates(),
        INITIAL_LOOKBACK_DAYS,
    )
    while start_dates:
        candidate_dates = [date for date in history if date <= max(start_dates)]
        dates = [
            date
            for date in candidate_dates
            if any(0 <= (s - date).days < lookback for s in start_dates)
        ]
        latest = read_latest(pending.select(key), dates)
        if dates == candidate_dates:
            return result.unionByName(latest)
        # An older row came from another key's lookback window and may not be this key's latest.
        in_lookback = latest.join(pending, key).filter(
            datediff("_from", time_col) < lookback
        )
        resolved = materialize(in_lookback.drop("_from"))
        result = result.unionByName(resolved)
        pending = materialize(pending.join(resolved, key, "left_anti"))
        start_dates, lookback = (
            collect_partition_values(pending, "_from"),
            lookback * LOOKBACK_GROWTH_FACTOR,
        )
    return result
