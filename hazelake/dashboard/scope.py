"""Select the gold windows displayed on the dashboard.

Lookback periods are relative to the latest window's event time rather than wall-clock time, so
the dashboard stays populated when the feed pauses.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from hazelake.functions.time import DAY_SECONDS
from hazelake.lake.inputs import load_archive_gold
from hazelake.serving.views import EXCEEDANCE_DAYS
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table

LOOKBACK_DAYS = 365
DISPLAY_RANGE = (0.0, 500.0)

_EPOCH = datetime.date(1970, 1, 1)


@dataclass(frozen=True)
class Scope:
    """The displayed windows, including those with a null location, and their latest start time."""

    windows: DataFrame
    newest_epoch_second: int

    def last_24_hours(self) -> DataFrame:
        """Return the in-scope windows that start at most 24 hours before the latest one."""
        return _filter_windows_since(
            self.windows, self.newest_epoch_second - DAY_SECONDS
        )

    def last_30_days(self) -> DataFrame:
        """Return the in-scope windows from the latest date and the 30 full days before it."""
        start_epoch_day = self.newest_epoch_second // DAY_SECONDS - EXCEEDANCE_DAYS
        return _filter_windows_since(self.windows, start_epoch_day * DAY_SECONDS)


def build_dashboard_scope(
    gold: DataFrame, lookback_days: int | None = LOOKBACK_DAYS
) -> Scope:
    """Select windows with a mean in `DISPLAY_RANGE` and within `lookback_days` of the latest one.

    `gold` is scanned here and again by every consumer of the scope, so it should be materialized.
    The cutoffs are passed as literals to enable partition pruning.
    """
    return _build_scope(gold, *_get_latest_window_starts(gold), lookback_days)


def load_table_scope(gold: Table, lookback_days: int = LOOKBACK_DAYS) -> Scope:
    """Build the scope from a gold table, skipping file listing for dates before the lookback.

    The search for the latest windows starts with the last date partition and doubles the number
    of partitions until they are found.
    """
    dates, num_dates = gold.dates(), 1
    while None in (
        latest_starts := _get_latest_window_starts(gold.read(dates[-num_dates:]))
    ) and num_dates < len(dates):
        num_dates *= 2
    start_epoch_day = (latest_starts[0] or 0) // DAY_SECONDS - lookback_days
    lookback_dates = [date for date in dates if (date - _EPOCH).days >= start_epoch_day]
    return _build_scope(gold.read(lookback_dates), *latest_starts, lookback_days)


def load_archive_scope(spark: SparkSession, data_dir: str) -> Scope:
    """Build the dashboard scope from the dataset's archive."""
    return build_dashboard_scope(materialize(load_archive_gold(spark, data_dir)))


def _is_in_display_range() -> Column:
    return col("pm25_avg").between(*DISPLAY_RANGE)


def _get_latest_window_starts(gold: DataFrame) -> tuple[int | None, int | None]:
    """Return the latest window start in epoch seconds, overall and for means in `DISPLAY_RANGE`."""
    start = unix_seconds("window_start")
    return tuple(
        gold.agg(F.max(start), F.max(when(_is_in_display_range(), start))).first()
    )


def _build_scope(
    gold: DataFrame,
    latest_start: int | None,
    latest_valid_start: int | None,
    lookback_days: int | None,
) -> Scope:
    if latest_valid_start is None:
        return Scope(gold.limit(0), 0)
    windows = gold.filter(_is_in_display_range())
    if lookback_days is not None:
        windows = _filter_windows_since(
            windows, latest_start - lookback_days * DAY_SECONDS
        )
    return Scope(windows, latest_valid_start)


def _filter_windows_since(windows: DataFrame, epoch_second: int) -> DataFrame:
    cutoff_ts = timestamp_seconds(lit(epoch_second))
    partition_filter = col("event_date") >= to_date(cutoff_ts)
    return windows.filter(partition_filter & (col("window_start") >= cutoff_ts))
