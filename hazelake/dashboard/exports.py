"""Write the dashboard's CSV files.

Each export overwrites its own subdirectory of the export directory and returns the rows read back.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from hazelake.dashboard import assets
from hazelake.dashboard.scope import Scope, build_dashboard_scope
from hazelake.lake.gold import WINDOW_KEY
from hazelake.sources.csv_files import write_csv
from hazelake.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """The exported windows with their `row_no`, plus input and output row counts."""

    windows: DataFrame
    rows_read: int
    rows_written: int


def export_timeseries(scope: Scope, export_dir: str) -> DataFrame:
    """Write `ts_15min`: time series of the best-covered locations, sorted by location and time."""
    return write_csv(
        assets.build_top_timeseries(scope).orderBy(*WINDOW_KEY),
        f"{export_dir}/ts_15min",
    )


def export_daily(scope: Scope, export_dir: str) -> DataFrame:
    """Write `daily`: the daily means of all locations with their exceedance flags."""
    return write_csv(assets.build_daily_exceedance(scope), f"{export_dir}/daily")


def export_map(scope: Scope, silver: DataFrame, export_dir: str) -> DataFrame:
    """Write `latest_map`: each location's latest position and 24-hour median PM2.5."""
    return write_csv(assets.latest_map(scope, silver), f"{export_dir}/latest_map")


def export_leaderboard(scope: Scope, export_dir: str) -> DataFrame:
    """Write `exceedance_30d`: the leaderboard of all locations, most WHO exceedance days first."""
    leaderboard = assets.build_leaderboard(scope).orderBy(
        *assets.leaderboard_sort_order()
    )
    return write_csv(leaderboard, f"{export_dir}/exceedance_30d")


def export_dashboard(
    gold: DataFrame, silver: DataFrame, export_dir: str
) -> dict[str, DataFrame]:
    """Write all four exports from the same version of the stored gold and silver tables."""
    return export_scope(build_dashboard_scope(gold), silver, export_dir)


def export_scope(
    scope: Scope, silver: DataFrame, export_dir: str
) -> dict[str, DataFrame]:
    """Write all four exports for an existing scope."""
    return {
        "ts_15min": export_timeseries(scope, export_dir),
        "daily": export_daily(scope, export_dir),
        "latest_map": export_map(scope, silver, export_dir),
        "exceedance_30d": export_leaderboard(scope, export_dir),
    }


def export_snapshot(
    gold: DataFrame, export_dir: str, rows: int = assets.SNAPSHOT_ROWS
) -> Snapshot:
    """Write `snapshot`: one file with the stored gold table's latest `rows` windows, oldest first."""
    windows = materialize(assets.build_latest_snapshot(gold, rows))
    sorted_windows = windows.coalesce(1).sortWithinPartitions("row_no").drop("row_no")
    exported = write_csv(sorted_windows, f"{export_dir}/snapshot")
    snapshot = Snapshot(windows, gold.count(), exported.count())
    log.info(
        "snapshot read %d rows and wrote %d", snapshot.rows_read, snapshot.rows_written
    )
    return snapshot


def build_inventory(
    tables: dict[str, DataFrame], label_col: str = "asset"
) -> DataFrame:
    """Return one row per named table with its counts of `records` and distinct `locations`."""
    counts = [
        df.agg(
            lit(name).alias(label_col),
            count("*").alias("records"),
            count_distinct("location_id").alias("locations"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
