"""Build the dashboard sheets from an export folder, applying user-selected parameters."""

from collections.abc import Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hazelake.dashboard import sheets
from hazelake.dashboard.layouts import read_export
from hazelake.functions.air_quality import exceed_days_column


class Workbook(NamedTuple):
    """The data for each dashboard sheet."""

    trend: DataFrame
    calendar: DataFrame
    leaderboard: DataFrame

    def marks(self) -> DataFrame:
        """Union all sheets with their plotted `value`. Key columns of other sheets are null."""
        sheet_columns = {
            "trend": (["window_start"], "rolling_pm25"),
            "calendar": (["weekday_index", "month"], "pm25_mean"),
            "leaderboard": (["location_id"], "exceed_days"),
        }
        sheet_dfs = [
            getattr(self, sheet).select(
                lit(sheet).alias("sheet"),
                *keys,
                col(value_col).cast("double").alias("value")
            )
            for sheet, (keys, value_col) in sheet_columns.items()
        ]
        marks_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), sheet_dfs
        )
        return marks_df.select(*marks_df.drop("value").columns, "value")


def build_workbook(
    spark: SparkSession,
    export_dir: str,
    rolling_points: int = sheets.ROLLING_POINTS,
    threshold: str = "WHO",
    location_ids: Collection[int] | None = None,
) -> Workbook:
    """Build the rolling trend, the calendar and the leaderboard for the WHO or EPA limit.

    The `location_ids` filter applies to every sheet, before the leaderboard is ranked. Raises an
    error identifying any missing file or required column.
    """

    def read_source(name: str, *required_cols: str) -> DataFrame:
        df = read_export(spark, export_dir, name, ["location_id", *required_cols])
        return (
            df if location_ids is None else sheets.filter_by_locations(df, location_ids)
        )

    days_col = exceed_days_column(threshold)
    return Workbook(
        sheets.build_trend(
            read_source("ts_15min", "window_start", "pm25_avg"), rolling_points
        ),
        sheets.build_calendar(read_source("daily", "date", "pm25_daily_avg")),
        sheets.rank_most_polluted(
            read_source("exceedance_30d", "avg_pm25", days_col), [threshold]
        ),
    )
