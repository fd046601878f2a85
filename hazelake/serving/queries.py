"""Entry points for running serving jobs on a dataset directory, with tables in scratch space."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hazelake.lake.gold import pm25_windows
from hazelake.lake.inputs import (
    load_archive_gold,
    materialise_archive_silver,
    load_topic_bronze,
)
from hazelake.lake.silver import clean_readings, merge_into_silver
from hazelake.serving import incremental, views, windows
from hazelake.sources.scratch import materialize, scratch_path

AS_OF = datetime.date(2025, 9, 1)


def serving_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current gold windows into the serving table and return its rows."""
    table = windows.open_serving_table(spark, scratch_path(spark, "serving"))
    gold = materialize(load_archive_gold(spark, data_dir))
    windows.load_serving_table(gold, table, scratch_path(spark, "rejects"))
    return table.read()


def serving_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key violations that appending topic windows to archive windows would cause."""
    incoming = pm25_windows(clean_readings(load_topic_bronze(spark, data_dir)))
    return windows.find_key_violations(load_archive_gold(spark, data_dir), incoming)


def daily_average_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily PM2.5 averages over its full history."""
    return views.daily_view(load_archive_gold(spark, data_dir))


def exceedance_30d_view(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Count each location's days above the WHO and EPA limits, starting 30 days before `as_of`."""
    return views.exceedance_view(
        views.compute_daily_means(load_archive_gold(spark, data_dir)), as_of
    )


def exceedance_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day exceedance metrics as of each daily refresh date."""
    return views.build_exceedance_history(
        views.compute_daily_means(load_archive_gold(spark, data_dir))
    )


def latest_window_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15-minute PM2.5 window for each location."""
    return views.latest_view(load_archive_gold(spark, data_dir))


def serving_views_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Refresh the three materialized views and join them by location."""
    gold = materialize(load_archive_gold(spark, data_dir))
    return views.join_views_by_location(
        views.refresh_views(gold, scratch_path(spark, "views"), as_of)
    )


def serving_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic data into the archive's serving table; return inserts, updates and deletes."""
    silver = materialise_archive_silver(spark, data_dir)
    table = windows.open_serving_table(spark, scratch_path(spark, "serving"))
    table.overwrite(windows.to_serving_rows(pm25_windows(silver.read())))
    merged = merge_into_silver(silver, load_topic_bronze(spark, data_dir))
    return incremental.upsert_serving_windows(table, silver, merged)


def daily_view_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic data into the archive's daily view and return it with refreshed rows flagged."""
    silver = materialise_archive_silver(spark, data_dir)
    view = views.open_serving_views(spark, scratch_path(spark, "views")).daily
    view.overwrite(views.daily_view(pm25_windows(silver.read())))
    merged = merge_into_silver(silver, load_topic_bronze(spark, data_dir))
    affected_keys = incremental.update_daily_view(view, silver, merged)
    refresh_flags = affected_keys.withColumn("refreshed", lit(True))
    return (
        view.read()
        .join(refresh_flags, list(views.DAY_KEY), "left")
        .fillna({"refreshed": False})
    )


def latest_view_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic data into the archive's latest view and return it with `previous_last_seen`."""
    silver = materialise_archive_silver(spark, data_dir)
    view = views.open_serving_views(spark, scratch_path(spark, "views")).latest
    view.overwrite(views.latest_view(pm25_windows(silver.read())))
    merged = merge_into_silver(silver, load_topic_bronze(spark, data_dir))
    affected_locations = incremental.update_latest_view(view, silver, merged)
    previous = when(col("touched"), col("previous_last_seen")).otherwise(
        col("last_seen")
    )
    return (
        view.read()
        .join(
            affected_locations.withColumn("touched", lit(True)), "location_id", "left"
        )
        .select(*views.LATEST_VIEW_SCHEMA.names, previous.alias("previous_last_seen"))
    )
