"""The three serving views: daily averages, recent exceedances and the latest window."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_date,
    date_sub,
    lit,
    max_by,
    to_date,
    unix_date,
)

from hazelake.functions.air_quality import exceed_day_aggs
from hazelake.lake.gold import drop_null_locations
from hazelake.schemas import DATE, DOUBLE, INT, LONG, TIMESTAMP, build_schema
from hazelake.sources.table import LOCATION_BUCKETS, Table, by_location_bucket, by_month

EXCEEDANCE_DAYS = 30

LOCATION_KEY = ("location_id",)
DAY_KEY = ("location_id", "date")

DAILY_VIEW_SCHEMA = build_schema(
    location_id=LONG, date=DATE, pm25_daily_avg=DOUBLE, samples=INT
)
EXCEEDANCE_VIEW_SCHEMA = build_schema(
    location_id=LONG, who_exceed_days=LONG, epa_exceed_days=LONG, avg_pm25_30d=DOUBLE
)
LATEST_VIEW_SCHEMA = build_schema(
    location_id=LONG, last_seen=TIMESTAMP, pm25_avg=DOUBLE, samples=INT
)


class ServingViews(NamedTuple):
    """The tables backing the materialized serving views."""

    daily: Table
    exceedance: Table
    latest: Table


def open_serving_views(
    spark: SparkSession, folder: str, buckets: int = LOCATION_BUCKETS
) -> ServingViews:
    """Open the views in `folder`. `buckets` is the bucket count of the per-location views."""
    by_location = by_location_bucket(buckets)
    return ServingViews(
        Table(spark, f"{folder}/daily", DAILY_VIEW_SCHEMA, by_month("date"), DAY_KEY),
        Table(
            spark,
            f"{folder}/exceedance",
            EXCEEDANCE_VIEW_SCHEMA,
            by_location,
            LOCATION_KEY,
        ),
        Table(spark, f"{folder}/latest", LATEST_VIEW_SCHEMA, by_location, LOCATION_KEY),
    )


def compute_daily_means(windows: DataFrame) -> DataFrame:
    """Compute the unweighted mean of window averages and total samples per location and date."""
    return (
        drop_null_locations(windows)
        .groupBy("location_id", to_date("window_start").alias("date"))
        .agg(avg("pm25_avg").alias("pm25_daily_avg"), F.sum("samples").alias("samples"))
    )


def daily_view(windows: DataFrame) -> DataFrame:
    """Return the daily means, cast to the daily view's schema."""
    return compute_daily_means(windows).withColumn(
        "samples", col("samples").cast("int")
    )


def filter_exceedance_period(
    daily: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Keep daily means dated no earlier than 30 days before `as_of` (default: today)."""
    as_of_date = lit(as_of) if as_of else current_date()
    return daily.filter(col("date") >= date_sub(as_of_date, EXCEEDANCE_DAYS))


def exceedance_view(daily: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Compute each location's recent WHO and EPA exceedance day counts and mean PM2.5."""
    recent_by_location = filter_exceedance_period(daily, as_of).groupBy("location_id")
    return recent_by_location.agg(
        *exceed_day_aggs(), avg("pm25_daily_avg").alias("avg_pm25_30d")
    )


def build_exceedance_history(daily: DataFrame) -> DataFrame:
    """Compute rolling exceedance metrics for every location and date with a daily mean."""
    rolling_window = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-EXCEEDANCE_DAYS, 0)
    )
    return daily.select(
        "location_id",
        col("date").alias("as_of"),
        count("*").over(rolling_window).alias("days"),
        *exceed_day_aggs(over=rolling_window),
        avg("pm25_daily_avg").over(rolling_window).alias("avg_pm25_30d"),
    )


def latest_view(windows: DataFrame) -> DataFrame:
    """Return the latest window for each location, regardless of its age."""
    return (
        drop_null_locations(windows)
        .groupBy("location_id")
        .agg(
            F.max("window_start").alias("last_seen"),
            max_by("pm25_avg", "window_start").alias("pm25_avg"),
            max_by("samples", "window_start").cast("int").alias("samples"),
        )
    )


def refresh_views(
    windows: DataFrame,
    folder: str,
    as_of: datetime.date | None = None,
    buckets: int = LOCATION_BUCKETS,
) -> ServingViews:
    """Rebuild the materialized views from gold or from the serving table, in dependency order.

    Each view is replaced only after its new rows are fully computed and pass the unique key check.
    A failure leaves that view unchanged and skips the remaining views.
    """
    views = open_serving_views(windows.sparkSession, folder, buckets)
    views.daily.replace(daily_view(windows))
    refresh_exceedances(views, as_of)
    views.latest.replace(latest_view(windows))
    return views


def refresh_exceedances(
    views: ServingViews, as_of: datetime.date | None = None
) -> None:
    """Rebuild the exceedance view from the daily view's recent monthly partitions.

    The view covers a rolling period, so it goes stale even when no new data arrives.
    """
    as_of = as_of or datetime.datetime.now(datetime.UTC).date()
    first_month = (as_of - datetime.timedelta(days=EXCEEDANCE_DAYS)).replace(day=1)
    recent_df = views.daily.read(
        [month for month in views.daily.dates() if month >= first_month]
    )
    views.exceedance.replace(exceedance_view(recent_df, as_of))


def join_views_by_location(views: ServingViews) -> DataFrame:
    """Join the metrics from all three views into one row per location."""
    totals_df = (
        views.daily.read()
        .groupBy("location_id")
        .agg(count("*").alias("days"), F.sum("samples").alias("samples"))
    )
    latest_df = views.latest.read().select(
        "location_id", "last_seen", col("pm25_avg").alias("latest_pm25")
    )
    return totals_df.join(views.exceedance.read(), "location_id", "left").join(
        latest_df, "location_id"
    )
