"""PM2.5 aggregates by country, calendar period and air-quality category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hour,
    min_by,
    percentile,
    struct,
    year,
)

from hazelake.collectors.listings import with_country
from hazelake.functions.air_quality import classify_pm25, exceed_day_aggs
from hazelake.functions.time import month_start, weekday_name
from hazelake.lake.gold import WINDOW_KEY, drop_null_locations
from hazelake.operators.ordered import quantile, rank_values


def aggregate_by_weekday_hour(windows: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute mean and exact median PM2.5 by country, weekday and hour."""
    group_keys = ["country", "dow", "hour"]
    enriched = with_country(drop_null_locations(windows), locations).select(
        *WINDOW_KEY,
        "pm25_avg",
        "country",
        weekday_name("window_start").alias("dow"),
        hour("window_start").alias("hour"),
    )
    return (
        rank_values(enriched, group_keys, "pm25_avg")
        .groupBy(group_keys)
        .agg(
            count("*").alias("windows"),
            count_distinct("location_id").alias("locations"),
            avg("pm25_avg").alias("pm25_mean"),
            quantile("pm25_avg", 0.5).alias("pm25_median"),
        )
    )


def rollup_by_country_month(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up PM2.5 and exceedance days by country and month. A null key marks a total row."""
    return (
        with_country(daily, locations)
        .withColumn("month", month_start("date"))
        .rollup("country", "month")
        .agg(
            count_distinct("location_id").alias("locations"),
            count("*").alias("location_days"),
            avg("pm25_daily_avg").alias("pm25_mean"),
            *exceed_day_aggs(),
        )
        .filter("location_days > 0")
    )


def compute_annual_summaries(daily: DataFrame) -> DataFrame:
    """Summarise PM2.5 by location and year.

    Each group has at most 366 rows, so an exact percentile is cheap.
    """
    earliest_worst_date = min_by("date", struct(-col("pm25_daily_avg"), "date"))
    return daily.groupBy("location_id", year("date").alias("year")).agg(
        count("*").alias("days"),
        avg("pm25_daily_avg").alias("pm25_mean"),
        percentile("pm25_daily_avg", 0.98).alias("pm25_p98"),
        F.max("pm25_daily_avg").alias("pm25_max"),
        earliest_worst_date.alias("worst_date"),
        *exceed_day_aggs(),
    )


def compute_category_shares(windows: DataFrame) -> DataFrame:
    """Compute the share of windows in each air-quality category, by location and month."""
    month = month_start("event_date").alias("month")
    category = classify_pm25("pm25_avg").alias("category")
    counts = (
        drop_null_locations(windows)
        .groupBy("location_id", month, category)
        .agg(count("*").alias("windows"))
    )
    monthly_total = F.sum("windows").over(Window.partitionBy("location_id", "month"))
    return counts.withColumn("share", col("windows") / monthly_total)
