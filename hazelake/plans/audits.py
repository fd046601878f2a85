"""Audit metrics for reconciling the stored outputs of a pipeline run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from hazelake.functions.air_quality import exceeds
from hazelake.lake.gold import drop_null_locations
from hazelake.plans.lakehouse import Lakehouse
from hazelake.plans.runs import PublishedOutputs


def count_rows_by_layer(lake: Lakehouse) -> DataFrame:
    """Return the bronze, silver and gold row counts and the gold sample total for each date."""
    bronze = (
        lake.bronze.read().groupBy("event_date").agg(count("*").alias("bronze_rows"))
    )
    silver = (
        lake.silver.read().groupBy("event_date").agg(count("*").alias("silver_rows"))
    )
    gold = (
        lake.gold.read()
        .groupBy("event_date")
        .agg(count("*").alias("gold_rows"), F.sum("samples").alias("gold_samples"))
    )
    return (
        bronze.join(silver, "event_date", "left")
        .join(gold, "event_date", "left")
        .fillna(0)
    )


def audit_location_metrics(lake: Lakehouse, published: PublishedOutputs) -> DataFrame:
    """Return metrics from each table, view and the daily file for every location in silver."""

    def count_by_location(df: DataFrame, output_col: str) -> DataFrame:
        return (
            drop_null_locations(df)
            .groupBy("location_id")
            .agg(count("*").alias(output_col))
        )

    views = published.views
    metric_dfs = [
        count_by_location(lake.silver.read(), "silver_rows"),
        count_by_location(lake.gold.read(), "gold_rows"),
        count_by_location(lake.serving.read(), "serving_rows"),
        count_by_location(views.daily.read(), "view_days"),
        views.exceedance.read().select(
            "location_id", "who_exceed_days", "avg_pm25_30d"
        ),
        views.latest.read().selectExpr(
            "location_id", "last_seen", "pm25_avg AS latest_pm25"
        ),
        count_by_location(published.files["daily"], "file_days"),
    ]
    metrics = reduce(
        lambda left, right: left.join(right, "location_id", "left"), metric_dfs
    )
    return metrics.fillna(
        0, [name for name, dtype in metrics.dtypes if dtype == "bigint"]
    )


def reconcile_daily_view_with_file(published: PublishedOutputs) -> DataFrame:
    """Count locations per date in the daily view and file, in total and above the WHO limit."""

    def count_by_date(daily: DataFrame, prefix: str) -> DataFrame:
        return daily.groupBy("date").agg(
            count("*").alias(f"{prefix}_locations"),
            count_if(exceeds("pm25_daily_avg", "WHO")).alias(f"{prefix}_over_who"),
        )

    return (
        count_by_date(published.views.daily.read(), "view")
        .join(count_by_date(published.files["daily"], "file"), "date", "left")
        .select(
            "date", "view_locations", "file_locations", "view_over_who", "file_over_who"
        )
        .fillna(0)
    )
