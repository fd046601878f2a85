"""Reports comparing the live and history feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    date_trunc,
    isnull,
    lit,
    when,
)

from hazelake.collectors.history import HISTORY_RECORD_SCHEMA, extract_history_records
from hazelake.collectors.live import extract_live_readings
from hazelake.collectors.pages import HTTP_OK, parse_valid_pages, parse_page_body
from hazelake.functions.parsing import evaluate_once
from hazelake.functions.time import parse_iso_timestamp

_HTTP_TOO_MANY_REQUESTS = 429


def audit_fetches(latest_pages: DataFrame, history_pages: DataFrame) -> DataFrame:
    """Count requests and fetched records by feed, hour and outcome."""
    columns = ["fetched_at", "http_status", "body"]
    requests = parse_page_body(
        latest_pages.select(lit("latest").alias("feed"), *columns).unionByName(
            history_pages.select(lit("history").alias("feed"), *columns)
        )
    )
    status = col("http_status")
    record_count = array_size("content.results")
    outcome = (
        when(status == _HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(status.between(500, 599), "server_error")
        .when(status != HTTP_OK, "refused")
        .when(isnull("content"), "broken")
        .when(record_count > 0, "ok")
        .otherwise("empty")
    )
    fetched_count = when(col("outcome") == "ok", record_count).otherwise(0)
    return (
        requests.withColumns(
            {"hour_start": date_trunc("hour", "fetched_at"), "outcome": outcome}
        )
        .groupBy("feed", "hour_start", "outcome")
        .agg(count("*").alias("requests"), F.sum(fetched_count).alias("records"))
    )


def compute_feed_overlap(
    latest_pages: DataFrame, history_pages: DataFrame
) -> DataFrame:
    """Count each sensor's records per feed and the timestamps present in both feeds."""
    live = extract_live_readings(latest_pages).withColumn(
        "ts_ts", evaluate_once(parse_iso_timestamp("ts"))
    )
    history = extract_history_records(
        parse_valid_pages(history_pages, HISTORY_RECORD_SCHEMA)
    )
    records = live.select("sensor_id", "ts_ts", lit(True).alias("is_live")).unionByName(
        history.select("sensor_id", "ts_ts", lit(False).alias("is_live"))
    )
    counts_by_timestamp = (
        records.filter("sensor_id IS NOT NULL AND ts_ts IS NOT NULL")
        .groupBy("sensor_id", "ts_ts")
        .agg(
            count_if("is_live").alias("live"),
            count_if(~col("is_live")).alias("history"),
        )
    )
    return counts_by_timestamp.groupBy("sensor_id").agg(
        F.sum("live").alias("live_records"),
        F.sum("history").alias("history_records"),
        count("*").alias("instants"),
        count_if((col("live") > 0) & (col("history") > 0)).alias("shared_instants"),
        F.min("ts_ts").alias("first_ts"),
        F.max("ts_ts").alias("last_ts"),
    )
