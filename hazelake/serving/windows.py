"""The serving table: gold windows with the primary key (location_id, window_start)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, isnull, lit, when

from hazelake.lake.gold import WINDOW_KEY, drop_null_locations
from hazelake.schemas import DOUBLE, INT, LONG, TIMESTAMP, build_schema
from hazelake.sources.jdbc import JdbcTable
from hazelake.sources.table import Table, by_day

log = logging.getLogger(__name__)

SERVING_SCHEMA = build_schema(
    location_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    pm25_avg=DOUBLE,
    samples=INT,
    loaded_at=TIMESTAMP,
)
_CONSTRAINTS = {"key": WINDOW_KEY, "required": ("window_end",)}


def open_serving_table(spark: SparkSession, path: str) -> Table:
    """Open the Parquet serving table, partitioned by day."""
    return Table(spark, path, SERVING_SCHEMA, by_day("window_start"), **_CONSTRAINTS)


def open_serving_jdbc_table(
    spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None
) -> JdbcTable:
    """Open the serving table in a database over JDBC."""
    return JdbcTable(spark, url, name, properties or {}, **_CONSTRAINTS)


def to_serving_rows(gold_df: DataFrame) -> DataFrame:
    """Convert gold windows to the serving schema, dropping null locations and adding `loaded_at`."""
    derived_columns = {
        "samples": col("samples").cast("int"),
        "loaded_at": current_timestamp(),
    }
    return (
        drop_null_locations(gold_df)
        .withColumns(derived_columns)
        .select(SERVING_SCHEMA.names)
    )


def load_serving_table(
    gold_df: DataFrame, table: Table | JdbcTable, reject_path: str
) -> int:
    """Overwrite the table with the stored gold windows and return the gold row count.

    Empty gold indicates an upstream failure, so the table is left unchanged. Windows with a null
    location would violate the primary key and are written to `reject_path` instead.
    """
    row_count = gold_df.count()
    log.info("gold holds %d rows", row_count)
    if row_count:
        gold_df.filter("location_id IS NULL").write.parquet(
            reject_path, mode="overwrite"
        )
        table.replace(to_serving_rows(gold_df))
    return row_count


def find_key_violations(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the keys that would be null or duplicated if `incoming_df` were appended."""
    zero = lit(0).cast("long")
    combined_df = stored_df.select(
        *WINDOW_KEY, col("samples").alias("old"), zero.alias("new")
    ).union(incoming_df.select(*WINDOW_KEY, zero, "samples"))
    has_null_key = isnull("location_id") | isnull("window_start")
    violation = when(has_null_key, "null_key").when(count("*") > 1, "duplicate_key")
    return (
        combined_df.groupBy(*WINDOW_KEY)
        .agg(
            violation.alias("violation"),
            F.sum("old").alias("stored_samples"),
            F.sum("new").alias("incoming_samples"),
        )
        .filter("violation IS NOT NULL")
    )
