"""Silver layer: valid readings, deduplicated by location and timestamp."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from hazelake.lake.bronze import BRONZE_SCHEMA, conform_to_bronze
from hazelake.lake.withdrawals import (
    record_withdrawn_sensors,
    read_withdrawn_sensors,
    exclude_sensors,
)
from hazelake.operators.joins import null_safe_join
from hazelake.operators.keys import IntegrityError
from hazelake.operators.ordered import number_rows
from hazelake.operators.ranking import first_per_key
from hazelake.operators.sieve import bloom_semi_join
from hazelake.operators.sizing import bounded_tasks
from hazelake.session import configure
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)

VALUE_RANGE = (0.0, 1000.0)

# The timestamp comes first in these keys so that most sort comparisons short-circuit.
READING_KEY = ("ts_ts", "location_id")
SENSOR_READING_KEY = ("ts_ts", "location_id", "sensor_id", "parameter_id")

# Deduplication keeps the version that sorts highest on these columns; nulls sort lowest.
# `appended_at` breaks ties in favour of a topic message over its duplicate in the archive.
VERSION_COLUMNS = ("ingested_at_ts", "message_id", "appended_at")


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table at `path`, which has the same schema and partitioning as bronze."""
    return Table(spark, path, BRONZE_SCHEMA)


def read_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union raw archive, bronze or silver directories using the bronze schema."""
    dfs = [
        conform_to_bronze(configure(spark).read.schema(BRONZE_SCHEMA).parquet(path))
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def is_valid_reading() -> Column:
    """Return whether a row has a timestamp, coordinates and an in-range, non-NaN value."""
    has_required = "ts_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND value IS NOT NULL"
    return expr(has_required) & col("value").between(*VALUE_RANGE)


def filter_valid_readings(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that pass silver validation, without deduplicating."""
    return bronze.filter(is_valid_reading())


def latest_version_sort_order() -> list[Column]:
    """Return the sort order that puts the latest version of a reading first."""
    return [desc(name) for name in VERSION_COLUMNS]


def deduplicate_readings(
    readings: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the most recently ingested reading for each key."""
    return first_per_key(readings, key, latest_version_sort_order())


def clean_readings(bronze: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Silver's rows. The checks come first, so an unusable correction displaces nothing."""
    return deduplicate_readings(filter_valid_readings(bronze), key)


def clean_readings_by_sensor(bronze: DataFrame) -> DataFrame:
    """Validate and deduplicate by `SENSOR_READING_KEY`, counting distinct `versions` per key."""
    version_cols = [*VERSION_COLUMNS, "value", "lat", "lon"]
    return (
        filter_valid_readings(bronze)
        .select(*SENSOR_READING_KEY, *version_cols)
        .distinct()
        .groupBy(*SENSOR_READING_KEY)
        .agg(F.max(struct(*version_cols)).alias("winner"), count("*").alias("versions"))
        .select(
            "location_id",
            "sensor_id",
            "parameter_id",
            "ts_ts",
            *[
                f"winner.{name}"
                for name in ("message_id", "value", "lat", "lon", "ingested_at_ts")
            ],
            "versions",
        )
    )


def filter_by_time_range(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Return the readings between two ISO-8601 timestamps, inclusive.

    The `event_date` predicate is logically redundant but enables partition pruning.
    """
    start_ts = lit(start).cast("timestamp")
    end_ts = lit(end).cast("timestamp")
    partition_filter = col("event_date").between(to_date(start_ts), to_date(end_ts))
    return readings.filter(partition_filter & col("ts_ts").between(start_ts, end_ts))


def scan_time_range(silver: DataFrame, start: str, end: str) -> DataFrame:
    """Return the readings in a time range, with a chronological `reading_no` per sensor."""
    readings = filter_by_time_range(silver, start, end).select(
        "message_id", "sensor_id", "location_id", "parameter_id", "ts_ts", "value"
    )
    return number_rows(readings, ["sensor_id"], ["ts_ts", "message_id"], "reading_no")


def build_silver(
    spark: SparkSession,
    sources: Sequence[str],
    target: str,
    key: Sequence[str] = READING_KEY,
) -> Table:
    """Rebuild the silver table at `target` from raw archives or bronze directories.

    Sensors previously withdrawn from the table remain excluded.
    """
    if not sources or target in sources:
        raise ValueError(
            f"{target} must be built from other folders, not from {list(sources)}"
        )
    bronze = read_readings(spark, *sources)
    silver = silver_table(spark, target)
    withdrawn_sensors = read_withdrawn_sensors(silver)
    with bounded_tasks(bronze):
        silver.overwrite(
            clean_readings(exclude_sensors(bronze, withdrawn_sensors), key),
            key=list(key),
        )
    # Rebuilding a corrupted table clears its directory, including the withdrawn sensor list.
    record_withdrawn_sensors(silver, withdrawn_sensors)
    return silver


def get_dedup_key(silver: Table) -> Sequence[str]:
    """Return the deduplication key columns of a silver table."""
    return silver.settings().get("key", READING_KEY)


def merge_into_silver(silver: Table, batch: DataFrame) -> DataFrame:
    """Upsert bronze rows into silver, rewriting only the date partitions that change.

    Returns the cleaned batch with an `outcome` per row: `inserted`, `replaced`, or `kept` if the
    existing row is retained. `stored_parameter_id` is the existing row's pollutant. Exact ties
    keep the existing row, so the merge is idempotent. Rows are matched on the table's
    deduplication key. Readings from withdrawn sensors are excluded.
    """
    silver.recover()
    key = get_dedup_key(silver)
    filtered_batch = exclude_sensors(batch, read_withdrawn_sensors(silver))
    with bounded_tasks(batch):
        incoming = materialize(
            clean_readings(filtered_batch, key).select(BRONZE_SCHEMA.names)
        )
    existing = silver.read(collect_partition_values(incoming))
    with bounded_tasks(incoming, existing):
        return _upsert_clean_readings(silver, incoming, existing, key)


def _upsert_clean_readings(
    silver: Table, incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare clean readings with `existing` rows for their dates and upsert new or newer ones."""
    existing_versions = existing.select(
        *key,
        struct(*VERSION_COLUMNS).alias("stored_version"),
        col("parameter_id").alias("stored_parameter_id"),
    )
    outcome = (
        when(isnull("stored_version"), "inserted")
        .when(struct(*VERSION_COLUMNS) > col("stored_version"), "replaced")
        .otherwise("kept")
    )
    update_candidates = incoming.filter(col("event_date").isin(silver.dates()))
    matched_versions = bloom_semi_join(
        existing_versions, update_candidates.select(*key)
    )
    merge_results = materialize(
        null_safe_join(incoming, matched_versions, key, "left")
        .withColumn("outcome", outcome)
        .drop("stored_version")
    )
    if "key" not in silver.settings() and merge_results.count() > incoming.count():
        raise IntegrityError(
            f"{silver.path} was built with another key than {key}; rebuild it"
        )
    upserts = merge_results.filter(col("outcome") != "kept").select(BRONZE_SCHEMA.names)
    if dates := collect_partition_values(upserts):
        silver.amend(
            dates,
            merge_results.filter(col("outcome") == "replaced").select(*key),
            upserts,
        )
    log.info("merged a batch into %d dates of %s", len(dates), silver.path)
    return merge_results
