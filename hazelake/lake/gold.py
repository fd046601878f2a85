"""Gold layer: average readings per location over tumbling time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    timestamp_add,
    to_date,
)

from hazelake.functions.air_quality import is_pm25, pm25_value
from hazelake.functions.time import (
    DAY_SECONDS,
    WINDOW_MINUTES,
    floor_time,
    minutes_interval,
)
from hazelake.lake.bronze import conform_to_bronze
from hazelake.lake.silver import filter_valid_readings
from hazelake.operators.sieve import bloom_semi_join
from hazelake.schemas import DATE, DOUBLE, LONG, TIMESTAMP, build_schema
from hazelake.session import configure
from hazelake.sources import files
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table, collect_partition_values

GOLD_SCHEMA = build_schema(
    event_date=DATE,
    location_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    pm25_avg=DOUBLE,
    samples=LONG,
)
WINDOW_KEY = ("location_id", "window_start")


def gold_table(spark: SparkSession, path: str) -> Table:
    """Return the gold table at `path`, partitioned by `event_date`."""
    return Table(spark, path, GOLD_SCHEMA)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold directory. A missing `window_end` defaults to 15 minutes after the start."""
    df = configure(spark).read.schema(GOLD_SCHEMA).parquet(path)
    if not files.list_child_names(spark, path, "event_date="):
        df = df.withColumn("event_date", to_date("window_start"))
    default_end = col("window_start") + minutes_interval(WINDOW_MINUTES)
    return df.withColumn("window_end", coalesce("window_end", default_end)).select(
        GOLD_SCHEMA.names
    )


def with_window_start(
    readings: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Add `window_start`, the start of the window that each reading falls into."""
    _validate_window_minutes(window_minutes)
    return readings.withColumn("window_start", floor_time("ts_ts", window_minutes))


def aggregate_all_pollutant_windows(
    silver: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Average readings by location and window, regardless of pollutant."""
    windows = (
        with_window_start(silver, window_minutes)
        .groupBy(*WINDOW_KEY)
        .agg(*window_aggs())
    )
    return conform_to_gold(windows, window_minutes)


def pm25_windows(silver: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Average PM2.5 readings by location and window. Null locations are grouped together."""
    return aggregate_all_pollutant_windows(silver.filter(is_pm25()), window_minutes)


def aggregate_multi_resolution_windows(
    silver: DataFrame, durations: Sequence[int]
) -> DataFrame:
    """Average PM2.5 readings over several window durations (in minutes) in a single pass."""
    for duration in durations:
        _validate_window_minutes(duration)
    duration = col("window_minutes")
    window_end = timestamp_add("MINUTE", duration, "window_start")
    return (
        silver.filter(is_pm25())
        .withColumn("window_minutes", explode(lit(sorted(set(durations)))))
        .groupBy(
            duration, "location_id", floor_time("ts_ts", duration).alias("window_start")
        )
        .agg(*window_aggs())
        .select(
            duration, *WINDOW_KEY, window_end.alias("window_end"), "pm25_avg", "samples"
        )
    )


def window_aggs() -> list[Column]:
    """Return the `pm25_avg` and `samples` aggregate expressions."""
    return [avg("value").alias("pm25_avg"), count("*").alias("samples")]


def pm25_aggs() -> list[Column]:
    """Return `pm25_avg` and `samples` aggregates over only a group's PM2.5 readings, if any."""
    return [avg(pm25_value()).alias("pm25_avg"), count(pm25_value()).alias("samples")]


def conform_to_gold(
    windows: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Derive `event_date` and `window_end` from `window_start` and select the gold columns."""
    derived_cols = {
        "event_date": to_date("window_start"),
        "window_end": col("window_start") + minutes_interval(window_minutes),
    }
    return windows.withColumns(derived_cols).select(GOLD_SCHEMA.names)


def drop_null_locations(df: DataFrame) -> DataFrame:
    """Drop rows with a null `location_id`, which cannot be served or displayed."""
    return df.filter("location_id IS NOT NULL")


def build_gold(
    silver: DataFrame, target: str, window_minutes: int = WINDOW_MINUTES
) -> Table:
    """Overwrite the gold table at `target` with PM2.5 window averages from `silver`."""
    gold = gold_table(silver.sparkSession, target)
    gold.overwrite(
        pm25_windows(_revalidate_silver(silver), window_minutes),
        window_minutes=window_minutes,
    )
    return gold


def build_plain_gold(
    silver: DataFrame, target: str, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Overwrite `target` with unpartitioned all-pollutant window averages and read them back.

    Existing data is replaced only after all new windows have been computed.
    """
    windows = aggregate_all_pollutant_windows(
        _revalidate_silver(silver), window_minutes
    ).drop("event_date")
    if files.exists(silver.sparkSession, target):
        windows = materialize(windows)
    windows.write.parquet(target, mode="overwrite")
    return silver.sparkSession.read.schema(windows.schema).parquet(target)


def get_stored_window_minutes(gold: Table) -> int:
    """Return the table's window duration, checking that dates can be recomputed independently."""
    window_minutes = gold.settings().get("window_minutes", WINDOW_MINUTES)
    if DAY_SECONDS % (window_minutes * 60):
        raise ValueError(
            f"windows of {window_minutes} minutes cross midnight; rebuild gold"
        )
    return window_minutes


def recompute_windows(
    silver: Table, window_keys: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Recompute the PM2.5 windows in `window_keys` from only the matching silver readings."""
    silver_df = silver.read(
        collect_partition_values(window_keys, to_date("window_start"))
    )
    readings = with_window_start(silver_df, window_minutes)
    return pm25_windows(
        bloom_semi_join(readings, window_keys.select(*WINDOW_KEY)), window_minutes
    )


def update_gold(gold: Table, silver: Table, merged_batch: DataFrame) -> None:
    """Recompute the gold windows affected by a batch that has been merged into silver.

    Only affected date partitions are rewritten. Windows are recomputed even if the batch did not
    change their silver rows, so a rerun recovers from a failure after the merge.
    """
    window_minutes = get_stored_window_minutes(gold)
    if dates := collect_partition_values(merged_batch):
        windowed = with_window_start(merged_batch, window_minutes)
        affected_keys = materialize(windowed.select(*WINDOW_KEY).distinct())
        gold.recover()
        gold.amend(
            dates,
            affected_keys,
            recompute_windows(silver, affected_keys, window_minutes),
        )


def _revalidate_silver(silver: DataFrame) -> DataFrame:
    """Revalidate silver, since other writers may leave invalid rows or unparsed timestamps."""
    configure(silver.sparkSession)
    return filter_valid_readings(
        silver if "ts_ts" in silver.columns else conform_to_bronze(silver)
    )


def _validate_window_minutes(window_minutes: int) -> None:
    if window_minutes < 1:
        raise ValueError(f"a window lasts at least one minute, not {window_minutes}")
