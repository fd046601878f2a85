"""Jobs that incrementally update silver and its derived tables, accepting arbitrarily late data.

With unbounded lateness, any past reading may still be replaced, so the stored silver table itself
serves as the state. After upserting a batch into silver, a job recomputes only the affected rows
of its own table, reading only the relevant date partitions.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    isnull,
    max_by,
    sequence,
    to_date,
    try_divide,
    when,
)

from hazelake.collectors.listings import with_country
from hazelake.dashboard.positions import latest_position_aggs
from hazelake.functions.air_quality import classify_pm25, exceeds, is_pm25, pm25_value
from hazelake.functions.time import WINDOW_MINUTES, minutes_interval
from hazelake.lake.bronze import BRONZE_SCHEMA
from hazelake.lake.gold import (
    GOLD_SCHEMA,
    WINDOW_KEY,
    conform_to_gold,
    drop_null_locations,
    pm25_aggs,
    with_window_start,
)
from hazelake.lake.silver import READING_KEY, VERSION_COLUMNS, clean_readings
from hazelake.operators.newest import with_fallback_to_history
from hazelake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from hazelake.serving.views import DAY_KEY, LOCATION_KEY
from hazelake.sources.live_table import (
    NUM_SLOTS,
    LiveTableSpec,
    LiveTable,
    make_key_filter,
)
from hazelake.sources.table import (
    BY_EVENT_DATE,
    LOCATION_BUCKETS,
    by_location_bucket,
    by_month,
)
from hazelake.sources.topic import Topic
from hazelake.streaming.jobs import UpsertJob

SLIDING_WINDOW_MINUTES = 60

ALERTS_SCHEMA = build_schema(
    location_id=LONG, date=DATE, threshold=STRING, pm25_daily_avg=DOUBLE, windows=LONG
)
LIVE_MAP_SCHEMA = build_schema(
    location_id=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    last_seen=TIMESTAMP,
    pm25=DOUBLE,
    pm25_at=TIMESTAMP,
    category=STRING,
)
COUNTRY_MEANS_SCHEMA = build_schema(
    country=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    readings=LONG,
    pm25_mean=DOUBLE,
    pm25_max=DOUBLE,
)

_COUNTRY_KEY = ("country", "window_start")


class LiveSilver(UpsertJob):
    """Upserts readings into the silver table, keeping the latest version of each."""

    layout = LiveTableSpec(
        "silver", BRONZE_SCHEMA, BY_EVENT_DATE, READING_KEY, VERSION_COLUMNS
    )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write_batch(batch_id, clean_readings(rows))


class SilverDerivedJob(UpsertJob):
    """Base class for jobs whose output table is derived from silver."""

    @property
    def silver(self) -> LiveTable:
        """The silver table of cleaned readings processed so far."""
        return LiveSilver.layout.open(self.spark, self.folder, self.fold_every)

    def tables(self) -> list[LiveTable]:
        return [self.silver, self.table]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        new_readings = self.silver.write_batch(batch_id, clean_readings(rows))
        self.table.write_batch(batch_id, self.revise(new_readings, batch_id))

    @abstractmethod
    def revise(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Compute changes to the output table after `new_readings` have been written to silver."""


class LiveGold(SilverDerivedJob):
    """Maintains the 15-minute PM2.5 windows, deleting those with no remaining readings."""

    layout = LiveTableSpec("gold", GOLD_SCHEMA, BY_EVENT_DATE, WINDOW_KEY)

    def revise(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        filter_affected_windows = make_key_filter(
            with_window_start(new_readings), *WINDOW_KEY
        )
        readings = self.silver.lookup(
            lambda df: filter_affected_windows(with_window_start(df)), new_readings
        )
        return conform_to_gold(_aggregate_pm25_windows(readings)).withColumn(
            "deleted", col("samples") == 0
        )


class ExceedanceAlerts(SilverDerivedJob):
    """Creates, updates and retracts an alert for each location and day above a health threshold."""

    layout = LiveTableSpec("alerts", ALERTS_SCHEMA, by_month("date"), DAY_KEY)

    def revise(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        filter_affected_days = make_key_filter(
            drop_null_locations(new_readings), "location_id", "event_date"
        )
        readings = self.silver.lookup(filter_affected_days, new_readings)
        threshold = when(exceeds("pm25_daily_avg", "EPA"), "EPA").when(
            exceeds("pm25_daily_avg", "WHO"), "WHO"
        )
        return (
            _aggregate_pm25_windows(readings)
            .groupBy("location_id", to_date("window_start").alias("date"))
            .agg(
                avg("pm25_avg").alias("pm25_daily_avg"),
                count("pm25_avg").alias("windows"),
            )
            .withColumns({"threshold": threshold, "deleted": isnull(threshold)})
        )


class LiveMap(SilverDerivedJob):
    """Maintains each location's latest position and latest PM2.5 value."""

    layout = LiveTableSpec("map", LIVE_MAP_SCHEMA, by_location_bucket(), LOCATION_KEY)

    def __init__(
        self,
        topic: Topic,
        folder: str,
        fold_every: int = NUM_SLOTS,
        buckets: int = LOCATION_BUCKETS,
    ) -> None:
        super().__init__(topic, folder, fold_every)
        self.layout = self.layout._replace(partitioning=by_location_bucket(buckets))

    def revise(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        affected_keys = drop_null_locations(new_readings).select(*READING_KEY)
        stored = self.cached(
            self.table.lookup_before(
                batch_id, make_key_filter(affected_keys, "location_id")
            )
        )
        stored_timestamps = explode(array_compact(array("last_seen", "pm25_at"))).alias(
            "ts_ts"
        )
        candidate_keys = affected_keys.unionByName(
            stored.select("location_id", stored_timestamps)
        )
        readings = self.silver.lookup(
            make_key_filter(candidate_keys, *READING_KEY),
            _select_event_dates(candidate_keys, "ts_ts"),
        )

        def recompute_from_history(locations: DataFrame, dates: list) -> DataFrame:
            filter_locations = make_key_filter(locations, "location_id")
            date_predicate = col("event_date").isin(dates)
            history = self.silver.lookup_in(
                dates, lambda df: filter_locations(df.filter(date_predicate))
            )
            return _build_live_map_rows(filter_locations(readings).unionByName(history))

        updated = self.cached(_build_live_map_rows(readings))
        return with_fallback_to_history(
            stored,
            updated,
            "location_id",
            "pm25_at",
            self.silver.dates,
            recompute_from_history,
        )


class CountryMeans(SilverDerivedJob):
    """Maintains each country's mean PM2.5 over one-hour windows sliding every 15 minutes."""

    def __init__(
        self,
        topic: Topic,
        folder: str,
        locations: DataFrame,
        fold_every: int = NUM_SLOTS,
    ) -> None:
        super().__init__(topic, folder, fold_every)
        self.locations = locations

    layout = LiveTableSpec(
        "means", COUNTRY_MEANS_SCHEMA, by_month("window_start"), _COUNTRY_KEY
    )

    def revise(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the affected sliding windows.

        Readings are pre-aggregated into 15-minute buckets, each then exploded into four windows.
        """
        max_shift_minutes = SLIDING_WINDOW_MINUTES - WINDOW_MINUTES
        affected_buckets = self.cached(
            self._by_country_quarter(new_readings).select(*_COUNTRY_KEY).distinct()
        )
        affected_windows = _explode_window_shifts(
            affected_buckets, -max_shift_minutes, 0
        )
        required_buckets = _explode_window_shifts(
            affected_buckets, -max_shift_minutes, max_shift_minutes
        )
        filter_required_buckets = make_key_filter(required_buckets, *_COUNTRY_KEY)
        readings = self.silver.lookup(
            lambda df: filter_required_buckets(self._by_country_quarter(df)),
            _select_event_dates(required_buckets, "window_start"),
        )
        pm25 = pm25_value()
        bucket_stats = (
            self._by_country_quarter(readings)
            .groupBy(*_COUNTRY_KEY)
            .agg(
                count(pm25).alias("n"),
                F.sum(pm25).alias("sum"),
                F.max(pm25).alias("max"),
            )
        )
        return (
            make_key_filter(affected_windows, *_COUNTRY_KEY)(
                _explode_window_shifts(bucket_stats, -max_shift_minutes, 0)
            )
            .groupBy(*_COUNTRY_KEY)
            .agg(
                (col("window_start") + minutes_interval(SLIDING_WINDOW_MINUTES)).alias(
                    "window_end"
                ),
                F.sum("n").alias("readings"),
                try_divide(F.sum("sum"), F.sum("n")).alias("pm25_mean"),
                F.max("max").alias("pm25_max"),
                (F.sum("n") == 0).alias("deleted"),
            )
        )

    def _by_country_quarter(self, readings: DataFrame) -> DataFrame:
        return with_window_start(
            with_country(drop_null_locations(readings), self.locations)
        )


def _select_event_dates(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.select(to_date(timestamp_column).alias("event_date"))


def _aggregate_pm25_windows(readings: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by window. Windows with only other pollutants get a row with 0 samples."""
    return with_window_start(readings).groupBy(*WINDOW_KEY).agg(*pm25_aggs())


def _build_live_map_rows(readings: DataFrame) -> DataFrame:
    pm25_at = when(is_pm25(), col("ts_ts"))
    latest_by_location = readings.groupBy("location_id").agg(
        *latest_position_aggs(),
        max_by("value", pm25_at).alias("pm25"),
        F.max(pm25_at).alias("pm25_at"),
    )
    return latest_by_location.withColumn("category", classify_pm25("pm25"))


def _explode_window_shifts(
    windows: DataFrame, min_shift_minutes: int, max_shift_minutes: int
) -> DataFrame:
    """Explode each row into one row per 15-minute shift of its start in the inclusive range."""
    start = col("window_start")
    shifted_starts = sequence(
        start + minutes_interval(min_shift_minutes),
        start + minutes_interval(max_shift_minutes),
        minutes_interval(WINDOW_MINUTES),
    )
    return windows.withColumn("window_start", explode(shifted_starts))
