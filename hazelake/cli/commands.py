"""CLI commands. Each function's parameters become its options and its docstring its help text."""

import datetime
import json
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hazelake.catalog import QUERIES
from hazelake.cli.arguments import parse_query_arguments
from hazelake.collectors.history import extract_history_readings
from hazelake.collectors.listings import BoundingBox, Selection
from hazelake.collectors.publishing import publish
from hazelake.dashboard.assets import SNAPSHOT_ROWS
from hazelake.dashboard.exports import export_dashboard, export_snapshot
from hazelake.dashboard.sheets import ROLLING_POINTS
from hazelake.dashboard.workbook import build_workbook
from hazelake.functions.air_quality import PM25
from hazelake.functions.time import WINDOW_MINUTES
from hazelake.lake.bronze import bronze_table
from hazelake.lake.compaction import compact_bronze
from hazelake.lake.gold import build_gold, build_plain_gold, gold_table, read_windows
from hazelake.lake.retraction import retract_sensors
from hazelake.lake.silver import (
    READING_KEY,
    SENSOR_READING_KEY,
    build_silver,
    read_readings,
    silver_table,
)
from hazelake.plans import runs
from hazelake.plans.lakehouse import Lakehouse
from hazelake.serving.views import refresh_views
from hazelake.serving.windows import (
    load_serving_table,
    open_serving_jdbc_table,
    open_serving_table,
)
from hazelake.sources.dataset import read_input, read_inputs
from hazelake.sources.table import LOCATION_BUCKETS
from hazelake.sources.topic import FolderTopic, KafkaTopic, Topic
from hazelake.streaming import monitoring, readings
from hazelake.streaming.appends import (
    ALLOWED_LATENESS_MINUTES,
    BronzeIngestJob,
    ClosedWindowsJob,
)
from hazelake.streaming.collector import start_page_collector
from hazelake.streaming.exports import export_live_dashboard

LIVE_TABLES = {
    "silver": readings.LiveSilver,
    "gold": readings.LiveGold,
    "map": readings.LiveMap,
    "alerts": readings.ExceedanceAlerts,
    "countries": readings.CountryMeans,
    "health": monitoring.FeedHealthJob,
    "sessions": monitoring.SensorSessionsJob,
}


def collect(
    spark: SparkSession,
    pages: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Publish readings from newly polled pages to the topic."""
    start_page_collector(
        pages, _open_topic(spark, topic), checkpoint, every
    ).awaitTermination()


def backfill(
    spark: SparkSession,
    data: str,
    topic: str,
    start: str | None = None,
    end: str | None = None,
    parameter: int = PM25,
    country: str | None = None,
    box: BoundingBox | None = None,
    max_locations: int | None = None,
    max_sensors: int | None = None,
) -> None:
    """Publish the fetched history of the selected sensors to the topic."""
    tables = read_inputs(spark, data, "history_pages", "api_sensors", "api_locations")
    selection = Selection(parameter, country, box, max_locations, max_sensors)
    publish(
        extract_history_readings(*tables, start, end, selection),
        _open_topic(spark, topic),
    )


def ingest(
    spark: SparkSession,
    topic: str,
    bronze: str,
    checkpoint: str,
    from_end: bool = False,
    every: str | None = None,
) -> None:
    """Ingest messages from the topic into a bronze table."""
    job = BronzeIngestJob(
        _open_topic(spark, topic), bronze, checkpoint, from_beginning=not from_end
    )
    job.start(every).awaitTermination()


def compact(spark: SparkSession, bronze: str) -> None:
    """Compact small files in a batch-loaded bronze table."""
    compact_bronze(bronze_table(spark, bronze))


def clean(
    spark: SparkSession, sources: list[str], silver: str, by_sensor: bool = False
) -> None:
    """Rebuild silver from bronze tables or raw archives."""
    build_silver(
        spark, sources, silver, SENSOR_READING_KEY if by_sensor else READING_KEY
    )


def average(
    spark: SparkSession,
    silver: str,
    gold: str,
    window_minutes: int = WINDOW_MINUTES,
    all_pollutants: bool = False,
) -> None:
    """Rebuild the gold window averages from silver."""
    build_fn = build_plain_gold if all_pollutants else build_gold
    build_fn(read_readings(spark, silver), gold, window_minutes)


def retract(
    spark: SparkSession,
    sources: list[str],
    silver: str,
    gold: str,
    sensors: list[int],
    output: str | None = None,
) -> None:
    """Retract sensors from silver and gold, and list the windows that changed."""
    retracted_ids = spark.range(1).select(explode(lit(sensors)).alias("sensor_id"))
    tables = silver_table(spark, silver), gold_table(spark, gold)
    _write_or_show(
        retract_sensors(read_readings(spark, *sources), *tables, retracted_ids), output
    )


def load(
    spark: SparkSession,
    gold: str,
    table: str,
    rejects: str,
    connection: Path | None = None,
) -> None:
    """Overwrite the serving table from gold, unless gold is empty."""
    if connection:
        properties = json.loads(connection.read_text("utf-8"))
        target = open_serving_jdbc_table(
            spark, properties.pop("url"), table, properties
        )
    else:
        target = open_serving_table(spark, table)
    load_serving_table(read_windows(spark, gold), target, rejects)


def refresh(
    spark: SparkSession, gold: str, views: str, as_of: datetime.date | None = None
) -> None:
    """Refresh the daily, exceedance and latest serving views."""
    refresh_views(read_windows(spark, gold), views, as_of)


def export(spark: SparkSession, gold: str, silver: str, exports: str) -> None:
    """Export the dashboard's four CSV files."""
    export_dashboard(read_windows(spark, gold), read_readings(spark, silver), exports)


def snapshot(
    spark: SparkSession, gold: str, exports: str, rows: int = SNAPSHOT_ROWS
) -> None:
    """Export the latest gold windows to a CSV file."""
    export_snapshot(read_windows(spark, gold), exports, rows)


def sheets(
    spark: SparkSession,
    exports: str,
    k: int = ROLLING_POINTS,
    threshold: str = "WHO",
    locations: list[int] | None = None,
    output: str | None = None,
) -> None:
    """Build the trend, calendar and leaderboard sheets from exported files."""
    for name, sheet in (
        build_workbook(spark, exports, k, threshold, locations)._asdict().items()
    ):
        _write_or_show(sheet, output and f"{output}/{name}")


def rebuild(
    spark: SparkSession,
    root: str,
    archive: str | None = None,
    as_of: datetime.date | None = None,
    buckets: int = LOCATION_BUCKETS,
) -> None:
    """Rebuild all lakehouse tables and exports from bronze."""
    lake = Lakehouse(spark, root, buckets)
    if archive:
        runs.run_batch(lake, read_readings(spark, archive))
    else:
        runs.rebuild_layers(lake)
    runs.run_serving(lake, as_of)


def update(
    spark: SparkSession,
    root: str,
    topic: str,
    as_of: datetime.date | None = None,
    buckets: int = LOCATION_BUCKETS,
) -> None:
    """Update all lakehouse tables and exports with new messages from the topic."""
    runs.run_update(Lakehouse(spark, root, buckets), _open_topic(spark, topic), as_of)


def follow(
    spark: SparkSession,
    live_table: str,
    topic: str,
    folder: str,
    data: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Maintain a live table by streaming directly from the topic."""
    job_kwargs = {}
    if live_table == "countries":
        if not data:
            raise ValueError(
                "the country means need the location listing; name it with --data"
            )
        job_kwargs["locations"] = read_input(spark, data, "api_locations")
    job = LIVE_TABLES[live_table](_open_topic(spark, topic), folder, **job_kwargs)
    job.start(every).awaitTermination()
    _write_or_show(job.read(), output)


def peek(
    spark: SparkSession, live_table: str, folder: str, output: str | None = None
) -> None:
    """Read a live table's committed batches, even while its stream is running."""
    _write_or_show(
        LIVE_TABLES[live_table].layout.open_existing(spark, folder).snapshot(), output
    )


def export_live(spark: SparkSession, folder: str, exports: str) -> None:
    """Export the dashboard's four CSV files from live gold, even while its stream is running."""
    export_live_dashboard(spark, folder, exports)


def settle(
    spark: SparkSession,
    topic: str,
    gold: str,
    checkpoint: str,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    every: str | None = None,
) -> None:
    """Aggregate the topic into windows and append each to a gold table once it closes."""
    job = ClosedWindowsJob(
        _open_topic(spark, topic), gold, checkpoint, lateness_minutes
    )
    job.start(every).awaitTermination()


def sql(
    spark: SparkSession, root: str, statement: str, output: str | None = None
) -> None:
    """Run a SQL statement against the lakehouse tables."""
    Lakehouse(spark, root).register_sql()
    _write_or_show(spark.sql(statement), output)


def report(
    spark: SparkSession,
    query: str,
    data: str,
    arguments: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run a registered query against a dataset directory."""
    query_fn = QUERIES[query]
    _write_or_show(
        query_fn(spark, data, **parse_query_arguments(query_fn, arguments)), output
    )


COMMANDS = (
    collect,
    backfill,
    ingest,
    compact,
    clean,
    average,
    retract,
    load,
    refresh,
    export,
    snapshot,
    sheets,
    rebuild,
    update,
    follow,
    peek,
    export_live,
    settle,
    sql,
    report,
)


def _open_topic(spark: SparkSession, uri: str) -> Topic:
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, uri)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)
