"""Scheduled pipeline runs.

Every stage overwrites its output or resumes from a checkpoint, so a run interrupted at any point
can be recovered by rerunning it. A failed stage raises, and downstream stages do not start.
"""

import datetime
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazelake.collectors.publishing import publish
from hazelake.dashboard.exports import (
    export_dashboard,
    export_leaderboard,
    export_scope,
)
from hazelake.dashboard.positions import rebuild_positions, update_positions
from hazelake.dashboard.scope import load_table_scope
from hazelake.functions.time import WINDOW_MINUTES
from hazelake.lake.bronze import BRONZE_SCHEMA, conform_to_bronze
from hazelake.lake.gold import build_gold, get_stored_window_minutes, update_gold
from hazelake.lake.silver import build_silver, merge_into_silver
from hazelake.operators.sizing import bounded_tasks
from hazelake.plans.lakehouse import Lakehouse
from hazelake.serving import incremental
from hazelake.serving.views import ServingViews, refresh_exceedances, refresh_views
from hazelake.serving.windows import load_serving_table
from hazelake.sources.topic import Topic
from hazelake.streaming.jobs import start_stream


class PublishedOutputs(NamedTuple):
    """The refreshed views and the contents of each dashboard file, keyed by name."""

    views: ServingViews
    files: dict[str, DataFrame]


def rebuild_layers(lake: Lakehouse, archive_paths: Sequence[str] = ()) -> None:
    """Rebuild silver from all bronze data and any `archive_paths`, then gold from silver."""
    bronze_paths = [
        table.path for table in (lake.bronze, lake.streamed_bronze) if table.exists()
    ]
    silver = build_silver(
        lake.spark, [*archive_paths, *bronze_paths], lake.silver.path
    ).read()
    with bounded_tasks(silver):
        build_gold(silver, lake.gold.path)


def run_batch(lake: Lakehouse, measurements: DataFrame) -> None:
    """Overwrite bronze with raw measurements, then rebuild silver and gold."""
    lake.bronze.overwrite(conform_to_bronze(measurements))
    rebuild_layers(lake)


def refresh_and_export(
    gold: DataFrame, silver: DataFrame, folder: str, as_of: datetime.date | None = None
) -> PublishedOutputs:
    """Refresh the serving views from stored gold, then export the dashboard files."""
    views = refresh_views(gold, f"{folder}/views", as_of)
    return PublishedOutputs(views, export_dashboard(gold, silver, f"{folder}/exports"))


def run_serving(
    lake: Lakehouse, as_of: datetime.date | None = None
) -> PublishedOutputs:
    """Load the serving table from gold, refresh the views from it and export the dashboard."""
    gold = lake.gold.read()
    silver = lake.silver.read()
    with bounded_tasks(gold, silver):
        load_serving_table(gold, lake.serving, lake.path("serving_rejects"))
        refresh_views(lake.serving.read(), lake.path("views"), as_of, lake.buckets)
        rebuild_positions(lake.positions, silver)
        return _export_dashboard(lake)


def run_update(
    lake: Lakehouse, topic: Topic, as_of: datetime.date | None = None
) -> PublishedOutputs:
    """Incrementally apply new messages to all tables and export the dashboard.

    If the tables were up to date or all empty, the result matches a full rebuild, but only the
    affected partitions are rewritten. A checkpoint tracks which bronze files have been merged.
    """
    if get_stored_window_minutes(lake.gold) != WINDOW_MINUTES:
        raise ValueError(
            f"only gold of {WINDOW_MINUTES} minutes is served by updates; rebuild it"
        )
    lake.ingest(topic).catch_up()
    bronze_stream = lake.spark.readStream.schema(BRONZE_SCHEMA).parquet(
        lake.streamed_bronze.path
    )
    writer = bronze_stream.writeStream.foreachBatch(
        lambda batch, _: _merge_batch(lake, batch)
    )
    start_stream(writer, lake.path("checkpoints/update")).awaitTermination()
    refresh_exceedances(lake.views, as_of)
    return _export_dashboard(lake)


def run_topic_to_leaderboard(
    lake: Lakehouse, topic: Topic, archive_path: str
) -> DataFrame:
    """Ingest new messages, rebuild the layers with the archive and export the leaderboard."""
    lake.ingest(topic).catch_up()
    rebuild_layers(lake, [archive_path])
    return export_leaderboard(load_table_scope(lake.gold), lake.path("exports"))


def run_platform(
    lake: Lakehouse,
    topic: Topic,
    feeds: Sequence[DataFrame],
    as_of: datetime.date | None = None,
) -> dict[str, DataFrame]:
    """Process the collectors' readings end to end and return each stage's stored output.

    A rerun republishes the readings. Bronze retains the duplicates and silver removes them.
    """
    publish_result = publish(reduce(DataFrame.unionByName, feeds), topic)
    lake.ingest(topic).catch_up()
    rebuild_layers(lake)
    files = {f"{name}_file": df for name, df in run_serving(lake, as_of).files.items()}
    return {"topic": publish_result.readings, **lake.tables(), **files}


def _merge_batch(lake: Lakehouse, bronze: DataFrame) -> None:
    merged = merge_into_silver(lake.silver, bronze)
    update_gold(lake.gold, lake.silver, merged)
    incremental.upsert_serving_windows(lake.serving, lake.silver, merged)
    incremental.update_daily_view(lake.views.daily, lake.silver, merged)
    incremental.update_latest_view(lake.views.latest, lake.silver, merged)
    update_positions(lake.positions, lake.silver, merged)


def _export_dashboard(lake: Lakehouse) -> PublishedOutputs:
    files = export_scope(
        load_table_scope(lake.gold), lake.positions.read(), lake.path("exports")
    )
    return PublishedOutputs(lake.views, files)
