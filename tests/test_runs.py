"""End-to-end tests for pipeline runs, invoked through the CLI as a scheduler would."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from hazelake.catalog import QUERIES
from hazelake.cli.arguments import parse_query_arguments
from hazelake.cli.parser import main
from hazelake.collectors.listings import BoundingBox, Selection
from hazelake.lake.gold import build_gold
from hazelake.plans import audits, runs
from hazelake.plans.lakehouse import Lakehouse
from hazelake.plans.queries import api_to_dashboard_run
from hazelake.serving import incremental
from hazelake.sources.dataset import input_path
from hazelake.sources.topic import FolderTopic
from hazelake.streaming.readings import LiveGold
from tests import builders as make
from tests.builders import (
    DAY,
    timestamp_at,
    read_csv_lines,
    list_parquet_files,
    date_at,
    make_reading,
    rows,
    values,
)


def run_cli(command: str, **options) -> None:
    main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def snapshot_lake(lake: Lakehouse) -> tuple[dict, dict]:
    tables = {name: rows(df.drop("loaded_at")) for name, df in lake.tables().items()}
    files = Path(lake.path("exports")).iterdir()
    return tables, {file.name: sorted(read_csv_lines(file)) for file in files}


@contextmanager
def stopping_at(module, step: str):
    with mock.patch.object(module, step, side_effect=OSError("stopped on purpose")):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@pytest.fixture(scope="module")
def fetched(spark, tmp_path_factory):
    """Write an API page dataset of five readings: one is in both feeds and one has no location."""
    live_records = [
        make.make_live_record(DAY, value, location_id)
        for location_id, value in {1: 40, 2: 5, None: 1}.items()
    ]
    history_records = [
        make.make_history_record(0, 20.0),
        make.make_history_record(DAY, 40.0),
    ]
    tables = {
        "latest_pages": make.latest_pages(
            spark, make.make_page(*live_records), make.make_page(http_status=500)
        ),
        "history_pages": make.history_pages(
            spark, make.make_page(*history_records), make.make_page(body=None)
        ),
        "api_sensors": make.make_sensors(spark, {"id": 1, "locations_id": 1}),
        "api_locations": make.locations(
            spark, {"id": 1, "coordinates": make.make_coordinates(10, 20)}
        ),
    }
    data_dir = str(tmp_path_factory.mktemp("fetched"))
    for name, df in tables.items():
        df.write.parquet(input_path(data_dir, name))
    return data_dir


def test_api_to_dashboard_run_produces_expected_counts_per_stage(spark, fetched):
    assert dict(
        rows(api_to_dashboard_run(spark, fetched, date_at(1)), "stage", "records")
    ) == {
        "topic": 5,
        "bronze": 5,
        "silver": 4,
        "gold": 4,
        "serving": 3,
        "daily_view": 3,
        "exceedance_view": 2,
        "latest_view": 2,
        "ts_15min_file": 3,
        "daily_file": 3,
        "latest_map_file": 2,
        "exceedance_30d_file": 2,
    }


def test_standalone_jobs_chain_through_output_directories(spark, fetched, folder):
    topic_path, bronze_path, silver_path, gold_path = [
        f"{folder}/{name}" for name in ("t", "b", "s", "g")
    ]
    pages_path = input_path(fetched, "latest_pages")
    run_cli(
        "collect", pages=pages_path, topic=topic_path, checkpoint=f"{folder}/collected"
    )
    run_cli(
        "backfill", data=fetched, topic=topic_path, end=date_at(2), box="19,9,21,11"
    )
    run_cli(
        "ingest", topic=topic_path, bronze=bronze_path, checkpoint=f"{folder}/ingested"
    )
    run_cli("clean", sources=bronze_path, silver=silver_path)
    run_cli("average", silver=silver_path, gold=gold_path)
    run_cli(
        "load", gold=gold_path, table=f"{folder}/serving", rejects=f"{folder}/rejects"
    )
    run_cli("refresh", gold=gold_path, views=f"{folder}/views", as_of=date_at(1))
    run_cli("export", gold=gold_path, silver=silver_path, exports=folder)
    run_cli("snapshot", gold=gold_path, exports=folder, rows=2)
    assert spark.read.parquet(f"{folder}/serving").count() == 3
    assert spark.read.parquet(f"{folder}/views/exceedance").count() == 2
    assert read_csv_lines(f"{folder}/exceedance_30d")[1:] == [
        "1,2,1,30.0,2",
        "2,0,0,5.0,1",
    ]
    assert len(read_csv_lines(f"{folder}/snapshot")) == 3


def test_incremental_update_matches_rebuild_and_skips_unchanged_partitions(
    spark, folder, capsys
):
    lake = Lakehouse(spark, f"{folder}/lake")
    topic = FolderTopic(spark, f"{folder}/topic")

    archive_readings = [
        make_reading(-40 * DAY, location=3),
        make_reading(0),
        make_reading(DAY),
        make_reading(DAY, location=2),
    ]
    make.make_measurements(spark, *archive_readings).write.parquet(f"{folder}/archive")
    run_cli("rebuild", root=lake.root, archive=f"{folder}/archive", as_of=date_at(2))
    unchanged_files = list_parquet_files(f"{lake.gold.path}/event_date={date_at(-40)}")

    new_readings = [
        make_reading(0, 50.0, ingested=1),
        make_reading(DAY, location=2, parameter_id=1, ingested=1),
    ]
    new_readings += [
        make_reading(DAY, lat=11.0, ingested=1),
        make_reading(-50 * DAY, location=3, lat=12.0),
    ]
    topic.append(
        make.make_messages(
            spark, *new_readings, make_reading(2 * DAY, location=None), None
        )
    )
    run_cli("update", root=lake.root, topic=topic.path, as_of=date_at(2))
    updated_snapshot = snapshot_lake(lake)
    assert unchanged_files < list_parquet_files(lake.gold.path)

    run_cli("rebuild", root=lake.root, as_of=date_at(2))
    assert snapshot_lake(lake) == updated_snapshot
    run_cli(
        "sql",
        root=lake.root,
        statement="SELECT aqi_category(max(pm25_avg)) FROM serving",
    )
    assert "USG" in capsys.readouterr().out


def test_report_is_written_to_new_directory(spark, fetched, folder):
    run_cli(
        "report",
        query="backfill_progress_totals",
        data=fetched,
        output=f"{folder}/progress",
    )
    assert rows(spark.read.parquet(f"{folder}/progress")) == [(1, 1, 2, 2)]


def test_nothing_is_exported_if_the_refresh_fails(spark, folder):
    with mock.patch.object(runs, "refresh_views", side_effect=OSError), pytest.raises(
        OSError
    ):
        runs.refresh_and_export(
            make.gold(spark, (1, 0, 1.0)), make.bronze(spark), folder
        )
    assert list(Path(folder).iterdir()) == []


def test_incremental_update_matches_rebuild_after_failure_at_each_step(spark, folder):
    lake = Lakehouse(spark, f"{folder}/lake")
    topic = FolderTopic(spark, f"{folder}/topic")
    archive_readings = [
        make_reading(0),
        make_reading(DAY),
        make_reading(DAY, location=2),
    ]
    runs.run_batch(lake, make.make_measurements(spark, *archive_readings))
    runs.run_serving(lake, date_at(2))
    initial_export = read_csv_lines(lake.path("exports/daily"))
    new_readings = [
        make_reading(0, 50.0),
        make_reading(DAY, location=2, parameter_id=1),
        make_reading(2 * DAY, 30.0),
    ]
    topic.append(make.make_messages(spark, *new_readings, first_id=100))

    for module, step in [
        (runs, "merge_into_silver"),
        (runs, "update_gold"),
        (incremental, "upsert_serving_windows"),
        (incremental, "update_daily_view"),
        (incremental, "update_latest_view"),
        (runs, "update_positions"),
        (runs, "refresh_exceedances"),
    ]:
        with stopping_at(module, step):
            runs.run_update(lake, topic, date_at(2))
    assert read_csv_lines(lake.path("exports/daily")) == initial_export
    assert rows(
        audits.audit_location_metrics(lake, runs.run_update(lake, topic, date_at(2)))
    ) == [
        (1, 3, 3, 3, 3, 2, 30.0, timestamp_at(2 * DAY), 30.0, 3),
        (2, 1, 0, 0, 0, 0, None, None, None, 0),
    ]
    updated_snapshot = snapshot_lake(lake)
    run_cli("rebuild", root=lake.root, as_of=date_at(2))
    assert snapshot_lake(lake) == updated_snapshot


def test_incremental_update_rejects_gold_window_length_mismatch_before_writing(
    spark, folder
):
    lake = Lakehouse(spark, folder)
    build_gold(make.bronze(spark, make_reading()), lake.gold.path, window_minutes=60)
    with pytest.raises(ValueError, match="15 minutes"):
        runs.run_update(lake, FolderTopic(spark, f"{folder}/topic"))
    assert [path.name for path in Path(folder).iterdir()] == ["gold"]


def test_batch_run_recovers_from_failure_and_is_idempotent(spark, folder):
    readings = [
        make_reading(0),
        make_reading(0),
        make_reading(1),
        make_reading(DAY, parameter_id=1),
        make_reading(ts="n/a"),
    ]
    lake = Lakehouse(spark, folder)
    archive_df = make.make_measurements(spark, *readings)
    with stopping_at(runs, "build_gold"):
        runs.run_batch(lake, archive_df)
    for _ in range(2):
        runs.run_batch(lake, archive_df)
        counts = rows(audits.count_rows_by_layer(lake))
        assert counts == [
            (None, 1, 0, 0, 0),
            (date_at(0), 3, 2, 1, 2),
            (date_at(1), 1, 1, 0, 0),
        ]


def test_topic_to_leaderboard_is_exactly_once_across_stage_failures(spark, folder):
    make.make_measurements(
        spark, make_reading(0, 10.0), make_reading(0, 16.0, 2)
    ).write.parquet(f"{folder}/old")
    lake = Lakehouse(spark, f"{folder}/lake")
    topic = FolderTopic(spark, f"{folder}/topic")
    topic.append(
        make.make_messages(spark, make_reading(0, 20.0), make_reading(DAY, 40.0), None)
    )
    for step in ("build_silver", "build_gold", "export_leaderboard"):
        with stopping_at(runs, step):
            runs.run_topic_to_leaderboard(lake, topic, f"{folder}/old")
    runs.run_topic_to_leaderboard(lake, topic, f"{folder}/old")
    assert read_csv_lines(lake.path("exports/exceedance_30d"))[1:] == [
        "1,2,1,30.0,2",
        "2,1,0,16.0,1",
    ]
    assert lake.streamed_bronze.read().count() == 3


def test_second_daily_run_overwrites_views_and_exports(spark, folder):
    previous_gold_df = make.gold(spark, (9, -40 * DAY, 20.0))
    runs.refresh_and_export(previous_gold_df, make.bronze(spark), folder, date_at(-40))
    gold_df = make.gold(
        spark, (1, 0, 10.0), (1, 15, 600.0), (2, 0, 16.0), (2, DAY, 501.0)
    )
    published = runs.refresh_and_export(gold_df, make.bronze(spark), folder, date_at(1))
    reconciliation_rows = rows(audits.reconcile_daily_view_with_file(published))
    assert reconciliation_rows == [(date_at(0), 2, 2, 2, 1), (date_at(1), 1, 0, 1, 0)]
    assert {
        location_id
        for view in published.views
        for location_id in values(view.read(), "location_id")
    } == {1, 2}


def test_live_tables_can_be_read_and_exported_while_stream_is_active(spark, folder):
    topic = FolderTopic(spark, f"{folder}/topic")
    live_path = f"{folder}/live"
    topic.append(
        make.make_messages(spark, make_reading(0, 20.0), make_reading(1, 40.0))
    )
    streaming_query = LiveGold(topic, live_path).start(every="0 seconds")
    try:
        streaming_query.processAllAvailable()
        run_cli("peek", live_table="gold", folder=live_path, output=f"{folder}/gold")
        run_cli("export-live", folder=live_path, exports=folder)
        assert streaming_query.isActive
    finally:
        streaming_query.stop()
    assert rows(spark.read.parquet(f"{folder}/gold"), "pm25_avg", "samples") == [
        (30.0, 2)
    ]
    assert read_csv_lines(f"{folder}/daily")[1:] == ["1,2025-08-01,30.0,2,0,1"]
    with pytest.raises(FileNotFoundError, match="alerts"):
        run_cli("peek", live_table="alerts", folder=live_path)


def test_sheets_are_built_from_exports_with_user_options(spark, tmp_path):
    # These exports, with their columns out of order, are synthetic test data.
    exports = {
        "ts_15min": "pm25_avg,window_start,location_id\n1,2025-08-01,1\n3,2025-08-02,1\n"
        "9,2025-08-03,1\n99,2025-08-03,2",
        "daily": "date,location_id,pm25_daily_avg\n2025-08-01,1,4\n2025-08-01,2,99",
        "exceedance_30d": "epa_exceed_days,avg_pm25,location_id\n3,1,1\n"
        + "".join(f"0,99,{location_id}\n" for location_id in range(2, 30)),
    }
    for name, text in exports.items():
        (tmp_path / name).write_text(text)
    run_cli(
        "sheets", exports=tmp_path, k=2, threshold="EPA", locations=1, output=tmp_path
    )

    def read_sheet(name, *columns):
        return rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert read_sheet("trend", "rolling_pm25") == [(1.0,), (2.0,), (6.0,)]
    assert read_sheet("calendar", "weekday", "month", "pm25_mean") == [
        ("Friday", 7, 4.0)
    ]
    assert read_sheet("leaderboard", "location_id", "exceed_days") == [(1, 3)]
    with pytest.raises(
        Exception, match="exceedance_30d lacks the column who_exceed_days"
    ):
        run_cli("sheets", exports=tmp_path)
    with pytest.raises(Exception, match="elsewhere/ts_15min"):
        run_cli("sheets", exports=tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="from 1 to 32"):
        run_cli("sheets", exports=tmp_path, k=33)


def test_sensors_are_retracted_by_id(spark, folder):
    archive_path, silver_path, gold_path = [
        f"{folder}/{name}" for name in ("archive", "silver", "gold")
    ]
    make.make_measurements(
        spark, make_reading(0, 1.0), make_reading(0, 9.0, sensor_id=7)
    ).write.parquet(archive_path)
    run_cli("clean", sources=archive_path, silver=silver_path)
    run_cli("average", silver=silver_path, gold=gold_path)
    run_cli(
        "retract", sources=archive_path, silver=silver_path, gold=gold_path, sensors=7
    )
    assert values(spark.read.parquet(gold_path), "pm25_avg") == [1.0]


def test_report_accepts_query_arguments(spark, fetched, folder):
    args = ["--arguments", "country=", "box=19,9,21,11", f"--output={folder}/found"]
    main(["report", "--query=locations_in_area", f"--data={fetched}", *args])
    assert values(spark.read.parquet(f"{folder}/found"), "location_id") == [1]

    def parse_argument(query_name, assignment):
        return list(parse_query_arguments(QUERIES[query_name], [assignment]).values())

    assert parse_argument("exceedance_30d_view", "as_of=2025-08-02") == [date_at(1)]
    assert parse_argument("dashboard_sheets_from_exports", "locations=3,4") == [[3, 4]]
    selection = Selection(2, None, BoundingBox(1, 2, 3, 4), 9)
    assert parse_argument("history_backfill_publish", "selection=2,,1:2:3:4,9") == [
        selection
    ]
    with pytest.raises(ValueError, match=r"takes the arguments \['k'\]"):
        parse_argument("trend_rolling_mean", "n=4")
