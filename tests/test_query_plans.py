"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from unittest import mock

import pytest

from hazelake.catalog import QUERIES
from hazelake.collectors.history import extract_history_readings
from hazelake.dashboard.scope import build_dashboard_scope, load_table_scope
from hazelake.lake.gold import gold_table
from hazelake.lake.inputs import (
    load_archive_bronze,
    load_archive_gold,
    load_topic_bronze,
)
from hazelake.lake.silver import clean_readings
from hazelake.quality.arrivals import find_stuck_runs
from hazelake.sources.dataset import read_inputs
from tests.builders import DAY, timestamp_at, gold, corrupt_parquet_files, values


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_archive_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan):
    plan_text = plan(load_archive_gold(spark, data_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(value,1000.0\)", plan_text)
    assert not re.search(r"ReadSchema: .*(source|sensor_id)", plan_text)


def test_duplicate_readings_are_dropped_before_shuffle(spark, data_dir, plan):
    pre_shuffle_plan = plan(load_archive_gold(spark, data_dir), "simple").rpartition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_run_detection_avoids_per_run_aggregation(spark, data_dir, plan):
    with mock.patch(
        "hazelake.operators.runs.materialize", side_effect=lambda df: df
    ) as mock_materialize:
        find_stuck_runs(load_archive_bronze(spark, data_dir))
    assert "Aggregate" not in plan(mock_materialize.call_args.args[0])


def test_payload_is_parsed_once(spark, data_dir, plan):
    assert (
        plan(clean_readings(load_topic_bronze(spark, data_dir))).count("from_json(")
        == 1
    )


def test_history_pages_are_never_broadcast(spark, data_dir, plan):
    tables = read_inputs(
        spark, data_dir, "history_pages", "api_sensors", "api_locations"
    )
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput .*", plan(extract_history_readings(*tables))
    )
    assert broadcasts
    assert not re.search("body|results", "".join(broadcasts))


def test_recent_periods_use_partition_pruning(spark, folder, plan):
    table = gold_table(spark, folder)
    table.overwrite(gold(spark, (1, 0, 1.0), (1, -99 * DAY, 1.0)))
    plan_text = plan(build_dashboard_scope(table.read()).last_30_days())
    assert re.search(r"PartitionFilters: .*>= 2025-07-02", plan_text)


def test_latest_plausible_window_is_found_without_scanning_old_partitions(
    spark, folder
):
    table = gold_table(spark, folder)
    table.overwrite(gold(spark, (1, DAY, 900.0), (1, 0, 1.0), (1, -99 * DAY, 2.0)))
    corrupt_parquet_files(f"{folder}/event_date={timestamp_at(-99 * DAY).date()}")
    scope = load_table_scope(table)
    assert scope.newest_epoch_second == timestamp_at(0).timestamp()
    assert values(scope.last_30_days(), "pm25_avg") == [1.0]


@pytest.mark.parametrize(
    "name",
    ["latest_window_view", "kpi_strip", "watchlist_trend", "clipped_location_baseline"],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, data_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, data_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan_text)
