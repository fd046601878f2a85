"""Tests for full rebuilds and incremental updates of the serving table and its views."""

from unittest import mock

import pytest

from hazelake.lake.gold import pm25_windows
from hazelake.lake.silver import merge_into_silver, silver_table
from hazelake.operators.keys import IntegrityError
from hazelake.serving import incremental, views, windows
from tests.builders import (
    DAY,
    timestamp_at,
    make_bronze_batch,
    bronze,
    list_parquet_files,
    date_at,
    gold,
    make_reading,
    rows,
    corrupt_parquet_files,
    values,
)


def test_load_replaces_all_rows_and_rejects_null_locations(spark, folder):
    table = windows.open_serving_table(spark, f"{folder}/table")
    rejects_path = f"{folder}/rejects"
    windows.load_serving_table(gold(spark, (9, DAY, 9.0)), table, rejects_path)
    gold_df = gold(spark, (1, 0, 5.0), (None, 0, 6.0))
    assert windows.load_serving_table(gold_df, table, rejects_path) == 2
    ((*serving_row, loaded_at),) = rows(table.read())
    assert serving_row == [1, timestamp_at(0), timestamp_at(15), 5.0, 1]
    assert loaded_at is not None
    assert values(spark.read.parquet(rejects_path), "pm25_avg") == [6.0]


def test_empty_or_invalid_gold_leaves_serving_table_unchanged(spark, folder):
    table = windows.open_serving_table(spark, f"{folder}/table")
    rejects_path = f"{folder}/rejects"
    windows.load_serving_table(gold(spark, (1, 0, 5.0)), table, rejects_path)
    files_before = list_parquet_files(table.path)
    assert windows.load_serving_table(gold(spark), table, rejects_path) == 0
    with pytest.raises(IntegrityError):
        windows.load_serving_table(
            gold(spark, (2, 0, 1.0), (2, 0, 2.0)), table, rejects_path
        )
    assert list_parquet_files(table.path) == files_before


def test_null_and_duplicate_keys_are_violations(spark):
    existing_df = gold(spark, (1, 0, 1.0), (2, 0, 1.0), (None, 0, 1.0))
    assert rows(
        windows.find_key_violations(existing_df, gold(spark, (1, 0, 1.0), (1, 15, 1.0)))
    ) == [
        (None, timestamp_at(0), "null_key", 1, 0),
        (1, timestamp_at(0), "duplicate_key", 1, 1),
    ]


def test_daily_mean_weights_windows_equally(spark):
    readings_df = bronze(
        spark,
        make_reading(0, 10.0),
        make_reading(1, 10.0),
        make_reading(DAY - 1, 600.0),
    )
    assert rows(views.daily_view(pm25_windows(readings_df))) == [
        (1, date_at(0), 305.0, 3)
    ]


def test_exceedances_use_30_day_lookback_without_upper_bound(spark):
    pm25_by_day = {-31: 99.0, -30: 15.0, 0: 35.0, 5: 40.0}
    daily_df = views.compute_daily_means(
        gold(spark, *[(1, n * DAY, pm25) for n, pm25 in pm25_by_day.items()])
    )
    assert rows(views.exceedance_view(daily_df, date_at(0))) == [(1, 2, 1, 30.0)]
    history = rows(
        views.build_exceedance_history(daily_df), "as_of", "days", "who_exceed_days"
    )
    assert history == [
        (date_at(-31), 1, 1),
        (date_at(-30), 2, 1),
        (date_at(0), 2, 1),
        (date_at(5), 2, 2),
    ]


def test_failed_refresh_preserves_view_and_skips_remaining_views(spark, folder):
    serving_views = views.refresh_views(gold(spark, (1, 0, 20.0)), folder, date_at(0))
    duplicated_df = serving_views.exceedance.read().union(
        serving_views.exceedance.read()
    )
    with mock.patch.object(views, "exceedance_view", return_value=duplicated_df):
        with pytest.raises(IntegrityError):
            views.refresh_views(gold(spark, (2, 0, 20.0)), folder, date_at(0))
    assert [values(view.read(), "location_id") for view in serving_views] == [
        [2],
        [1],
        [1],
    ]


@pytest.fixture
def silver(spark, folder):
    table = silver_table(spark, f"{folder}/silver")
    readings = [make_reading(DAY, location=location) for location in (1, 2, 3, 4, 5)]
    table.overwrite(bronze(spark, *readings, make_reading(-40 * DAY, 7.0, location=3)))
    return table


@pytest.fixture
def news(spark):
    """Return a batch with a correction, a late reading, two PM2.5 retractions and a new location."""
    return make_bronze_batch(
        spark,
        make_reading(DAY, 30.0, location=1),
        make_reading(0, 8.0, location=2),
        make_reading(DAY, location=3, parameter_id=1),
        make_reading(DAY, location=4, parameter_id=None),
        make_reading(DAY, 9.0, location=6),
    )


def test_serving_upsert_applies_only_changed_windows(spark, folder, silver, news):
    table = windows.open_serving_table(spark, f"{folder}/serving")
    table.overwrite(windows.to_serving_rows(pm25_windows(silver.read())))
    actions_df = incremental.upsert_serving_windows(
        table, silver, merge_into_silver(silver, news)
    )
    assert rows(actions_df, "location_id", "action", "old_pm25_avg", "pm25_avg") == [
        (1, "update", 10.0, 30.0),
        (2, "insert", None, 8.0),
        (3, "delete", 10.0, None),
        (4, "delete", 10.0, None),
        (6, "insert", None, 9.0),
    ]
    rebuilt_df = pm25_windows(silver.read()).drop("event_date")
    assert rows(table.read().drop("loaded_at")) == rows(rebuilt_df)
    replay_actions_df = incremental.upsert_serving_windows(
        table, silver, merge_into_silver(silver, news)
    )
    assert rows(replay_actions_df) == []


def test_latest_view_ignores_late_data_and_falls_back_on_retraction(
    spark, folder, silver, news
):
    view = views.open_serving_views(spark, folder).latest
    view.overwrite(views.latest_view(pm25_windows(silver.read())))
    incremental.update_latest_view(view, silver, merge_into_silver(silver, news))
    assert rows(view.read(), "location_id", "last_seen", "pm25_avg") == [
        (1, timestamp_at(DAY), 30.0),
        (2, timestamp_at(DAY), 10.0),
        (3, timestamp_at(-40 * DAY), 7.0),
        (5, timestamp_at(DAY), 10.0),
        (6, timestamp_at(DAY), 9.0),
    ]


def test_daily_view_recovers_from_interruption_after_merge(spark, folder, silver, news):
    view = views.open_serving_views(spark, folder).daily
    view.overwrite(views.daily_view(pm25_windows(silver.read())))
    merge_into_silver(silver, news)
    incremental.update_daily_view(view, silver, merge_into_silver(silver, news))
    assert rows(view.read()) == rows(views.daily_view(pm25_windows(silver.read())))


def test_previous_window_lookup_stops_at_first_match(spark, folder):
    days_by_location = {1: [0, -20, -101, -300], 2: [-100, -102]}
    readings = [
        make_reading(n * DAY, location=id_)
        for id_, days in days_by_location.items()
        for n in days
    ]
    silver = silver_table(spark, f"{folder}/silver")
    view = views.open_serving_views(spark, folder, buckets=3).latest
    silver.overwrite(bronze(spark, *readings))
    view.overwrite(views.latest_view(pm25_windows(silver.read())))
    corrupt_parquet_files(f"{silver.path}/event_date={date_at(-300)}")
    batch = make_bronze_batch(
        spark,
        make_reading(0, parameter_id=1),
        make_reading(-100 * DAY, location=2, parameter_id=1),
    )
    incremental.update_latest_view(view, silver, merge_into_silver(silver, batch))
    last_seen = dict(rows(view.read(), "location_id", "last_seen"))
    assert last_seen == {1: timestamp_at(-20 * DAY), 2: timestamp_at(-102 * DAY)}


def test_exceedance_refresh_prunes_month_partitions(spark, folder):
    serving_views = views.open_serving_views(spark, folder)
    three_months_df = gold(spark, *[(1, n * DAY, 20.0) for n in (0, -30, -32)])
    serving_views.daily.overwrite(views.daily_view(three_months_df))
    corrupt_parquet_files(f"{serving_views.daily.path}/month=2025-06-01")
    views.refresh_exceedances(serving_views, date_at(0))
    assert rows(serving_views.exceedance.read()) == [(1, 2, 0, 20.0)]
