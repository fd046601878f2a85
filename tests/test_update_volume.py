"""Check that incremental updates shuffle only changed data, not unaffected readings."""

from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import broadcast, rand, timestamp_add

from hazelake.lake.gold import build_gold, pm25_windows, update_gold
from hazelake.lake.silver import merge_into_silver, silver_table
from hazelake.serving import incremental, views, windows
from tests.builders import make_bronze_batch, bronze, make_reading, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

UNAFFECTED_ROW_COUNT = 60_000


@pytest.fixture
def archive(spark):
    """Return one reading for location 1 and many for another location and sensor, in one window."""
    overrides = {"ts_ts": timestamp_add("MILLISECOND", "id", "ts_ts"), "value": rand(1)}
    template_df = broadcast(bronze(spark, make_reading(location=2, sensor_id=2)))
    unaffected_df = (
        spark.range(UNAFFECTED_ROW_COUNT)
        .crossJoin(template_df)
        .withColumns(overrides)
        .drop("id")
    )
    return bronze(spark, make_reading()).unionByName(unaffected_df)


@pytest.fixture
def silver(spark, folder, archive):
    table = silver_table(spark, f"{folder}/silver")
    table.overwrite(archive)
    return table


@pytest.fixture
def merged(spark, silver):
    return merge_into_silver(silver, make_bronze_batch(spark, make_reading(value=30.0)))


@contextmanager
def little_shuffled(spark):
    """Assert that the block writes less than one byte of shuffle data per unaffected row."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    yield
    shuffle_bytes = 0
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < UNAFFECTED_ROW_COUNT


def test_serving_upsert_does_not_shuffle_unaffected_rows(spark, folder, silver, merged):
    table = windows.open_serving_table(spark, f"{folder}/serving")
    table.overwrite(
        windows.to_serving_rows(pm25_windows(bronze(spark, make_reading())))
    )
    with little_shuffled(spark):
        incremental.upsert_serving_windows(table, silver, merged)
    assert values(table.read(), "pm25_avg") == [30.0]


def test_daily_view_update_does_not_shuffle_unaffected_rows(
    spark, folder, silver, merged
):
    view = views.open_serving_views(spark, folder).daily
    with little_shuffled(spark):
        incremental.update_daily_view(view, silver, merged)
    assert values(view.read(), "pm25_daily_avg") == [30.0]


def test_silver_merge_does_not_shuffle_unaffected_rows(spark, silver):
    with little_shuffled(spark):
        merge_into_silver(
            silver,
            make_bronze_batch(spark, make_reading(value=30.0), make_reading(1, 31.0)),
        )
    assert values(silver.read().filter("location_id = 1"), "value") == [30.0, 31.0]
    assert silver.read().count() == UNAFFECTED_ROW_COUNT + 2


def test_latest_view_update_does_not_shuffle_unaffected_rows(
    spark, folder, silver, merged
):
    view = views.open_serving_views(spark, folder).latest
    with little_shuffled(spark):
        incremental.update_latest_view(view, silver, merged)
    assert values(view.read(), "pm25_avg") == [30.0]


def test_gold_update_does_not_shuffle_unaffected_rows(
    spark, folder, archive, silver, merged
):
    gold = build_gold(archive, f"{folder}/gold")
    with little_shuffled(spark), mock.patch(
        "hazelake.lake.gold.pm25_windows"
    ) as mock_pm25_windows:
        mock_pm25_windows.side_effect = pm25_windows
        update_gold(gold, silver, merged)
    assert mock_pm25_windows.call_args.args[0].count() == 1
    assert values(gold.read().filter("location_id = 1"), "pm25_avg") == [30.0]
    assert values(gold.read(), "samples") == [1, UNAFFECTED_ROW_COUNT]
