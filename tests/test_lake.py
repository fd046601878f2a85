"""Edge-case tests for the bronze, silver and gold layers."""

from unittest import mock

import pytest

from hazelake.lake import gold, silver
from hazelake.lake.bronze import bronze_table, parse_messages
from hazelake.lake.compaction import compact_bronze
from hazelake.lake.retraction import retract_sensors
from hazelake.operators.keys import IntegrityError
from hazelake.schemas import READING_SCHEMA
from hazelake.sources.table import Table
from tests.builders import (
    DAY,
    timestamp_at,
    make_bronze_batch,
    bronze,
    list_parquet_files,
    date_at,
    make_measurements,
    make_messages,
    make_reading,
    rows,
    values,
)


def test_payload_that_is_not_a_json_object_parses_to_nulls(spark):
    # These malformed payloads are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        "7",
        '[{"value": 1}]',
        '{"value": 1',
        '{"value": 1} x',
    ]
    malformed += [
        "{'value': 1}",
        '{"value": 1}{"value": 1}',
        '{"value": 1}}',
        '{"value": NaN}',
    ]
    malformed += [
        '{"value":7},"x":1',
        '{"value":7},"complete":true} junk',
        '{"value":7}] junk',
    ]
    malformed += ['{"value":7},"content":{"value":9}', '{"value":7},{"value":9}']
    actual = rows(
        parse_messages(make_messages(spark, *malformed)),
        "readable",
        *READING_SCHEMA.names,
    )
    assert actual == [(False, *[None] * 9)] * len(malformed)


def test_type_mismatch_does_not_affect_other_fields(spark):
    # These payloads with type mismatches are synthetic test data.
    payloads = [
        {
            "value": "12",
            "sensor_id": True,
            "parameter_id": 2**40,
            "lat": {"a": [1]},
            "lon": 3,
        },
        {
            "source": {"a": 1},
            "sensor_id": 1.5,
            "Value": 9,
            "note": "ü" * 40_000,
            "lon": 4,
        },
        {},
    ]
    parsed_df = parse_messages(make_messages(spark, *payloads))
    assert rows(parsed_df, "lon", "readable") == [
        (None, True),
        (3.0, True),
        (4.0, True),
    ]
    assert set(rows(parsed_df, "value", "sensor_id", "parameter_id", "lat")) == {
        (None,) * 4
    }
    assert values(parsed_df, "source")[-1].replace(" ", "") == '{"a":1}'


def test_double_overflow_parses_to_null(spark):
    parsed_df = parse_messages(
        make_messages(spark, '{"value": 1e999, "lat": -1e999, "lon": 1e308}')
    )
    assert rows(parsed_df, "value", "lat", "lon") == [(None, None, 1e308)]


def test_silver_validates_timestamp_coordinates_and_value_range(spark):
    valid = [
        {"value": 0.0},
        {"value": 1000.0},
        {"lat": 0.0, "lon": 0.0},
        {"location_id": None},
    ]
    invalid = [{"value": value} for value in (-0.01, 1000.01, float("nan"), None)]
    invalid += [{"lat": None}, {"lon": None}, {"ts": "n/a"}]
    readings = [
        make_reading(minute) | fields for minute, fields in enumerate(valid + invalid)
    ]
    assert values(silver.clean_readings(bronze(spark, *readings)), "message_id") == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("versions", "winner"),
    [
        ([make_reading(ingested=2), make_reading(ingested=1)], 1),
        (
            [make_reading(), make_reading(sensor_id=2, ts="2025-08-01T02:00:00+02:00")],
            2,
        ),
        ([make_reading(), make_reading(ingested_at="n/a")], 1),
        ([make_reading(), make_reading(value=-1.0, ingested=9)], 1),
        ([make_reading(location=None), make_reading(location=None)], 2),
        ([make_reading(message_id=5)] * 3, 5),
    ],
    ids=[
        "newest",
        "tie",
        "no ingest time",
        "unusable correction",
        "no location",
        "copies",
    ],
)
def test_deduplication_keeps_one_version_per_reading(spark, versions, winner):
    assert values(silver.clean_readings(bronze(spark, *versions)), "message_id") == [
        winner
    ]


def test_silver_by_sensor_keeps_each_sensor_and_counts_duplicates_once(spark):
    readings = [
        make_reading(),
        make_reading(message_id=1),
        make_reading(),
        make_reading(sensor_id=None),
    ]
    result_df = silver.clean_readings_by_sensor(bronze(spark, *readings))
    assert rows(result_df, "sensor_id", "message_id", "versions") == [
        (None, 4, 1),
        (1, 3, 2),
    ]


def test_time_range_scan_includes_both_bounds(spark):
    readings_df = bronze(
        spark, *[make_reading(minute) for minute in (DAY + 1, DAY, 0, -1)]
    )
    result_df = silver.scan_time_range(
        readings_df, "2025-08-01T02:00:00+02:00", "2025-08-02"
    )
    assert rows(result_df, "reading_no", "ts_ts") == [
        (1, timestamp_at(0)),
        (2, timestamp_at(DAY)),
    ]


def test_build_silver_is_idempotent(spark, folder):
    make_measurements(
        spark, make_reading(0), make_reading(0), make_reading(DAY)
    ).write.parquet(f"{folder}/archive")
    for _ in range(2):
        table = silver.build_silver(spark, [f"{folder}/archive"], f"{folder}/silver")
    assert rows(table.read(), "message_id", "event_date") == [
        (2, date_at(0)),
        (3, date_at(1)),
    ]


def test_build_silver_rejects_overwriting_its_source(spark, folder):
    with pytest.raises(ValueError, match="other folders"):
        silver.build_silver(spark, [folder], folder)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, folder):
    table = silver.silver_table(spark, folder)
    table.overwrite(
        bronze(spark, make_reading(0, location=None), make_reading(DAY, ingested=5))
    )
    unchanged_files = list_parquet_files(f"{folder}/event_date={date_at(1)}")
    updates_df = make_bronze_batch(
        spark,
        make_reading(0, 20.0, None),
        make_reading(DAY, 21.0),
        make_reading(1, 22.0),
        first_id=1,
    )

    merged_df = silver.merge_into_silver(table, updates_df)
    assert rows(merged_df, "value", "outcome") == [
        (20, "replaced"),
        (21, "kept"),
        (22, "inserted"),
    ]
    assert values(table.read(), "value") == [10.0, 20.0, 22.0]
    files_after_merge = list_parquet_files(folder)
    assert unchanged_files < files_after_merge

    silver.merge_into_silver(table, updates_df)
    assert list_parquet_files(folder) == files_after_merge


def test_merge_respects_table_key_and_window_length(spark, folder):
    archive_df = make_measurements(
        spark, make_reading(20, 1.0), make_reading(20, 2.0, sensor_id=2)
    )
    archive_df.write.parquet(f"{folder}/archive")
    key = silver.SENSOR_READING_KEY
    built_table = silver.build_silver(
        spark, [f"{folder}/archive"], f"{folder}/silver", key
    )
    gold.build_gold(built_table.read(), f"{folder}/gold", window_minutes=60)

    silver_table = silver.silver_table(spark, built_table.path)
    gold_table = gold.gold_table(spark, f"{folder}/gold")
    correction_df = make_bronze_batch(spark, make_reading(20, 9.0))
    gold.update_gold(
        gold_table, silver_table, silver.merge_into_silver(silver_table, correction_df)
    )
    assert rows(silver_table.read(), "sensor_id", "value") == [(1, 9.0), (2, 2.0)]
    assert rows(gold_table.read()) == [
        (date_at(0), 1, timestamp_at(0), timestamp_at(60), 5.5, 2)
    ]

    table_without_metadata = silver.silver_table(spark, f"{folder}/copy")
    table_without_metadata.overwrite(silver_table.read())
    with pytest.raises(IntegrityError, match="another key"):
        silver.merge_into_silver(table_without_metadata, correction_df)


def test_retraction_restores_superseded_readings_when_retried_after_failure(
    spark, folder
):
    faulty_fields = {"sensor_id": 9, "ingested": 5}
    readings = [
        make_reading(0, 1.0),
        make_reading(0, 8.0, **faulty_fields),
        make_reading(1, 3.0, sensor_id=None),
    ]
    readings += [
        make_reading(15, 4.0, None),
        make_reading(15, 0.0, None, parameter_id=1, **faulty_fields),
    ]
    archive_df = bronze(
        spark,
        *readings,
        make_reading(DAY, 7.0, **faulty_fields),
        make_reading(2 * DAY, 6.0),
    )
    silver_table = silver.silver_table(spark, f"{folder}/silver")
    silver_table.overwrite(silver.clean_readings(archive_df))
    gold_table = gold.build_gold(silver_table.read(), f"{folder}/gold")
    unchanged_files = {
        file
        for file in list_parquet_files(folder)
        if str(date_at(2)) in file.parent.name
    }
    args = archive_df, silver_table, gold_table, spark.range(9, 10).toDF("sensor_id")

    with mock.patch.object(Table, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        retract_sensors(*args)
    assert rows(retract_sensors(*args)) == [
        (None, timestamp_at(15), "insert", None, None, 4.0, 1),
        (1, timestamp_at(0), "update", 5.5, 2, 2.0, 2),
        (1, timestamp_at(DAY), "delete", 7.0, 1, None, None),
    ]
    assert values(silver_table.read(), "value") == [1.0, 3.0, 4.0, 6.0]
    assert values(gold_table.read(), "pm25_avg") == [2.0, 4.0, 6.0]
    files = list_parquet_files(folder)
    assert rows(retract_sensors(*args)) == []
    assert unchanged_files < files == list_parquet_files(folder)


def test_retracted_sensor_is_excluded_from_later_retractions_merges_and_rebuilds(
    spark, tmp_path
):
    source_paths = [f"{tmp_path}/archive"]
    target_path = f"{tmp_path}/silver"
    conflicting_readings = [
        make_reading(0, float(sensor_id), sensor_id=sensor_id, ingested=sensor_id)
        for sensor_id in (1, 8, 9)
    ]
    make_measurements(spark, *conflicting_readings).write.parquet(source_paths[0])
    silver_table = silver.build_silver(spark, source_paths, target_path)
    gold_table = gold.build_gold(silver_table.read(), f"{tmp_path}/gold")
    for sensor_id in (8, 9):
        sensor_ids_df = spark.range(sensor_id, sensor_id + 1).toDF("sensor_id")
        retract_sensors(
            silver.read_readings(spark, *source_paths),
            silver_table,
            gold_table,
            sensor_ids_df,
        )
    assert values(gold_table.read(), "pm25_avg") == [1.0]

    silver.merge_into_silver(
        silver_table,
        make_bronze_batch(
            spark, make_reading(1, 9.0, sensor_id=9), make_reading(2, 2.0)
        ),
    )
    assert values(silver_table.read(), "value") == [1.0, 2.0]
    (tmp_path / "silver" / "_damaged").touch()
    for _ in range(2):
        assert values(
            silver.build_silver(spark, source_paths, target_path).read(), "value"
        ) == [1.0]


def test_only_all_pollutant_windows_mix_pollutants(spark):
    readings = [
        make_reading(0, 10.0),
        make_reading(14.99, 20.0),
        make_reading(15, 1.0, location=None),
    ]
    readings += [
        make_reading(5, 30.0, parameter_id=1),
        make_reading(6, 40.0, parameter_id=None),
    ]
    silver_df = silver.clean_readings(bronze(spark, *readings))
    null_location_row = (date_at(0), None, timestamp_at(15), timestamp_at(30), 1.0, 1)
    assert rows(gold.pm25_windows(silver_df)) == [
        null_location_row,
        (date_at(0), 1, timestamp_at(0), timestamp_at(15), 15.0, 2),
    ]
    assert rows(gold.aggregate_all_pollutant_windows(silver_df)) == [
        null_location_row,
        (date_at(0), 1, timestamp_at(0), timestamp_at(15), 25.0, 4),
    ]


def test_pm25_reading_superseded_by_another_pollutant_is_missing_from_gold(spark):
    readings_df = bronze(
        spark, make_reading(), make_reading(parameter_id=1, ingested=1)
    )
    assert rows(gold.pm25_windows(silver.clean_readings(readings_df))) == []


def test_long_windows_average_readings_rather_than_shorter_windows(spark):
    readings_df = bronze(
        spark, make_reading(0, 3.0), make_reading(1, 3.0), make_reading(59, 9.0)
    )
    result_df = gold.aggregate_multi_resolution_windows(readings_df, [5, 60])
    assert rows(result_df, "window_minutes", "window_end", "pm25_avg") == [
        (5, timestamp_at(5), 3.0),
        (5, timestamp_at(60), 9.0),
        (60, timestamp_at(60), 5.0),
    ]


def test_gold_validates_external_silver_with_only_string_timestamps(spark, folder):
    external_df = make_measurements(
        spark, make_reading(59, 4.0), make_reading(0, 2000.0), make_reading(ts="n/a")
    )
    table = gold.build_gold(external_df, folder, window_minutes=60)
    assert rows(table.read()) == [
        (date_at(0), 1, timestamp_at(0), timestamp_at(60), 4.0, 1)
    ]


def test_read_windows_derives_missing_columns_for_legacy_layouts(spark, folder):
    windows_df = gold.pm25_windows(bronze(spark, make_reading(20)))
    windows_df.drop("event_date").write.parquet(f"{folder}/flat")
    windows_df.drop("window_end").write.parquet(
        f"{folder}/dated", partitionBy="event_date"
    )
    for layout in ("flat", "dated"):
        assert rows(gold.read_windows(spark, f"{folder}/{layout}")) == rows(windows_df)


@pytest.fixture
def fragmented(spark, folder):
    table = bronze_table(spark, folder)
    table.append(
        bronze(spark, make_reading(0), make_reading(ts=None), make_reading(DAY))
    )
    table.append(bronze(spark, make_reading(0), make_reading(ts="n/a", message_id=9)))
    return table


def test_compaction_preserves_rows_and_reduces_file_count(fragmented):
    rows_before = rows(fragmented.read())
    assert rows(compact_bronze(fragmented)) == [
        (None, 2, 2, 2, 9, 2, 1),
        (date_at(0), 2, 1, 1, 1, 2, 1),
        (date_at(1), 1, 1, 3, 3, 1, 1),
    ]
    assert rows(fragmented.read()) == rows_before


def test_compaction_is_not_undone_by_aqe_partition_splitting(fragmented, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10")
    assert values(compact_bronze(fragmented), "files_after") == [1, 1, 1]


def test_compaction_retry_does_not_lose_or_duplicate_rows(fragmented):
    rows_before = rows(fragmented.read())
    with mock.patch.object(Table, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact_bronze(fragmented)
    assert values(compact_bronze(fragmented), "files_after") == [1, 1, 1]
    assert rows(fragmented.read()) == rows_before
