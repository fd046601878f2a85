"""Tests for the data quality reports."""

import pytest

from hazelake.quality import arrivals, catalog, reconciliation, rules
from hazelake.quality.payloads import profile_schema_drift
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    bronze,
    date_at,
    gold,
    locations,
    make_messages,
    make_reading,
    rows,
    make_sensors,
)


def test_rule_report_lists_all_rules_and_counts_multiple_failures_per_row(spark):
    invalid_reading = make_reading(value=float("nan"), lat=None, lon=0.0)
    report = dict(
        rows(
            rules.build_rule_report(bronze(spark, make_reading(), invalid_reading)),
            "rule",
            "failure_rate",
        )
    )
    failed_rules = ["value_out_of_range", "coordinates_missing", "coordinates_zero"]
    assert report == dict.fromkeys(rules.get_failure_conditions(), 0.0) | dict.fromkeys(
        failed_rules, 0.5
    )


def test_rejects_are_quarantined_with_first_matching_reason(spark, folder):
    invalid_fields = [
        {"ts": "", "lat": None},
        {"lat": None, "value": None},
        {"value": None},
        {"value": -1},
    ]
    readings = [
        make_reading() | fields
        for fields in [*invalid_fields, {}, {}, {"message_id": 5}]
    ]
    rejects_df = rules.quarantine_rejects(bronze(spark, *readings), folder)
    assert rows(rejects_df, "message_id", "reason", "superseded_by", "copies") == [
        (1, "bad_time", None, 1),
        (2, "no_coordinates", None, 1),
        (3, "no_value", None, 1),
        (4, "out_of_range", None, 1),
        (5, "superseded", 6, 2),
    ]


def test_schema_drift_reports_top_level_keys_by_last_value_type(spark):
    # These payloads, including the malformed ones, are synthetic test data.
    payloads = [
        '{"value": 1, "value": "1", "Lat": [1], "ts": null}',
        "{}",
        "[1]",
        '{"a": ',
        None,
    ]
    payloads += [
        '{"value": 1e400, "extra": {"lon": 1}, "flag": true}',
        '{"value": 2.5}',
    ]
    assert rows(
        profile_schema_drift(make_messages(spark, *payloads)).drop("append_date")
    ) == [
        (None, "unreadable", False, 3, 3),
        ("Lat", "array", False, 1, 1),
        ("extra", "object", False, 1, 6),
        ("flag", "boolean", False, 1, 6),
        ("ts", "null", True, 1, 1),
        ("value", "number", True, 2, 6),
        ("value", "string", True, 1, 1),
    ]


def test_ingest_lag_uses_first_arrival(spark):
    arrival_times = [(0, 1), (0, 500), (10, 9), (20, 21 + DAY)]
    readings = [
        make_reading(event_minute, ingested=ingest_minute)
        for event_minute, ingest_minute in arrival_times
    ]
    lags_df = arrivals.compute_ingest_lags(
        bronze(spark, *readings, make_reading(30, ingested_at="n/a"))
    )
    assert rows(lags_df) == [pytest.approx((1, 3, 60, 60 + 0.9 * 86_400, 86_460, 1, 1))]


def test_reverted_revision_counts_as_revised_with_zero_magnitude(spark):
    versions = [
        make_reading(value=value, ingested=n) for n, value in enumerate([5.0, 9.0, 5.0])
    ]
    duplicate = versions[0] | {"message_id": 1}
    report_df = arrivals.count_duplicates_and_revisions(
        bronze(spark, *versions, duplicate, make_reading(15))
    )
    assert rows(report_df) == [(1, 4, 2, 1, 1, 3, 0.0)]


def test_stuck_runs_ignore_duplicate_polls_and_invalid_rows(spark):
    stuck_readings = [make_reading(day * DAY) for day in range(6)] + [
        make_reading(1, value=None)
    ]
    duplicate_polls = [make_reading(9 * DAY, 3.0)] * 6
    assert rows(
        arrivals.find_stuck_runs(bronze(spark, *stuck_readings, *duplicate_polls))
    ) == [(1, timestamp_at(0), timestamp_at(5 * DAY), 10.0, 6)]


def test_only_gaps_longer_than_one_day_are_outages(spark):
    observations = [(1, 0), (1, DAY), (1, 2 * DAY + HOUR), (2, 0), (3, DAY + HOUR)]
    readings_df = bronze(
        spark,
        *[
            make_reading(minute, location=location_id)
            for location_id, minute in observations
        ],
    )
    assert rows(
        arrivals.find_outages(readings_df, locations(spark, {"id": 1}, {"id": 4}))
    ) == [
        (1, timestamp_at(DAY), "ended", timestamp_at(2 * DAY + HOUR), 25.0),
        (2, timestamp_at(0), "ongoing", None, 49.0),
        (4, None, "never", None, None),
    ]


def make_bronze_for_sensor_locations(spark, *pairs):
    return bronze(
        spark,
        *[
            make_reading(sensor_id=sensor_id, location=location_id)
            for sensor_id, location_id in pairs
        ],
    )


def test_readings_are_validated_against_sensor_and_location_catalogs(spark):
    readings_df = make_bronze_for_sensor_locations(
        spark, (1, 1), (1, 2), (1, 2), (1, 3), (1, None), (9, None), (None, 3)
    )
    catalog_dfs = make_sensors(spark, {"id": 1}), locations(spark, {"id": 1}, {"id": 2})
    assert rows(catalog.find_catalog_mismatches(readings_df, *catalog_dfs)) == [
        (1, None, "no_location", 1, 1),
        (1, 2, "other_location", 1, 2),
        (1, 3, "unknown_location", 1, 1),
        (9, None, "unknown_sensor", None, 1),
    ]


def test_locations_are_linked_transitively_by_sensors_ignoring_nulls(spark):
    readings_df = make_bronze_for_sensor_locations(
        spark, (1, 3), (1, 2), (2, 3), (2, 1), (None, 1), (None, 4), (2, None)
    )
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)]
    assert rows(catalog.group_linked_locations(readings_df)) == expected


def test_position_history_adds_version_on_jump_but_not_on_gradual_drift(spark):
    latitudes = [10.0, 10.004, 10.008, 11.0, 10.0]
    silver_df = bronze(
        spark, *[make_reading(minute, lat=lat) for minute, lat in enumerate(latitudes)]
    )
    assert rows(
        catalog.build_position_history(silver_df).drop("location_id", "lon")
    ) == [
        (1, 10.0, timestamp_at(0), timestamp_at(3), 3),
        (2, 11.0, timestamp_at(3), timestamp_at(4), 1),
        (3, 10.0, timestamp_at(4), None, 1),
    ]


def test_pm25_lost_to_dedup_is_classified_by_superseding_reading(spark):
    conflicting_readings = [
        make_reading(0, parameter_id=1),
        make_reading(1, parameter_id=None),
        make_reading(9, parameter_id=1),
    ]
    readings_df = bronze(
        spark, *[make_reading(minute) for minute in range(4)], *conflicting_readings
    )
    assert rows(reconciliation.find_pm25_lost_to_dedup(readings_df)) == [
        (1, 4, 1, 1, 0.5)
    ]


def test_view_and_export_differ_by_reference_date_and_value_range(spark):
    windows_df = gold(spark, (1, 0, 20.0), (2, 0, 600.0), (3, -30 * DAY, 20.0))
    assert rows(
        reconciliation.reconcile_view_with_export(windows_df, as_of=date_at(1))
    ) == [
        (1, 1, 1, 1, 1, True),
        (2, 1, None, 1, None, False),
        (3, None, 1, None, 1, False),
    ]
