"""Tests for the collectors. All pages, links and malformed response bodies are synthetic."""

import json

from hazelake.collectors import listings
from hazelake.collectors.cursors import resolve_cursor_chains
from hazelake.collectors.feeds import compute_feed_overlap, audit_fetches
from hazelake.collectors.gaps import find_missing_periods
from hazelake.collectors.history import (
    compute_backfill_progress,
    extract_history_readings,
)
from hazelake.collectors.listings import BoundingBox, Selection
from hazelake.collectors.live import extract_live_readings
from hazelake.collectors.publishing import publish
from hazelake.sources.topic import FolderTopic
from tests.builders import (
    DAY,
    timestamp_at,
    bronze,
    date_at,
    history_pages,
    make_history_record,
    latest_pages,
    make_live_record,
    locations,
    make_page,
    make_coordinates,
    make_reading,
    rows,
    make_sensors,
    values,
)

FIRST_DAY_RANGE = ("2025-08-01", "2025-08-02")


def test_live_records_require_timestamp_string_and_coordinates(spark):
    rejected_records = [
        None,
        "text",
        make_live_record(datetime={"utc": ""}),
        make_live_record(datetime={"utc": 5}),
        make_live_record(coordinates={}),
        make_live_record(coordinates=make_coordinates(0, 20.0)),
    ]
    accepted_records = [
        make_live_record(value="high", sensorsId=None),
        make_live_record(datetime={"utc": " n/a"}),
    ]
    result = extract_live_readings(
        latest_pages(spark, make_page(*rejected_records, *accepted_records))
    )
    assert rows(result, "record_no", "sensor_id", "location_id", "value", "ts") == [
        (7, None, 1, None, "2025-08-01T00:00:00Z"),
        (8, 1, 1, 10.0, " n/a"),
    ]


def test_type_mismatch_does_not_affect_other_records_in_page(spark):
    invalid_values = [
        None,
        "",
        "text",
        7,
        1e30,
        True,
        [],
        [{"utc": "x"}],
        {"results": [1]},
    ]
    fields = ["datetime", "coordinates", "value", "sensorsId"]
    malformed = invalid_values + [
        make_live_record() | {field: value}
        for field in fields
        for value in invalid_values
    ]
    pages = [
        make_page(make_live_record(value=1.0), record, make_live_record(value=3.0))
        for record in malformed
    ]
    result = extract_live_readings(latest_pages(spark, *pages)).filter("record_no != 2")
    assert rows(result, "record_no", "value") == [(1, 1.0)] * len(malformed) + [
        (3, 3.0)
    ] * len(malformed)


def test_failed_and_malformed_pages_are_skipped_but_audited(spark):
    valid_page = make_page(make_live_record())
    outcomes = [
        ("ok", {}),
        ("rate_limited", {"http_status": 429}),
        ("server_error", {"http_status": 503}),
        ("refused", {"http_status": 401}),
        *[
            ("broken", {"body": body})
            for body in (None, "<html>", "[]", valid_page["body"][:-1])
        ],
        *[
            ("empty", {"body": body})
            for body in ("{}", '{"results": []}', '{"results": 3}')
        ],
    ]
    pages = [
        valid_page | overrides | {"fetched_at": timestamp_at(60 * n)}
        for n, (_, overrides) in enumerate(outcomes)
    ]
    pages_df = latest_pages(spark, *pages)
    assert values(extract_live_readings(pages_df), "page_id") == [1]
    audit = rows(
        audit_fetches(pages_df, history_pages(spark)),
        "hour_start",
        "outcome",
        "records",
    )
    assert [row[1:] for row in audit] == [
        (name, int(name == "ok")) for name, _ in outcomes
    ]


def test_published_message_has_exactly_nine_keys_including_nulls(spark, folder):
    topic = FolderTopic(spark, folder)
    pages_df = latest_pages(
        spark, make_page(make_live_record(value=None), make_live_record(value=None))
    )
    assert publish(extract_live_readings(pages_df), topic).sent == 2
    assert (
        list(map(json.loads, values(topic.read(), "payload")))
        == [make_reading(value=None)] * 2
    )


def run_backfill(spark, *pages, listed=({"id": 1},)):
    locations_df = locations(
        spark, {"id": 1, "coordinates": make_coordinates(1.0, 2.0)}
    )
    pages_df = history_pages(spark, *pages)
    return extract_history_readings(
        pages_df, make_sensors(spark, *listed), locations_df, *FIRST_DAY_RANGE
    )


def test_history_uses_first_nonempty_timestamp_and_filters_by_range(spark):
    records = [
        make_history_record(datetime={"utc": "", "local": "2025-08-01T02:00:00+02:00"}),
        make_history_record(datetime=None, date="2025-08-02"),
        make_history_record(datetime={"utc": "n/a"}, date="2025-08-01"),
        make_history_record(-1),
        make_history_record(DAY + 1),
    ]
    result = run_backfill(spark, make_page(*records))
    assert values(result, "ts") == ["2025-08-01T02:00:00+02:00", "2025-08-02"]


def test_history_keeps_latest_valid_fetch_per_page(spark):
    fetches = [
        make_page(make_history_record(), fetched_at=timestamp_at(5)),
        make_page(make_history_record(), fetched_at=timestamp_at(5)),
        make_page(make_history_record(), fetched_at=timestamp_at(1)),
        make_page(fetched_at=timestamp_at(9), body='{"results": ['),
    ]
    assert values(run_backfill(spark, *fetches), "page_id") == [2]


def test_history_is_enriched_from_listings(spark):
    sensor_records = [
        {
            "id": 1,
            "locations_id": 7,
            "location_id": 8,
            "coordinates": make_coordinates(0.0, None),
        },
        {
            "id": 2,
            "locations_id": 0,
            "location_id": 8,
            "coordinates": make_coordinates(None, None),
        },
        {"id": 3},
        {"id": 4, "parameter_id": 1},
        {"id": 5, "parent_location_id": 99},
    ]
    pages = [
        make_page(make_history_record(), sensor_id=sensor) for sensor in range(1, 7)
    ]
    result = run_backfill(spark, *pages, listed=sensor_records)
    assert rows(result, "sensor_id", "location_id", "lat", "lon") == [
        (1, 7, 0.0, None),
        (2, 8, 1.0, 2.0),
        (3, None, 1.0, 2.0),
    ]


def test_backfill_progress_includes_locations_without_sensors_or_pages(spark):
    progress = compute_backfill_progress(
        history_pages(spark, make_page(None, {}), make_page(1, 2, 3, sensor_id=3)),
        make_sensors(spark, {"id": 1}, {"id": 2}, {"id": 3, "parent_location_id": 3}),
        locations(
            spark, {"id": 1}, {"id": 2}, {"id": 3}, {"id": 4, "parameter_ids": None}
        ),
    )
    assert rows(progress) == [(1, 2, 2, 2), (2, 0, 0, 2), (3, 1, 3, 5)]


def test_backfill_plan_selects_lowest_ids_and_counts_skipped_sensors(spark):
    locations_df = locations(
        spark, *[{"id": n, "coordinates": make_coordinates(n, n)} for n in (3, 2, 1)]
    )
    sensors_df = make_sensors(spark, *[{"id": n} for n in (13, 12, 11)])
    plan = listings.build_backfill_plan(
        sensors_df, locations_df, Selection(2, None, None, 2, 2)
    )
    assert rows(plan) == [
        (1, 11, 1, 1, 1.0, 1.0, 1),
        (1, 12, 1, 2, 1.0, 1.0, 1),
        (2, None, 2, None, 2.0, 2.0, 0),
    ]


def test_gaps_include_range_boundaries_and_sensors_without_readings(spark):
    readings = [make_reading(day * DAY) for day in (-5, 1, 2, 2, 6, 9)]
    bronze_df = bronze(
        spark,
        *readings,
        make_reading(4 * DAY, value=None),
        make_reading(sensor_id=None),
    )
    listing_dfs = make_sensors(spark, {"id": 1}, {"id": 2}), locations(spark, {"id": 1})
    assert rows(
        find_missing_periods(bronze_df, *listing_dfs, date_at(0), date_at(9))
    ) == [
        (1, date_at(0), date_at(0), 1),
        (1, date_at(3), date_at(5), 3),
        (1, date_at(7), date_at(8), 2),
        (2, date_at(0), date_at(9), 10),
    ]


def test_bounding_box_is_inclusive_and_can_span_antimeridian(spark):
    longitudes = [170.0, -170.0, 0.0, None]
    location_records = [
        {"id": n, "coordinates": make_coordinates(5, lon)}
        for n, lon in enumerate(longitudes)
    ]
    selection = Selection(box=BoundingBox(west=170, south=5, east=-170, north=6))
    result = listings.select_locations(locations(spark, *location_records), selection)
    assert values(result, "location_id") == [0, 1]


def test_feed_overlap_matches_timestamps_across_formats(spark):
    live = latest_pages(
        spark, make_page(make_live_record(0), make_live_record(0), make_live_record(5))
    )
    history = history_pages(
        spark, make_page(make_history_record(datetime=None, date="2025-08-01"))
    )
    assert rows(compute_feed_overlap(live, history)) == [
        (1, 3, 1, 2, 1, timestamp_at(0), timestamp_at(5))
    ]


def test_cursor_chains_are_classified_as_complete_broken_or_loop(spark):
    def make_cursor_page(sensor, cursor, query):
        link = None if query is None else f"https://api.invalid/history?{query}"
        return make_page({}, link=link, sensor_id=sensor, page_cursor=cursor)

    pages = [
        *[
            make_cursor_page(1, None, "limit=9&cursor=a"),
            make_cursor_page(1, "a", None),
            make_cursor_page(1, "stray", "cursor=a"),
        ],
        *[
            make_cursor_page(2, None, "precursor=a&cursor=B"),
            make_cursor_page(2, "b", None),
        ],
        *[
            make_cursor_page(3, None, "cursor=a"),
            make_cursor_page(3, "a", "cursor=b"),
            make_cursor_page(3, "b", "cursor=a"),
        ],
        make_cursor_page(4, None, "limit=9"),
        make_page(sensor_id=5, http_status=429),
        make_page(sensor_id=6, link="https://api.invalid/history?cursor=a"),
        *[make_cursor_page(7, None, "cursor=a%3D"), make_cursor_page(7, "a=", None)],
    ]
    assert rows(resolve_cursor_chains(history_pages(spark, *pages))) == [
        (1, "complete", 2, 2, None, 1),
        (2, "broken", 1, 1, "B", 1),
        (3, "loop", 3, 3, None, 0),
        (4, "loop", 1, 1, None, 0),
        (5, "broken", 0, 0, None, 0),
        (6, "complete", 1, 0, None, 0),
        (7, "complete", 2, 2, None, 0),
    ]


def test_json_body_with_trailing_data_is_rejected(spark):
    valid_body = make_page(make_live_record())["body"]
    suffixes = [',"x":1', ',"complete":true} junk', f',"content":{valid_body}']
    pages_df = latest_pages(
        spark, *[make_page(body=valid_body + suffix) for suffix in suffixes]
    )
    assert rows(extract_live_readings(pages_df)) == []
    assert values(audit_fetches(pages_df, history_pages(spark)), "outcome") == [
        "broken"
    ]


def test_double_overflow_is_treated_as_null(spark):
    records = make_live_record(value=7.5), make_live_record(
        coordinates=make_coordinates(7.5, 1)
    )
    pages_df = latest_pages(
        spark, make_page(body=make_page(*records)["body"].replace("7.5", "1e999"))
    )
    assert rows(extract_live_readings(pages_df), "value", "lat") == [(None, 10.0)]
