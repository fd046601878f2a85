"""End-to-end query tests on a small dataset with hand-calculated expected results."""

import datetime

import pytest
from pytest import approx

from hazelake.catalog import QUERIES
from hazelake.sources.dataset import input_path
from tests import builders as make
from tests.builders import DAY, timestamp_at, date_at, make_reading, rows

AUGUST_START = datetime.date(2025, 8, 1)

# Location 1 has PM2.5 window means of 10, 20 and 60 on Friday and 40 on Saturday, plus two readings
# of another pollutant. Location 2 has 30 on Friday and an implausible 600 on Saturday.
READINGS = [
    make_reading(0, 5.0),
    make_reading(1, 15.0),
    make_reading(2, 100.0, parameter_id=1),
    make_reading(15, 20.0),
    make_reading(30, 90.0, parameter_id=1),
    make_reading(45, 60.0),
    make_reading(DAY, 40.0, lat=11.0),
    make_reading(0, 30.0, location=2),
    make_reading(DAY, 600.0, location=2),
    make_reading(0, 7.0, location=3, parameter_id=1),
    make_reading(0, 8.0, location=None),
]


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("example"))
    tables = {
        "measurements": make.make_measurements(spark, *READINGS),
        "api_locations": make.locations(spark, {"id": 1, "country": "XA"}),
        "watchlists": make.make_df(
            spark,
            "list_id long, location_id long",
            [(7, 1), (7, 2), (7, 2), (8, 2), (9, 99)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(input_path(data_dir, name))
    return lambda name, **kwargs: rows(QUERIES[name](spark, data_dir, **kwargs))


def test_hour_weekday_profile(query):
    assert query("hour_weekday_profile") == [
        ("XA", "Friday", 0, 3, 1, 30.0, 20.0),
        ("XA", "Saturday", 0, 1, 1, 40.0, 40.0),
        ("unknown", "Friday", 0, 1, 1, 30.0, 30.0),
    ]


def test_annual_summaries(query):
    assert query("annual_location_summary") == [
        (1, 2025, 2, 35.0, approx(39.8), 40.0, date_at(1), 2, 1),
        (2, 2025, 2, 315.0, approx(588.6), 600.0, date_at(1), 2, 1),
    ]


def test_category_shares(query):
    assert query("category_share_by_location") == [
        *[
            (1, AUGUST_START, name, 1, 0.25)
            for name in ("Good", "Moderate", "USG", "Unhealthy")
        ],
        (2, AUGUST_START, "Moderate", 1, 1.0),
    ]


def test_window_coverage(query):
    assert query("location_window_coverage") == [
        (1, 4, 5, 2, timestamp_at(0), timestamp_at(DAY), approx(4 / 97), False),
        (2, 1, 1, 1, timestamp_at(0), timestamp_at(0), 1.0, False),
    ]


def test_unfiltered_vs_filtered_gold(query):
    assert query("gold_variant_difference") == [
        (1, 5, 4, 1, 50.0, 32.5),
        (2, 2, 2, 0, 315.0, 315.0),
        (3, 1, 0, 0, 7.0, None),
    ]


def test_rolling_mean_uses_row_based_window_frame(query):
    assert query("location_rolling_mean", k=2) == [
        (1, timestamp_at(0), 10.0, 10.0, 1),
        (1, timestamp_at(15), 20.0, 15.0, 2),
        (1, timestamp_at(45), 60.0, 40.0, 2),
        (1, timestamp_at(DAY), 40.0, 50.0, 2),
        (2, timestamp_at(0), 30.0, 30.0, 1),
    ]


def test_watchlist_trend_deduplicates_entries(query):
    assert query("watchlist_trend", k=2) == [
        (7, timestamp_at(0), 2, 20.0, 20.0),
        (7, timestamp_at(15), 1, 20.0, 20.0),
        (7, timestamp_at(45), 1, 60.0, 40.0),
        (7, timestamp_at(DAY), 1, 40.0, 50.0),
        (8, timestamp_at(0), 1, 30.0, 30.0),
    ]


def test_watchlist_calendars_use_month_of_preceding_sunday(query):
    assert query("watchlist_calendars") == [
        (7, 6, 7, "Friday", 2, 30.0, 12),
        (7, 7, 7, "Saturday", 1, 40.0, 7),
        (8, 6, 7, "Friday", 1, 30.0, 6),
    ]


def test_map_markers_show_median_of_last_24_hours(query):
    assert query("map_category_marks") == [
        (1, "Moderate", 11.0, 20.0, 30.0),
        (2, "Moderate", 10.0, 20.0, 30.0),
        (3, None, 10.0, 20.0, None),
    ]
