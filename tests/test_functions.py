"""Tests for the timestamp, air quality category and distance column expressions."""

import datetime

import pytest
from pyspark.sql.functions import col, expr, lit, when

from hazelake.functions.air_quality import (
    classify_pm25,
    exceeds,
    register_sql_functions,
)
from hazelake.functions.geo import great_circle_km
from hazelake.functions.time import (
    ISO_8601_PATTERN,
    floor_time,
    format_iso_timestamp,
    parse_iso_timestamp,
    week_start,
    weekday_name,
)
from tests.builders import DAY, timestamp_at, date_at, make_df, rows, values


def test_parse_iso_timestamp_accepts_supported_formats(spark):
    expected = {
        "2025-08-01": timestamp_at(0),
        "2025-08-01T00:15:00": timestamp_at(15),
        "2025-08-01T00:15:00Z": timestamp_at(15),
        "2025-08-01T05:45:00+05:30": timestamp_at(15),
        "2025-07-31T21:15:00-03:00": timestamp_at(15),
        "2025-08-01T00:00:01.5Z": timestamp_at(0.025),
        "2025-08-01T00:00:00.000120+00:00": timestamp_at(0)
        + datetime.timedelta(microseconds=120),
    }
    df = make_df(spark, "ts string", zip(expected))
    assert dict(rows(df, "ts", parse_iso_timestamp("ts"))) == expected


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic malformed timestamp strings.
    invalid = [None, "", "n/a", "2025", "2025-08", "14:00", "now", "31/08/2025 14:00"]
    invalid += [
        "2025-02-30T00:00:00Z",
        "2025-08-01T25:00:00Z",
        " 2025-08-01",
        "2025-08-01\n",
    ]
    invalid += ["2025-08-01T1:2:3.45Z", "2025-08-01T00:00:00       +00:00"]
    df = make_df(spark, "ts string", zip(invalid))
    assert dict(rows(df, "ts", parse_iso_timestamp("ts"))) == dict.fromkeys(invalid)


def test_utc_fast_path_matches_regex_parsing(spark):
    # Generate malformed timestamps by overwriting substrings of two valid ones.
    replacements = [
        *"0-:.TZ +xä",
        "1Z",
        "  ",
        "1:2:3.45",
        "+0100",
        "+01:00",
        "UTC",
        "12025-8",
    ]
    mutated_timestamps = {
        text[:start] + replacement + text[start + len(replacement) :]
        for text in ("2025-08-01T10:15:20Z", "2025-08-01T10:15:20.123456+00:00")
        for start in range(len(text))
        for replacement in replacements
    }
    regex_parsed = when(
        col("ts").rlike(ISO_8601_PATTERN), col("ts").try_cast("timestamp")
    )
    df = make_df(spark, "ts string", zip(mutated_timestamps))
    assert rows(df, "ts", parse_iso_timestamp("ts")) == rows(df, "ts", regex_parsed)


def test_format_iso_timestamp_uses_microsecond_precision(spark):
    df = make_df(spark, "t timestamp", [(timestamp_at(5),)])
    assert values(df, format_iso_timestamp("t")) == ["2025-08-01T00:05:00.000000+00:00"]


def test_floor_time_uses_half_open_windows(spark):
    before_epoch = -60 * 365 * DAY
    minutes = [before_epoch + 1, 0, 14.9999, 15]
    df = make_df(spark, "t timestamp", [(timestamp_at(minute),) for minute in minutes])
    assert values(df, floor_time("t")) == [
        timestamp_at(before_epoch),
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(15),
    ]


def test_weeks_start_on_sunday_or_monday(spark):
    sunday = make_df(spark, "d date", [(date_at(2),)])
    result = rows(sunday, weekday_name("d"), week_start("d"), week_start("d", "monday"))
    assert result == [("Sunday", date_at(2), date_at(-4))]
    with pytest.raises(ValueError):
        week_start("d", "friday")


def test_category_lower_bound_is_inclusive_in_python_and_sql(spark):
    expected = {
        None: None,
        11.99: "Good",
        12.0: "Moderate",
        35.49: "Moderate",
        35.5: "USG",
        55.5: "Unhealthy",
        150.5: "Very Unhealthy",
        250.5: "Hazardous",
    }
    register_sql_functions(spark)
    levels = make_df(spark, "level double", zip(expected))
    assert dict(rows(levels, "level", classify_pm25("level"))) == expected
    assert dict(rows(levels, "level", expr("aqi_category(level)"))) == expected


def test_nan_has_no_category(spark):
    assert values(
        make_df(spark, "level double", [(float("nan"),)]), classify_pm25("level")
    ) == [None]


def test_exceedance_threshold_is_exclusive(spark):
    levels = make_df(spark, "level double", zip([15.0, 15.01, 35.0, 35.01]))
    assert values(levels.filter(exceeds("level", "WHO")), "level") == [
        15.01,
        35.0,
        35.01,
    ]
    assert values(levels.filter(exceeds("level", "EPA")), "level") == [35.01]
    with pytest.raises(ValueError):
        exceeds("level", "EU")


def test_great_circle_distance_across_antimeridian(spark):
    distance_km = great_circle_km(*map(lit, (0.0, 179.5, 0.0, -179.5)))
    assert values(spark.range(1), distance_km) == [pytest.approx(111.195, abs=0.001)]
