"""Tests for time series and spatial analytics, and for the accuracy of approximate aggregates."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from hazelake.analytics import estimates, series, spatial, summaries
from hazelake.lake.bronze import conform_to_bronze
from hazelake.serving.views import compute_daily_means
from tests.builders import (
    DAY,
    timestamp_at,
    bronze,
    date_at,
    gold,
    locations,
    make_coordinates,
    make_reading,
    rows,
)


def test_missing_day_ends_exceedance_streak(spark):
    levels = {0: 20.0, 1: 40.0, 3: 16.0, 4: 15.0}
    daily = compute_daily_means(
        gold(spark, *[(1, n * DAY, level) for n, level in levels.items()])
    )
    assert rows(series.find_exceedance_streaks(daily)) == [
        (1, "EPA", date_at(1), date_at(1), 1, 40.0, 40.0),
        (1, "WHO", date_at(0), date_at(1), 2, 30.0, 40.0),
        (1, "WHO", date_at(3), date_at(3), 1, 16.0, 16.0),
    ]


def test_episode_ends_below_threshold_or_after_gap_over_three_hours(spark):
    levels = {0: 50.0, 180: 50.0, 375: 35.5, 390: 35.4, 405: 60.0}
    assert rows(
        series.find_episodes(gold(spark, *[(1, *window) for window in levels.items()]))
    ) == [
        (1, timestamp_at(0), timestamp_at(195), 2, 50.0, 50.0, timestamp_at(0)),
        (1, timestamp_at(375), timestamp_at(390), 1, 35.5, 35.5, timestamp_at(375)),
        (1, timestamp_at(405), timestamp_at(420), 1, 60.0, 60.0, timestamp_at(405)),
    ]


def test_rolling_medians_match_brute_force(spark):
    rng = random.Random(1)
    levels = {15 * n: float(rng.randint(0, 550)) for n in rng.sample(range(400), 200)}
    valid_levels = {
        minute: level for minute, level in sorted(levels.items()) if level <= 500
    }
    frames = {
        end: [valid_levels[m] for m in valid_levels if end - DAY <= m <= end]
        for end in valid_levels
    }
    result = series.compute_rolling_medians(
        gold(spark, *[(1, *window) for window in levels.items()])
    )
    assert rows(result, "window_start", "windows", "median_24h") == [
        (timestamp_at(end), len(frame), statistics.median(frame))
        for end, frame in frames.items()
    ]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    levels = {1: [4.0, 6.0] * 20 + [30.0, 900.0], 2: [0.1] * 30, 3: [7.0]}
    windows = [
        (id_, 15 * n, level) for id_ in levels for n, level in enumerate(levels[id_])
    ]
    assert rows(series.compute_sigma_clipped_baselines(gold(spark, *windows))) == [
        (1, 2, 40, 2, 5.0, 6.0),
        pytest.approx((2, 0, 30, 0, 0.1, 0.1)),
        (3, 0, 1, 0, 7.0, 7.0),
    ]


def test_daily_grid_floors_coordinates_and_weights_locations_equally(spark):
    readings = [
        make_reading(0, 1.0, lat=-0.5),
        make_reading(1, 3.0, lat=-0.5),
        make_reading(0, 8.0, 2, lat=-1.0),
    ]
    grid = spatial.aggregate_daily_grid(
        bronze(spark, *readings, make_reading(2, lat=91.0))
    )
    assert rows(grid) == [(-1, 20, date_at(0), 2, 3, 5.0, 8.0)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_neighbour_medians_match_brute_force(spark):
    rng = random.Random(2)
    # Locations lie on one meridian and many share a position. Adjacent positions are 5.6 km apart.
    positions = dict(enumerate([rng.randint(0, 6) for _ in range(40)] + [20, 30, 30]))
    location_records = [
        {"id": id_, "coordinates": make_coordinates(0.05 * pos, 0)}
        for id_, pos in positions.items()
    ]
    levels = {
        (id_, n): float(rng.randint(1, 9))
        for id_ in positions
        for n in range(id_ % 3 + 1)
    }
    expected = []
    for (id_, n), level in levels.items():
        neighbour_ids = [
            other
            for other in positions
            if other != id_ and abs(positions[other] - positions[id_]) <= 1
        ]
        neighbour_levels = [
            levels[other, n] for other in neighbour_ids if (other, n) in levels
        ]
        expected.append(
            (
                id_,
                date_at(n),
                level,
                len(neighbour_levels),
                statistics.median(neighbour_levels or [None]),
            )
        )
    windows = [(id_, n * DAY, level) for (id_, n), level in levels.items()] + [
        (99, 0, 1.0)
    ]
    daily = compute_daily_means(gold(spark, *windows))
    result = spatial.compare_with_neighbours(
        daily, locations(spark, *location_records, {"id": 99})
    )
    assert rows(result) == expected


def test_hotspot_splits_when_connecting_location_does_not_exceed_threshold(spark):
    location_records = [
        {"id": id_, "coordinates": make_coordinates(0.08 * id_, 0)} for id_ in (1, 2, 3)
    ]
    windows = [(1, 0, 20.0), (2, 0, 30.0), (3, 0, 40.0), (1, DAY, 20.0), (2, DAY, 15.0)]
    daily = compute_daily_means(gold(spark, *windows, (3, DAY, 40.0)))
    assert rows(spatial.find_hotspots(daily, locations(spark, *location_records))) == [
        *[(date_at(0), id_, 1, 3, 30.0) for id_ in (1, 2, 3)],
        (date_at(1), 1, 1, 1, 20.0),
        (date_at(1), 3, 3, 1, 40.0),
    ]


def test_rollup_counts_distinct_locations_and_handles_empty_input(spark):
    locations_df = locations(spark, {"id": 1, "country": "XA"})
    daily = compute_daily_means(
        gold(spark, (1, 0, 10.0), (1, -DAY, 20.0), (2, 0, 60.0))
    )
    totals = (
        summaries.rollup_by_country_month(daily, locations_df)
        .filter("month IS NULL")
        .drop("month")
    )
    assert rows(totals) == [
        (None, 2, 3, 30.0, 2, 1),
        ("XA", 1, 2, 15.0, 1, 0),
        ("unknown", 1, 1, 60.0, 1, 1),
    ]
    assert (
        rows(
            summaries.rollup_by_country_month(
                compute_daily_means(gold(spark)), locations_df
            )
        )
        == []
    )


@pytest.fixture
def crowd(spark):
    """Bronze readings exceeding sketch capacity: 40,000 sensors on each of three dates, with 50% overlap."""
    date_index = expr("int(id / 40000)")
    sensor_index = col("id") % 40_000
    dates = lit([str(date_at(day)) for day in (0, 30, 31)])
    fields = {
        "ts": dates[date_index],
        "sensor_id": sensor_index + 20_000 * date_index,
        "location_id": sensor_index % 100,
        "value": sensor_index / 40,
        **{name: lit(make_reading()[name]) for name in ("parameter_id", "lat", "lon")},
    }
    invalid_df = bronze(spark, make_reading(ts="n/a"), make_reading(location=None))
    return conform_to_bronze(
        spark.range(120_000).withColumns(fields).drop("id")
    ).unionByName(invalid_df)


def approx_count(count):
    return pytest.approx(count, rel=0.05)


def test_active_counts_are_within_tolerance_and_ignore_duplicates(crowd):
    counts = rows(estimates.estimate_active_counts(crowd))
    assert counts == [
        ("all", None, 100, approx_count(80_000)),
        *[("day", date_at(day), 100, approx_count(40_000)) for day in (0, 30, 31)],
        ("month", date_at(0), 100, approx_count(60_000)),
        ("month", date_at(31), 100, approx_count(40_000)),
    ]
    assert (
        rows(estimates.estimate_active_counts(crowd.union(crowd).repartition(3)))
        == counts
    )


def test_trailing_sensor_counts_use_bounded_size_sketches(spark, folder, crowd):
    sketches = estimates.write_sensor_sketches(crowd, locations(spark), folder).read()
    assert sketches.agg(F.max(length("sensors"))).first()[0] < 8 * 2**15
    assert rows(estimates.estimate_trailing_sensor_counts(sketches)) == [
        ("unknown", date_at(day), approx_count(count))
        for day, count in {0: 40_000, 30: 60_000, 31: 60_000}.items()
    ]


def test_estimated_quantiles_are_within_half_percent_rank_error(spark, crowd):
    expected_quantiles = [pytest.approx(level, abs=5) for level in (500, 900, 980)]
    result = estimates.estimate_monthly_quantiles(
        crowd.dropna(subset="ts_ts"), locations(spark)
    )
    assert rows(result) == [
        ("unknown", date_at(0), 80_000, *expected_quantiles),
        ("unknown", date_at(31), 40_000, *expected_quantiles),
    ]
