"""Tests that approximate and nondeterministic queries stay within their error bounds on the dataset."""

import numpy as np
import pytest

from hazelake.catalog import QUERIES
from hazelake.specs import expand_shared_sql
from tests.builders import sort_rows, rows
from tests.comparison import assert_matches_sql

# Below these sample sizes, a good model can underperform a naive baseline by chance.
MIN_FORECASTS = 500
MIN_PROFILES = 50
with_large_dataset = pytest.mark.parametrize("data_dir", ["sf0.1"], indirect=True)

ACTIVE_COUNTS_SQL = """
SELECT grain, period_start, count(DISTINCT location_id), count(DISTINCT sensor_id)
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'all']) AS grain,
        unnest([event_date, date_trunc('month', event_date)::DATE, NULL]) AS period_start
    FROM usable
    WHERE location_id IS NOT NULL
)
GROUP BY ALL
"""

TRAILING_SENSORS_SQL = """
WITH seen AS (
    SELECT DISTINCT coalesce(listed_country, 'unknown') AS country, event_date AS date, sensor_id
    FROM usable LEFT JOIN countries USING (location_id)
    WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL
)
SELECT days.*, count(DISTINCT sensor_id)
FROM (SELECT DISTINCT country, date FROM seen) days
JOIN seen ON seen.country = days.country AND seen.date BETWEEN days.date - 30 AND days.date
GROUP BY ALL
"""

MONTHLY_VALUES_SQL = """
SELECT coalesce(listed_country, 'unknown'), date_trunc('month', event_date)::DATE, list(value)
FROM silver LEFT JOIN countries USING (location_id)
WHERE parameter_id = 2 AND location_id IS NOT NULL
GROUP BY ALL
"""

HELD_OUT_DAYS_SQL = """
SELECT d.location_id, d.date, d.pm25_daily_avg AS actual, p.pm25_daily_avg AS previous
FROM daily d JOIN daily p ON p.location_id = d.location_id AND p.date = d.date - 1
WHERE d.date >= DATE '2025-08-18'
"""

BLOCK_MEDIANS_SQL = """
SELECT location_id, list(level ORDER BY block)
FROM (
    SELECT location_id, hour(window_start) // 4 AS block, median(pm25_avg) AS level
    FROM served
    GROUP BY ALL
    HAVING count(*) >= 5
)
GROUP BY ALL
HAVING count(*) = 6 AND max(level) > 0
"""


@pytest.fixture
def query(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.fixture
def exact(database):
    return lambda statement: sort_rows(
        database.sql(expand_shared_sql(statement)).fetchall()
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("approx_active_locations", ACTIVE_COUNTS_SQL),
        ("approx_rolling_active_sensors", TRAILING_SENSORS_SQL),
    ],
    ids=["active", "trailing"],
)
def test_distinct_counts_are_within_five_percent(query, exact, name, statement):
    assert rows(query(name)) == [
        (group, date, *[pytest.approx(count, rel=0.05) for count in counts])
        for group, date, *counts in exact(statement)
    ]


def test_quantiles_are_within_half_percent_rank_error(query, exact):
    groups = zip(
        rows(query("approx_pm25_quantiles")), exact(MONTHLY_VALUES_SQL), strict=True
    )
    for (country, month, count, *estimates), (*group, levels) in groups:
        assert [country, month, count] == [*group, len(levels)]
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates):
            assert np.less(levels, estimate).sum() <= (quantile + 0.005) * count + 1
            assert (
                np.less_equal(levels, estimate).sum() >= (quantile - 0.005) * count - 1
            )


@with_large_dataset
def test_forecast_covers_held_out_days_and_beats_persistence_baseline(query, database):
    result = query("next_day_pm25_forecast")
    assert_matches_sql(
        result.drop("predicted"), database, expand_shared_sql(HELD_OUT_DAYS_SQL)
    )
    predictions = result.toArrow().to_pandas()
    assert predictions.predicted.between(0, 1000).all()
    assert len(predictions) >= MIN_FORECASTS
    mae = (
        predictions[["predicted", "previous"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted < mae.previous


@with_large_dataset
def test_exceedance_risk_covers_held_out_days_and_beats_naive_baselines(query, exact):
    result = query("next_day_exceedance_risk")
    assert rows(result.drop("probability")) == [
        (*key, actual > 15, previous > 15)
        for *key, actual, previous in exact(HELD_OUT_DAYS_SQL)
    ]
    predictions = result.toArrow().to_pandas()
    assert predictions.probability.between(0, 1).all()
    assert len(predictions) >= MIN_FORECASTS
    brier_scores = (
        predictions[["probability", "exceeded_before"]]
        .sub(predictions.exceeded, axis=0)
        .pow(2)
        .mean()
    )
    assert brier_scores.probability < min(
        brier_scores.exceeded_before, predictions.exceeded.var(ddof=0)
    )


@with_large_dataset
def test_daily_profiles_match_sql_and_clusters_are_compact(query, exact):
    result = rows(query("daily_profile_clusters"))
    assert [row[:2] for row in result] == [
        (location, pytest.approx(np.divide(levels, np.mean(levels))))
        for location, levels in exact(BLOCK_MEDIANS_SQL)
    ]
    assert len(result) >= MIN_PROFILES
    _, profiles, clusters = map(np.array, zip(*result))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == clusters) >= 0.95
    total_sum_of_squares = np.square(profiles - profiles.mean(axis=0)).sum()
    assert np.square(profiles - centroids[clusters]).sum() <= total_sum_of_squares / 2


def test_serving_table_contains_windows_with_location_and_load_timestamp(
    query, database
):
    serving_df = (
        query("serving_table_load").filter("loaded_at IS NOT NULL").drop("loaded_at")
    )
    expected_sql = "SELECT * EXCLUDE (event_date) REPLACE (samples::INTEGER AS samples) FROM served"
    assert_matches_sql(serving_df, database, expand_shared_sql(expected_sql))
