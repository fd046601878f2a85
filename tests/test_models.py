"""Tests for the models, using held-out accuracy on series with a known structure."""

import math
import random

import pytest
from pyspark.ml.clustering import KMeansModel

from hazelake.models.calibration import fit_sensor_calibrations
from hazelake.models.next_day import (
    forecast_exceedances,
    forecast_levels,
    build_next_day_examples,
)
from hazelake.models.profiles import cluster_profiles, build_daily_profiles
from tests.builders import DAY, HOUR, bronze, date_at, gold, make_reading, rows, values

TEST_START_DAY = 30


@pytest.fixture(scope="module")
def windows():
    """Return noisy windows around a per-location baseline, with gaps, zeros and a spike."""
    rng = random.Random(1)
    return [
        (location_id, day * DAY, (5 + location_id) * math.exp(rng.gauss(0, 0.4)))
        for location_id in range(30)
        for day in range(45)
        if rng.random() < 0.9
    ] + [
        (None, 0, 1.0),
        (99, 40 * DAY, 0.0),
        (99, 41 * DAY, 1000.0),
        (99, 42 * DAY, 0.0),
    ]


def test_level_forecast_outperforms_previous_day_baseline(spark, folder, windows):
    result = forecast_levels(gold(spark, *windows), date_at(TEST_START_DAY), folder)
    predictions = rows(result.predictions)
    observed_days = {(location_id, minute // DAY) for location_id, minute, _ in windows}
    assert {row[:2] for row in predictions} == {
        (location_id, date_at(day))
        for location_id, day in observed_days
        if day >= TEST_START_DAY and (location_id, day - 1) in observed_days
    }
    errors = [abs(predicted - actual) for *_, actual, _, predicted in predictions]
    assert result.model_error == pytest.approx(sum(errors) / len(errors))
    assert result.model_error < 0.9 * result.previous_day_error
    assert all(0 <= row[-1] <= 1000 for row in predictions)


def test_exceedance_forecast_outperforms_previous_day_and_constant_baselines(
    spark, folder, windows
):
    result = forecast_exceedances(
        gold(spark, *windows), date_at(TEST_START_DAY), folder
    )
    outcomes, probabilities = zip(*rows(result.predictions, "exceeded", "probability"))
    base_rate = sum(outcomes) / len(outcomes)
    assert result.model_error < min(
        result.previous_day_error, base_rate * (1 - base_rate)
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1


def test_features_do_not_leak_same_day_or_future_data(spark, windows):
    perturbed_windows = [
        (location_id, minute, level + (minute >= 35 * DAY))
        for location_id, minute, level in windows
    ]
    before, after = [
        rows(
            build_next_day_examples(gold(spark, *input_windows))
            .filter(f"date <= '{date_at(35)}'")
            .drop("actual")
        )
        for input_windows in (windows, perturbed_windows)
    ]
    assert before == after != []


def test_forecast_falls_back_to_previous_day_without_training_data(spark, folder):
    result = forecast_levels(
        gold(spark, (1, 0, 4.0), (1, DAY, 6.0)), date_at(0), folder
    )
    assert rows(result.predictions) == [(1, date_at(1), 6.0, 4.0, 4.0)]


def test_locations_with_the_same_peak_share_a_cluster(spark, folder):
    rng = random.Random(2)
    windows = [
        (
            location_id,
            4 * HOUR * block + 15 * n,
            (1 + location_id) * (rng.uniform(1, 1.1) + (block == location_id % 4)),
        )
        for location_id in range(20)
        for block in range(6)
        for n in range(5)
    ]
    insufficient_windows = [(50, minute, 1.0) for _, minute, _ in windows[:29]]
    all_zero_windows = [(51, minute, 0.0) for _, minute, _ in windows[:30]]
    result_df = cluster_profiles(
        build_daily_profiles(
            gold(spark, *windows, *insufficient_windows, *all_zero_windows)
        ),
        folder,
    )
    clusters = dict(rows(result_df, "location_id", "cluster"))
    assert clusters == {
        location_id: clusters[location_id % 4] for location_id in range(20)
    }
    assert set(clusters.values()) == {0, 1, 2, 3}
    assert [sum(profile) for profile in values(result_df, "profile")] == pytest.approx(
        [6] * 20
    )
    assert len(KMeansModel.load(folder).clusterCenters()) == 4


def test_calibration_recovers_linear_coefficients_and_skips_constant_or_short_series(
    spark,
):
    series = {
        1: [2.0 * hour + 3 for hour in range(12)],
        2: [float(hour) for hour in range(10)],
        3: [5.0] * 12,
        4: [float(hour) for hour in range(9)],
    }
    readings = [
        make_reading(hour * HOUR, value, sensor_id=sensor_id)
        for sensor_id in series
        for hour, value in enumerate(series[sensor_id])
    ]
    assert rows(fit_sensor_calibrations(bronze(spark, *readings))) == [
        pytest.approx((1, 2, 1, 10, 2.0, 3.0, 1.0))
    ]
