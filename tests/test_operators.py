"""Tests for the generic operators against brute-force results, with a hot key spanning tasks."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from hazelake.operators.batches import split_by_range
from hazelake.operators.graphs import find_reachable_nodes, with_connected_components
from hazelake.operators.joins import hot_key_join, salted_join
from hazelake.operators.keys import IntegrityError, check_key
from hazelake.operators.ordered import (
    SLICE_COL,
    number_rows,
    quantile,
    rank_values,
    with_running_total,
    sort_into_slices,
)
from hazelake.operators.proximity import with_neighbour_median, with_regions
from hazelake.operators.runs import summarise_runs
from tests.builders import make_df, sort_rows, rows, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SERIES_SCHEMA = "key long, time long, value double"


@pytest.fixture(scope="module")
def groups():
    """Return series by key, including a hot key, a null key and a single-row key."""
    rng = random.Random(1)
    return {
        key: [
            (key, time, float(rng.choice([1, 1, 1, 1, 2, 7]))) for time in range(length)
        ]
        for key, length in {None: 30, 1: 1, 2: 300, 3: 8}.items()
    }


@pytest.fixture
def series(spark, groups):
    return make_df(spark, SERIES_SCHEMA, itertools.chain(*groups.values())).repartition(
        3, "value"
    )


def test_hot_key_is_distributed_across_slices(series):
    slice_sizes = values(
        sort_into_slices(series, ["key", "time"]).groupBy(SLICE_COL).count(), "count"
    )
    assert max(slice_sizes) < sum(slice_sizes) / 3


def test_rows_are_numbered_across_slices(series, groups):
    numbered_df = number_rows(series, ["key"], ["time"], "number")
    assert rows(numbered_df) == [
        (*row, row[1] + 1) for group in groups.values() for row in group
    ]


def test_running_totals_accumulate_across_slices(series, groups):
    expected = [
        (*row, total)
        for group in groups.values()
        for row, total in zip(group, itertools.accumulate(row[2] for row in group))
    ]
    assert (
        rows(with_running_total(series, ["key"], ["time"], "value", "total"))
        == expected
    )


def test_quantiles_are_exact_and_skip_nulls(spark):
    rng = random.Random(2)
    probabilities = [0.0, 0.5, 0.95, 1.0]
    values_by_key = {
        None: [4.0, 1.0],
        1: [3.0],
        2: [rng.randint(-40, 40) / 4 for _ in range(300)],
        3: [5.0] * 200,
    }
    records = [
        (key, *entry)
        for key in values_by_key
        for entry in enumerate([*values_by_key[key], None])
    ]
    ranked_df = rank_values(make_df(spark, SERIES_SCHEMA, records), ["key"], "value")
    result_df = ranked_df.groupBy("key").agg(
        array(*[quantile("value", probability) for probability in probabilities])
    )
    expected = {
        key: pytest.approx(np.quantile(values_by_key[key], probabilities))
        for key in values_by_key
    }
    assert dict(rows(result_df)) == expected


@pytest.mark.parametrize("min_rows", [1, 4, 300])
def test_runs_are_merged_across_slice_boundaries(spark, groups, min_rows):
    series = {**groups, 4: [(4, time, 9.0) for time in range(400)]}
    expected = []
    for key, group in series.items():
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[2])]
        expected += [
            (key, n, run[0][1], run[-1][1], len(run)) for n, run in enumerate(runs, 1)
        ]
    result_df = summarise_runs(
        make_df(spark, SERIES_SCHEMA, itertools.chain(*series.values())),
        "key",
        "time",
        ["value"],
        lambda previous, current: previous["value"] != current["value"],
        min_rows,
    )
    actual = rows(
        result_df, "key", "run_no", "first.time", col("last.time").alias("end"), "rows"
    )
    assert actual == [run for run in expected if run[-1] >= min_rows]


def test_salted_join_returns_each_match_once(spark):
    left = [(key, i) for key in (None, 1, 2, 3) for i in range(3)]
    right = [(1, i) for i in range(50)] + [(None, 0), (2, 0), (2, 0)]
    joined_df = salted_join(
        make_df(spark, "key long, a long", left),
        make_df(spark, "key long, b long", right),
        ["key"],
        partners_per_chunk=4,
    )
    assert rows(joined_df) == sort_rows(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )


def test_hot_key_join_keeps_each_row_once(spark, series, groups):
    names = {None: "none", 2: "hot", 3: "cold"}
    lookup_df = make_df(spark, "key long, name string", names.items())
    tasks_per_key_df = make_df(spark, "key long, tasks long", [(2, 3), (None, 2)])
    joined_df = hot_key_join(series, lookup_df, ["key"], tasks_per_key_df, "left")
    assert rows(joined_df) == [
        (*row, names.get(key)) for key in groups for row in groups[key]
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *[(99, leaf) for leaf in range(50, 90)],
        (95, 95),
    ]
    components_df = with_connected_components(
        spark.range(100), "id", make_df(spark, "a long, b long", edges), "low"
    )
    assert dict(rows(components_df)) == reference_connected_components(
        range(100), edges
    )


def test_reachability_follows_long_paths_and_cycles(spark):
    path_into_cycle = [(node, node + 1, node == 0) for node in range(20)] + [
        (20, 12, False)
    ]
    unreachable = [(30, 5, False), (31, None, False)]
    nodes_df = make_df(
        spark, "node long, jump long, reached boolean", path_into_cycle + unreachable
    )
    assert values(find_reachable_nodes(nodes_df), "node") == list(range(21))


@pytest.fixture(scope="module")
def points():
    """Return random points near a pole, the antimeridian and (0, 0), plus duplicates of (0, 0)."""
    rng = random.Random(4)

    def jitter():
        return rng.uniform(-0.2, 0.2)

    coordinates = [(90 - abs(jitter()), rng.uniform(-180, 180)) for _ in range(25)]
    coordinates += [(jitter(), (jitter() + 360) % 360 - 180) for _ in range(25)]
    coordinates += [(jitter(), jitter()) for _ in range(25)] + [(0.0, 0.0)] * 20
    return [(point_id, lat, lon) for point_id, (lat, lon) in enumerate(coordinates)]


def find_pairs_within_10_km(points) -> list[tuple]:
    def haversine_km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    return [(a[0], b[0]) for a in points for b in points if haversine_km(a, b) <= 10]


def test_neighbour_medians_are_exact_across_blocks_and_geographic_edge_cases(
    spark, points
):
    levels = [float(point_id * 7 % 23) for point_id in range(len(points))]
    pairs = find_pairs_within_10_km(points)
    neighbour_levels_by_point = [
        [levels[b] for a, b in pairs if a == point_id != b]
        for point_id in range(len(points))
    ]
    records = [(*point, level) for point, level in zip(points, levels)]
    points_df = make_df(spark, "id long, lat double, lon double, level double", records)
    result_df = with_neighbour_median(points_df, "level", 10, points_per_block=3)
    assert rows(result_df, "id", "neighbours", "neighbour_median") == [
        (
            point_id,
            len(neighbour_levels),
            np.median(neighbour_levels) if neighbour_levels else None,
        )
        for point_id, neighbour_levels in enumerate(neighbour_levels_by_point)
    ]


@pytest.mark.parametrize(("points_per_block", "has_joins"), [(1, True), (256, False)])
def test_neighbour_median_uses_joins_only_for_dense_areas(
    spark, capsys, points, points_per_block, has_joins
):
    pairs = find_pairs_within_10_km(points)
    neighbours_by_point = [
        [b for a, b in pairs if a == point_id != b] for point_id in range(len(points))
    ]
    records = [(*point, float(point[0])) for point in points]
    points_df = make_df(spark, "id long, lat double, lon double, level double", records)
    result_df = with_neighbour_median(
        points_df, "level", 10, points_per_block=points_per_block
    )
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == has_joins
    assert rows(result_df, "id", "neighbours", "neighbour_median") == [
        (point_id, len(neighbours), np.median(neighbours) if neighbours else None)
        for point_id, neighbours in enumerate(neighbours_by_point)
    ]


def test_regions_match_connected_components_of_nearby_pairs(spark, points):
    points_df = make_df(spark, "id long, lat double, lon double", points)
    expected = reference_connected_components(
        range(len(points)), find_pairs_within_10_km(points)
    )
    assert (
        dict(rows(with_regions(points_df, "id", 10, "region"), "id", "region"))
        == expected
    )


def test_split_by_range_returns_each_row_once_in_consecutive_batches(spark):
    batches = split_by_range(spark.range(-3, 8), col("id"), 3)
    assert [
        row_id for batch_df in batches for row_id in values(batch_df, "id")
    ] == list(range(-3, 8))


@pytest.mark.parametrize(
    ("records", "problem"),
    [([(1, 1), (1, 2)], "duplicate"), ([(None, 1)], "null"), ([(1, None)], "null")],
)
def test_check_key_raises_on_duplicates_or_nulls(spark, records, problem):
    with pytest.raises(IntegrityError, match=problem):
        check_key(make_df(spark, "key long, needed long", records), ["key"], ["needed"])
