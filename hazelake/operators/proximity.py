"""Radius searches over rows with `lat` and `lon`, using a 3D grid as a spatial index.

Point pairs are never materialized, so a dense area does not blow up a shuffle. Each value of the
`scope` columns, such as each date, is searched independently.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    isnull,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from hazelake.functions.geo import cartesian_km, chord_km
from hazelake.operators.graphs import with_connected_components
from hazelake.operators.joins import null_safe_join, salted_join
from hazelake.operators.ordered import POSITION_COL, sort_into_slices, cumulative_sum
from hazelake.operators.sieve import bloom_semi_join
from hazelake.sources.scratch import materialize

POINTS_PER_BLOCK = 256

_CANDIDATES_PER_TASK = 2048
# A district is a cube this many radii wide, so a point is replicated to fewer than two on average.
_DISTRICT_EDGE_RADII = 8
# A district is dense if the points in and near it fill more blocks than this.
_SPARSE_DISTRICT_MAX_BLOCKS = 4
_AXES = ("x", "y", "z")
_CUBE_COLS = [f"_cube_{axis}" for axis in _AXES]
_DISTRICT_COLS = [f"_district_{axis}" for axis in _AXES]
_CELL_COLS = [f"_cell_{axis}" for axis in _AXES]


def with_neighbour_median(
    points: DataFrame,
    value_col: str,
    radius_km: float,
    scope: Sequence[str] = (),
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Add `neighbours`, the count of other points within `radius_km`, and their `neighbour_median`.

    The median is exact. In a sparse district each point scans one short list of candidates,
    which takes a single shuffle. A dense district is searched in blocks, across many tasks.
    """
    radius = chord_km(radius_km)
    district_keys = [*scope, *_DISTRICT_COLS]
    replicated = _replicate_to_nearby_districts(materialize(points), radius)
    is_dense = col("count") > _SPARSE_DISTRICT_MAX_BLOCKS * points_per_block
    dense_districts = materialize(
        replicated.groupBy(district_keys).count().filter(is_dense).select(district_keys)
    )
    if dense_districts.isEmpty():
        stats = _search_sparse_districts(replicated, value_col, district_keys, radius)
    else:
        sparse, dense = [
            null_safe_join(replicated, dense_districts, district_keys, how)
            for how in ("anti", "semi")
        ]
        stats = _search_sparse_districts(
            sparse, value_col, district_keys, radius
        ).unionByName(
            _search_dense_districts(
                dense, value_col, district_keys, radius, points_per_block
            )
        )

    # Each point also matches itself. Excluding it only shifts the median among the middle three.
    own_value = col(value_col)
    middle = col("_middle")
    neighbours = col("_total") - 1
    lower, upper = [
        when(own_value > middle[i], middle[i]).otherwise(middle[i + 1])
        for i in range(2)
    ]
    median = when(neighbours % 2 == 1, lower).when(neighbours > 0, (lower + upper) / 2)
    return stats.select(
        *points.columns,
        neighbours.alias("neighbours"),
        median.alias("neighbour_median"),
    )


def with_regions(
    points: DataFrame,
    node_col: str,
    radius_km: float,
    output_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the smallest `node_col` id reachable by hops of at most `radius_km`.

    Grid cells are small enough that all points in a cell are within the radius of each other. A
    cell therefore acts as one node, identified by `_hub`, and one pair suffices to link two cells.
    """
    radius = chord_km(radius_km)
    cell_size = 0.999 * radius / math.sqrt(3)
    indexed = _assign_cube(
        points.withColumn("_point", cartesian_km()), "_point", cell_size
    )
    representatives = indexed.groupBy(*scope, *_CUBE_COLS).agg(
        F.min(node_col).alias("_hub")
    )
    members = materialize(
        null_safe_join(indexed, representatives, [*scope, *_CUBE_COLS]).drop(
            *_CUBE_COLS
        )
    )
    sites = members.select(*scope, "_hub", "_point").distinct()
    edges = _build_cell_edges(sites, scope, radius, cell_size)
    return with_connected_components(members, "_hub", edges, output_col, scope).drop(
        "_hub", "_point"
    )


def _replicate_to_nearby_districts(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each point to every nearby district; `_at_home` flags the one containing it."""
    district_size = _DISTRICT_EDGE_RADII * radius
    projected = points.withColumn("_point", cartesian_km())
    home_district = array(
        *[floor(col(f"_point.{axis}") / district_size) for axis in _AXES]
    )
    return (
        _replicate_to_nearby_cubes(projected, "_point", "_point", radius, district_size)
        .withColumn("_at_home", array(*_CUBE_COLS) == home_district)
        .withColumnsRenamed(dict(zip(_CUBE_COLS, _DISTRICT_COLS)))
        .drop("_point")
    )


def _search_sparse_districts(
    replicated: DataFrame, value_col: str, district_keys: Sequence[str], radius: float
) -> DataFrame:
    """Return `_at_home` points with their in-radius count, `_total`, and three `_middle` values."""
    members = collect_list(_member_struct(value_col)).over(
        Window.partitionBy(*district_keys)
    )
    total = size("_values").cast("long")
    middle = [get("_values", floor(total / 2) + offset) for offset in (-1, 0, 1)]
    return (
        replicated.repartition(*district_keys)
        .withColumn("_point", cartesian_km())
        .withColumn("_members", members)
        .filter("_at_home")
        .withColumn("_values", sort_array(_values_within_radius(radius)))
        .select(
            *replicated.columns, total.alias("_total"), array(*middle).alias("_middle")
        )
    )


def _search_dense_districts(
    replicated: DataFrame,
    value_col: str,
    district_keys: Sequence[str],
    radius: float,
    points_per_block: int,
) -> DataFrame:
    """Compute the same result as `_search_sparse_districts` for any number of points.

    Points are deduplicated by position into sites, and each site is searched once.
    """
    cube_size = 2 * radius
    cube_keys = [*district_keys, *_CUBE_COLS]
    indexed = materialize(
        _assign_cube(
            replicated.withColumn("_point", cartesian_km()), "_point", cube_size
        )
    )
    query_points = indexed.filter("_at_home")
    cube_replicas = _replicate_to_nearby_cubes(
        indexed, "_point", "_point", radius, cube_size
    )
    candidates = bloom_semi_join(
        cube_replicas, query_points.select(cube_keys).distinct()
    )
    blocks = materialize(
        _build_sorted_blocks(candidates, cube_keys, value_col, points_per_block)
    )
    sites = materialize(
        _assign_cells(
            query_points.select(*cube_keys, "_point").distinct(), cube_keys, cube_size
        )
    )
    stats = _find_middle_values(sites, blocks, cube_keys, radius)
    return null_safe_join(query_points, stats, [*cube_keys, "_point"]).select(
        *replicated.columns, "_total", "_middle"
    )


def _member_struct(value_col: str) -> Column:
    return struct(col(value_col).alias("value"), col("_point").alias("point"))


def _values_within_radius(radius: float) -> Column:
    """Return the values of the `_members` within `radius` of `_point`."""
    in_radius = F.filter(
        "_members", lambda member: _distance("_point", member["point"]) <= radius
    )
    return in_radius["value"]


def _build_sorted_blocks(
    candidates: DataFrame, cube_keys: Sequence[str], value_col: str, block_size: int
) -> DataFrame:
    """Sort each cube's candidates by value and group them into arrays of at most `block_size`."""
    sorted_df = sort_into_slices(
        candidates, [*cube_keys, value_col, F.hash(*candidates.columns)]
    )
    blocks = sorted_df.groupBy(
        *cube_keys, expr(f"{POSITION_COL} DIV {block_size:d}").alias("_block")
    )
    return blocks.agg(
        sort_array(collect_list(_member_struct(value_col))).alias("_members")
    )


def _assign_cells(
    sites: DataFrame, cube_keys: Sequence[str], cube_size: float
) -> DataFrame:
    """Assign each site an id and a cell, subdividing cubes with more sites more finely.

    Using the cube root of the site count as cells per axis balances per-cell and per-site work.
    """
    cell_sizes = sites.groupBy(*cube_keys).agg(
        (cube_size / ceil(cbrt(F.count("*")))).alias("_edge")
    )
    cell_coords = {
        c: floor(col(f"_point.{axis}") / col("_edge"))
        for c, axis in zip(_CELL_COLS, _AXES)
    }
    indexed = (
        null_safe_join(sites, cell_sizes, cube_keys)
        .withColumns(cell_coords)
        .drop("_edge")
    )
    return indexed.withColumn("_site", monotonically_increasing_id())


def _count_within_radius(
    sites: DataFrame, blocks: DataFrame, cube_keys: Sequence[str], radius: float
) -> DataFrame:
    """Return the `_count` of candidates within `radius` for each `_site` and `_block`.

    Candidates are first tested against the bounding box of a cell's sites. Those within the
    radius of the entire box are counted once per cell, and those too far from all of it are
    pruned. Only the thin boundary in between is tested site by site.
    """
    cell_keys = [*cube_keys, *_CELL_COLS]
    boxes = sites.groupBy(*cell_keys).agg(
        F.min("_site").alias("_box"), *_bounding_box("_point")
    )
    candidates = blocks.select(
        *cube_keys, "_block", explode("_members.point").alias("_other")
    )
    box_matches = salted_join(
        boxes,
        candidates,
        cube_keys,
        where=_distance_to_box("_other", "_box_low", "_box_high") <= radius,
        partners_per_chunk=_CANDIDATES_PER_TASK,
    )
    on_boundary = _max_distance_to_box("_other", "_box_low", "_box_high") > radius
    grouped = box_matches.groupBy(
        "_box", "_block", when(on_boundary, col("_other")).alias("_other")
    )
    site_matches = salted_join(
        null_safe_join(sites, boxes, cell_keys).select("_box", "_site", "_point"),
        materialize(grouped.count()),
        ["_box"],
        where=isnull("_other") | (_distance("_point", "_other") <= radius),
        partners_per_chunk=_CANDIDATES_PER_TASK,
    )
    return site_matches.groupBy("_site", "_block").agg(F.sum("count").alias("_count"))


def _find_middle_values(
    sites: DataFrame, blocks: DataFrame, cube_keys: Sequence[str], radius: float
) -> DataFrame:
    """Return each site's in-radius count, `_total`, and three `_middle` values.

    The first pass only counts each site's matches per block. The counts identify the blocks that
    hold the middle values, and only those are read again.
    """
    count = col("_count")
    total = F.sum(count).over(Window.partitionBy("_site"))
    preceding_count = cumulative_sum(count, ["_site"], ["_block"]) - count
    middle_blocks = (
        _count_within_radius(sites, blocks, cube_keys, radius)
        .withColumns(
            {"_total": total, "_index": floor(total / 2) - 1 - preceding_count}
        )
        .filter(col("_index").between(-2, count - 1))
        .join(sites, "_site")
    )
    middle = [F.max(get("_values", col("_index") + offset)) for offset in range(3)]
    return (
        null_safe_join(middle_blocks, blocks, [*cube_keys, "_block"])
        .withColumn("_values", _values_within_radius(radius))
        .groupBy(*cube_keys, "_point", "_total")
        .agg(array(*middle).alias("_middle"))
    )


def _build_cell_edges(
    sites: DataFrame, scope: Sequence[str], radius: float, cell_size: float
) -> DataFrame:
    """Return edges (`a`, `b`) between the `_hub` ids of cells with a pair of sites within `radius`.

    A site is joined only to the few cells whose bounding box is within the radius. One sample
    site per cell confirms most edges; the rest use a semi join, which stops at the first match.
    """
    other_sites = sites.withColumnsRenamed({"_hub": "b", "_point": "_other"})
    cells = other_sites.groupBy(*scope, "b").agg(
        F.min("_other").alias("_sample"), *_bounding_box("_other")
    )
    cube_size = 2 * radius + cell_size
    box_in_radius = _distance_to_box("_point", "_box_low", "_box_high") <= radius
    box_matches = null_safe_join(
        _assign_cube(sites.withColumnRenamed("_hub", "a"), "_point", cube_size),
        _replicate_to_nearby_cubes(cells, "_box_low", "_box_high", radius, cube_size),
        [*scope, *_CUBE_COLS],
        where=(col("a") < col("b")) & box_in_radius,
    )
    edge_keys = [*scope, "a", "b"]
    sample_in_radius = _distance_to_box("_point", "_sample", "_sample") <= radius
    candidates = materialize(
        box_matches.select(*edge_keys, "_point", sample_in_radius.alias("_settled"))
    )
    confirmed_edges = candidates.filter("_settled").select(edge_keys).distinct()
    remaining_matches = salted_join(
        candidates.join(confirmed_edges, edge_keys, "left_anti"),
        other_sites,
        [*scope, "b"],
        "left_semi",
        where=_distance_to_box("_point", "_other", "_other") <= radius,
    )
    return confirmed_edges.unionByName(remaining_matches.select(edge_keys))


def _bounding_box(point_col: str) -> list[Column]:
    """Return the aggregates `_box_low` and `_box_high`, opposite corners of the bounding box."""
    return [
        struct(*[agg_func(f"{point_col}.{axis}").alias(axis) for axis in _AXES]).alias(
            corner
        )
        for corner, agg_func in (("_box_low", F.min), ("_box_high", F.max))
    ]


def _distance(point_col: str, other: Column | str) -> Column:
    other = col(other) if isinstance(other, str) else other
    return _euclidean_norm([col(point_col)[axis] - other[axis] for axis in _AXES])


def _distance_to_box(point_col: str, low: str, high: str) -> Column:
    deltas = [
        f"greatest({low}.{a} - {point_col}.{a}, {point_col}.{a} - {high}.{a}, 0D)"
        for a in _AXES
    ]
    return _euclidean_norm(map(expr, deltas))


def _max_distance_to_box(point_col: str, low: str, high: str) -> Column:
    """Return the distance from the point to the farthest corner of the box."""
    deltas = [
        f"greatest({point_col}.{a} - {low}.{a}, {high}.{a} - {point_col}.{a})"
        for a in _AXES
    ]
    return _euclidean_norm(map(expr, deltas))


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    """Return the length of a 3D vector.

    All distances share this formula, so rounding cannot put a point outside its box's bounds.
    """
    x, y, z = deltas
    return sqrt(x * x + y * y + z * z)


def _assign_cube(df: DataFrame, point_col: str, cube_size: float) -> DataFrame:
    return df.withColumns(
        {
            cube_col: floor(col(f"{point_col}.{axis}") / cube_size)
            for cube_col, axis in zip(_CUBE_COLS, _AXES)
        }
    )


def _replicate_to_nearby_cubes(
    df: DataFrame, low: str, high: str, radius: float, cube_size: float
) -> DataFrame:
    """Replicate each row to every cube within `radius` of its bounding box along all axes."""
    for cube_col, axis in zip(_CUBE_COLS, _AXES):
        first = floor((col(f"{low}.{axis}") - radius) / cube_size)
        last = floor((col(f"{high}.{axis}") + radius) / cube_size)
        df = df.withColumn(cube_col, explode(sequence(first, last)))
    return df
