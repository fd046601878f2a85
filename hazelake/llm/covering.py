"""Covering LSH: link 64-bit fingerprints within a Hamming radius, with no false negatives.

Based on Pagh, "Locality-sensitive hashing without false negatives" (2016). Each bit position gets a
non-zero vector over GF(2) with `radius` + 1 entries. Each non-zero vector v defines a mask that
selects the positions whose vector has an odd dot product with v. The vectors of `radius` positions
cannot span the space, so some v is orthogonal to all of them. Its mask excludes those positions, so
fingerprints that differ only there hash to the same bucket.

The same holds within a bucket for a second family of masks. A bucket that is oversized due to a
large group of near-duplicates is therefore re-bucketed, which halves its excluded bits while every
pair within the radius still shares a bucket.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from hazelake.llm.tasks import Batches, map_batches
from hazelake.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_RADIUS = 8
CHUNK_ROWS = 2048

# Each level halves the excluded bits, so almost none remain after this many levels.
_LEVELS = 5


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Return 2^(radius + 1) - 1 masks as signed longs. Each selects about half of the bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    vectors = range(1, 2 ** (radius + 1))
    rng = random.Random(seed)
    shuffled = rng.sample(vectors, len(vectors))
    bit_vectors = [
        shuffled[i % len(shuffled)]
        for i in rng.sample(range(FINGERPRINT_BITS), FINGERPRINT_BITS)
    ]
    masks = (
        sum((u & v).bit_count() % 2 << bit for bit, u in enumerate(bit_vectors))
        for v in vectors
    )
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `radius`.

    Nodes are distinct `fingerprint` values. A task compares the fingerprints in a bucket and returns
    only a spanning forest. A skewed bucket is split into chunks of about `chunk_rows`, and each pair
    of chunks forms a tile, so that no task holds the whole bucket. A bucket with more chunks than
    there are masks is re-bucketed instead, which replicates fewer rows and avoids most comparisons.
    """
    tiles = reduce(
        DataFrame.unionByName, _iter_tiles_by_level(fingerprints, radius, chunk_rows)
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return map_batches(
        sorted_tiles, partial(_build_spanning_forests, radius), "a long, b long"
    )


def _iter_tiles_by_level(
    fingerprints: DataFrame, radius: int, chunk_rows: int
) -> Iterator[DataFrame]:
    """Yield each level's tiles, deferring oversized buckets to the next level if there is one."""
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    for level in range(_LEVELS):
        masks = covering_masks(radius, seed=level)
        bucketed = _assign_buckets(pending, masks)
        chunk_counts = bucketed.groupBy("bucket").agg(
            ceil(count("*") / chunk_rows).alias("chunks")
        )
        skewed_buckets = materialize(chunk_counts.filter("chunks > 2"))
        with_counts = bucketed.join(skewed_buckets, "bucket", "left")
        is_oversized = zeroifnull("chunks") > len(masks)
        if level == _LEVELS - 1 or skewed_buckets.filter(is_oversized).isEmpty():
            yield _assign_tiles(with_counts)
            return
        yield _assign_tiles(with_counts.filter(~is_oversized))
        pending = materialize(
            with_counts.filter(is_oversized).select("fingerprint", "mask").distinct()
        )


def _assign_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate each row per mask, OR that mask into its `mask`, and bucket by the selected bits."""
    mask_array = array(*(lit(mask).cast("long") for mask in masks))
    combined_mask = col("mask").bitwiseOR(col("added")).alias("mask")
    bucket = xxhash64("mask", col("mask").bitwiseAND(col("fingerprint")))
    exploded = df.withColumn("added", explode(mask_array))
    return exploded.select("fingerprint", combined_mask).withColumn("bucket", bucket)


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Assign rows to one tile per pair of chunks. A bucket with null `chunks` is a single tile."""
    chunk = pmod(xxhash64("fingerprint"), col("chunks"))
    other_chunks = array_remove(sequence(lit(0), col("chunks") - 1), chunk)
    tile = xxhash64("bucket", least(chunk, "other"), greatest(chunk, "other")).alias(
        "tile"
    )
    return bucketed.withColumn("other", explode_outer(other_chunks)).select(
        tile, "fingerprint"
    )


def _build_spanning_forests(radius: int, batches: Batches) -> Batches:
    """Yield spanning forest edges, comparing rows at increasing offsets in all tiles at once."""
    for tiles, fingerprints in _rebatch_by_tile(batches):
        bits = fingerprints.view(np.uint64)
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        left = np.arange(len(tiles))
        roots = left.copy()
        for offset in range(1, int((tile_ends - left).max(initial=0))):
            left = left[left + offset < tile_ends[left]]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            _union_sets(roots, matches, matches + offset)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows that are sorted by tile, so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete, buffer = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffer


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` is fully path-compressed on entry and exit."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
