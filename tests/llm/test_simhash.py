"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazelake.llm.covering import covering_masks, find_hamming_edges
from hazelake.llm.queries import near_copies
from hazelake.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

LONG_TEXT = generate_text(0, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "Two  WORDS"),
    (None, "two\nwords "),
    (5, "É a\xa0b\x1cc d e f"),
    (5, "É a\xa0b\x1cc d e f"),
    (6, "é a\xa0b\x1cc d e f"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " more"),
    (8, "a a a a a a b"),
    (None, "no id"),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_flips_within_radius(radius, seed):
    masks = np.array(covering_masks(radius, seed)).view(np.uint64)
    bits = [1 << bit for bit in range(64)]
    bit_flips = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("chunk_rows", [4, 2048])
def test_hamming_edges_give_same_components_as_brute_force(
    spark, as_on_a_cluster, setting, chunk_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng, fingerprints = random.Random(0), set()
    for n_flips in (4, 6, 7):
        center, flippable_bits = rng.getrandbits(64), rng.sample(range(64), 24)
        for _ in range(200):
            fingerprints.add(
                (center ^ sum(1 << bit for bit in rng.sample(flippable_bits, n_flips)))
                - 2**63
            )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = reference_connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= 4),
    )
    assert 10 < len(set(expected.values())) < 500
    assert (
        reference_connected_components(
            fingerprints, find_hamming_edges(df, 4, chunk_rows).collect()
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark, as_on_a_cluster):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(600)
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = reference_connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= 2),
    )
    assert 10 < len(set(expected.values())) < 500
    with mock.patch(
        "hazelake.llm.covering.covering_masks", wraps=covering_masks
    ) as masks_spy:
        edges = find_hamming_edges(df, radius=2, chunk_rows=1).collect()
    assert masks_spy.call_count > 2
    assert reference_connected_components(fingerprints, edges) == expected


def test_handles_edge_cases(spark):
    result = find_near_duplicates(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    components = [1, 1, 1, 4, 4, 5, 5, 6, 7, 7, 8, None]
    assert sort_rows(
        (i, value % 2**64, component) for i, value, component in result
    ) == sort_rows(
        (i, reference_simhash(text), component)
        for (i, text), component in zip(EDGE_CASE_ROWS, components)
    )
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0


def test_keeps_one_row_per_component(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    deduped_docs = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduped_docs, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8, 10, 11)
    )
    assert_extra_columns_preserved(deduped_docs, docs)


def test_matches_brute_force_on_dataset(spark, corpus_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = reference_connected_components(fingerprints, edges)
    assert edges
    assert collect_sorted_rows(
        near_copies(spark, corpus_dir), "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
