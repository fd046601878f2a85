"""Test hash-based contamination search against brute-force substring edit distance."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazelake.llm.cgk import Ground, Walk, random_symbols
from hazelake.llm.decontamination import (
    BenchmarkIndex,
    SearchConfig,
    flag_contamination,
    drop_contaminated,
)
from hazelake.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def min_substring_edit_distance(item_words, text_words):
    """Return the minimum word-level edit distance between the item and any span of the text."""
    row = [0] * (len(text_words) + 1)
    for item_word in item_words:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text_words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (item_word != text_word),
                )
            )
    return min(row)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "extra"]])
    return words


def test_vectorized_cgk_keys_match_per_window_embedding():
    rng = np.random.default_rng(0)
    symbols = rng.choice(random_symbols(rng, 9), 300)
    walk = Walk.draw(rng, 40)
    keys = walk.keys(Ground.of(symbols))
    for start in range(200):
        embedding, pos = [], start
        for bit_index in [*walk.coins, 0]:
            embedding.append(int(symbols[pos]))
            pos += embedding[-1] >> bit_index & 1
        key_bytes = [
            embedding[step] >> 8 * n & 0xFF for n, step in enumerate(walk.sampled)
        ]
        assert keys[start] == int.from_bytes(key_bytes)


def test_high_recall_at_edit_threshold_without_false_positives():
    rng = random.Random(0)
    items = [generate_text(n, rng.randrange(7, 100)).split() for n in range(100)]
    texts = []
    for i in range(800):
        item = items[i % 100]
        edited_item = apply_random_edits(item, len(item) * 15 // 100 + i // 600, rng)
        texts.append(
            [
                *generate_text(100 + i, i % 3 * 9).split(),
                *edited_item,
                *["end"] * (i % 2),
            ]
        )
    table = pa.table({"item_id": range(100), "text": list(map(" ".join, items))})
    matches = BenchmarkIndex(table, SearchConfig()).search(
        pa.array(map(" ".join, texts))
    )

    distances = {
        n: min_substring_edit_distance(items[n % 100], text)
        for n, text in enumerate(texts)
    }
    contaminated = {
        n for n, edits in distances.items() if edits <= len(items[n % 100]) * 15 // 100
    }
    assert set(matches[:, 0]) <= contaminated
    assert len(matches) >= 0.95 * len(contaminated)
    for text, item, edits, start, n_words in matches:
        assert (
            edits
            == distances[text]
            == min_substring_edit_distance(items[item], texts[text][start:][:n_words])
        )


def test_finds_verbatim_items_of_any_length_at_any_offset():
    items = [
        generate_text(length, length) for length in (1, 2, 3, 5, 9, 30, 64, 65, 1000)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), SearchConfig()
    )
    for offset in (0, 2**16 - 40, 150_000):
        matches = index.search(pa.array(["so " * offset + " ".join(items)]))
        assert matches[:, 1].tolist() == list(range(len(items)))
        assert matches[0].tolist() == [0, 0, 0, offset, 1]


def test_distinguishes_items_with_shared_template_in_bounded_memory():
    template = generate_text(0, 40)
    items = [
        *(f"{template} {generate_text(n + 1, 20)}" for n in range(300)),
        generate_text(999, 31),
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), SearchConfig()
    )
    texts = [
        *items[:3],
        *(f"{template} {generate_text(n + 1000, 20)}" for n in range(100)),
    ]
    tracemalloc.start()
    try:
        matches = index.search(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches.tolist() == [[n, n, 0, 0, 60] for n in range(3)]
    assert peak_bytes < 50 * 2**20


@pytest.mark.parametrize("block_bytes", [200, 10_000])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    item = generate_text(1, 20)
    other_item = generate_text(2, 20)
    empty_items = [(2, None), (3, ""), (4, "?")]
    items = make_corpus(
        spark,
        [(1, item), (1, item), (None, other_item), *empty_items],
        BENCHMARK_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item[:70]),
        (4, item[70:]),
        (None, other_item),
        (5, "clean"),
    ]
    rows += [(5, f"So: {item.upper().replace(' ', ', ')}!")] * 2
    result = flag_contamination(
        make_corpus(spark, rows), items, SearchConfig(block_bytes=block_bytes)
    )
    assert collect_sorted_rows(result) == [
        (None, True, [(None, 0, 0, 20)]),
        *((doc_id, False, []) for doc_id in range(1, 6)),
        *[(5, True, [(1, 0, 1, 20)])] * 2,
    ]


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs = make_corpus(
        spark,
        [
            (1, generate_text(1, 30)),
            (1, "clean"),
            (None, None),
            (2, generate_text(2, 20)),
        ],
    )
    items = make_corpus(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 20))], BENCHMARK_SCHEMA
    )
    clean_docs = drop_contaminated(docs, items, SearchConfig(block_bytes=100))
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
    ]
    assert_extra_columns_preserved(clean_docs, docs)
    assert (
        drop_contaminated(docs, make_corpus(spark, [], BENCHMARK_SCHEMA)).count() == 4
    )
    assert flag_contamination(make_corpus(spark, []), items).count() == 0


def test_finds_all_verbatim_contamination_in_dataset(spark, corpus_dir, texts):
    rows = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    items = {row["item_id"]: row["text"] for row in rows}
    verbatim_pairs = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    result = benchmark_contamination(spark, corpus_dir).collect()
    edits_by_pair = {
        (row.doc_id, leak.item_id): leak.edits for row in result for leak in row.leaks
    }
    assert len(result) == len(texts)
    assert set() < verbatim_pairs <= set(edits_by_pair)
    for (doc_id, item_id), edits in edits_by_pair.items():
        assert edits == min_substring_edit_distance(
            tokenize_words(items[item_id]), tokenize_words(texts[doc_id])
        )
