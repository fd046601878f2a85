"""Detect benchmark contamination in a corpus, including lightly reworded items.

Texts are compared as word sequences, ignoring case, whitespace and punctuation. The `cgk` index of
the items is broadcast to the tasks, which hash an item-sized window at every word of every text.
Each collision is then verified by exact edit distance, which removes false positives. The corpus
is not shuffled. A benchmark too large for one index is processed in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    octet_length,
    sort_array,
    struct,
)

from hazelake.llm.cgk import PREFIX_LENGTH, WindowIndex, allowed_edits, random_symbols
from hazelake.llm.documents import DOCUMENT_KEY_TYPE, document_key, valid_utf8_text
from hazelake.llm.tasks import (
    Batches,
    filter_texts,
    map_batches,
    sizes_to_offsets,
    iter_text_chunks,
)
from hazelake.llm.words import lookup_vocabulary_indices, tokenize_words
from hazelake.operators.ordered import with_running_total
from hazelake.sources.scratch import materialize

# Longer items are hashed in segments, at least one of which has no higher edit ratio than the item.
MAX_WINDOW_LENGTH = 64

_OOV_ID = -1
_MAX_CELLS_PER_BATCH = 2**19
_SLOTS_PER_WORD = 8
_LEAK_COLUMNS = ["item_id", "edits", "first_word", "n_words"]


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and benchmark block size for the contamination search.

    A passage leaks an item of n words if their word-level edit distance is at most
    n * `edit_share`. Exact matches are always found, and matches at that threshold are found with
    probability `recall`. A block holds at most `block_bytes` of text plus one item, which bounds
    the data that is collected and broadcast.
    """

    edit_share: float = 0.15
    recall: float = 0.95
    block_bytes: int = 8 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.block_bytes > 0
        ):
            raise ValueError(
                "edit_share must be below 0.5, recall below 1, and all be positive"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return a row for each document's `identity` key and each `item_id` that it leaks.

    `edits`, `first_word` and `n_words` describe the closest passage, the first on a tie. Null or
    empty texts and items without words never match. Long texts and items are not truncated. Ids on
    both sides may be null or duplicated; every row is processed. If either table is empty, so is
    the result.
    """
    texts = docs.select(document_key(), valid_utf8_text())
    schema = ", ".join(
        [f"identity {DOCUMENT_KEY_TYPE}", *(f"{name} long" for name in _LEAK_COLUMNS)]
    )
    spark = docs.sparkSession
    leak_dfs = []
    for items in _iter_benchmark_blocks(benchmark, config.block_bytes):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, config))
        leak_dfs.append(
            materialize(map_batches(texts, partial(_search_chunks, index), schema))
        )
        index.unpersist()
    return (
        reduce(DataFrame.unionByName, leak_dfs)
        if leak_dfs
        else spark.createDataFrame([], schema)
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the sorted distinct `leaks` for every row."""
    leaks = sort_array(collect_set(struct(*_LEAK_COLUMNS))).alias("leaks")
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("identity").agg(leaks)
    return (
        docs.select(document_key())
        .join(leaks_by_doc, "identity", "left")
        .select(
            "identity.doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows with no `find_leaks` match, preserving all columns."""
    index = None
    for items in _iter_benchmark_blocks(benchmark, config.block_bytes):
        if index:
            # Materialize the previous block's output, so that a task never holds two indexes.
            docs = materialize(docs)
            index.unpersist()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, config))
        docs = filter_texts(
            docs, valid_utf8_text(), partial(_compute_clean_mask, index)
        )
    return docs


class BenchmarkIndex:
    """A block of items encoded as word ids, with one window index per group of similar lengths."""

    def __init__(self, items: pa.Table, config: SearchConfig) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words, self._offsets = tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._lengths = np.diff(self._offsets)
        self._allowed = allowed_edits(self._lengths, config.edit_share)
        rng = np.random.default_rng(config.seed)
        self._symbols = random_symbols(rng, len(self._vocabulary) + 1)
        self._classes = []
        for item_indices, starts, segments in self._parts_by_length():
            patterns = [self._symbols[segment] for segment in segments]
            index = WindowIndex(patterns, config.edit_share, config.recall, rng)
            self._classes.append((index, np.array(item_indices), np.array(starts)))

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return the best match per text and item as (text, item, edits, first_word, n_words) rows."""
        words, offsets = tokenize_words(texts)
        word_ids = lookup_vocabulary_indices(self._vocabulary, words)
        padded_ids = np.insert(word_ids, offsets[:-1].repeat(PREFIX_LENGTH), _OOV_ID)
        bounds = sizes_to_offsets(np.diff(offsets) + PREFIX_LENGTH)
        matches = [np.empty((0, 5), np.int64)]
        for candidates in self._candidates(self._symbols[padded_ids], bounds):
            verified = [
                self._verify(padded_ids, bounds, *batch.T)
                for batch in self._batches(candidates)
            ]
            matches.append(_min_row_per_key(np.concatenate(verified), key_columns=2))
        return _min_row_per_key(np.concatenate(matches), key_columns=2)

    def _parts_by_length(self) -> Iterator[zip]:
        """Yield (item indices, offsets, word ids) per group of segments with a length ratio below 2."""
        segments = []
        for item_index in np.flatnonzero(self._lengths):
            word_ids = self._words[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ]
            splits = np.array_split(word_ids, -(-len(word_ids) // MAX_WINDOW_LENGTH))
            segments += zip(
                [item_index] * len(splits),
                sizes_to_offsets(list(map(len, splits))),
                splits,
            )
        while segments:
            limit = 2 * min(len(word_ids) for *_, word_ids in segments)
            yield zip(*(segment for segment in segments if len(segment[-1]) < limit))
            segments = [segment for segment in segments if len(segment[-1]) >= limit]

    def _candidates(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, estimated start) rows, rounding starts to deduplicate nearby hits."""
        for index, item_indices, segment_offsets in self._classes:
            for positions, segments in index.candidates(symbols):
                text_indices = np.searchsorted(bounds, positions, side="right") - 1
                starts = (
                    positions
                    - bounds[text_indices]
                    - PREFIX_LENGTH
                    - segment_offsets[segments]
                )
                yield _min_row_per_key(
                    np.c_[
                        text_indices,
                        item_indices[segments],
                        starts - starts % PREFIX_LENGTH,
                    ],
                    key_columns=3,
                )

    def _batches(self, candidates: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidates in memory-bounded batches, sorted by descending item length."""
        candidates = candidates[
            np.argsort(-self._lengths[candidates[:, 1]], kind="stable")
        ]
        while len(candidates):
            batch_size = (
                _MAX_CELLS_PER_BATCH
                // (self._lengths[candidates[0, 1]] + 5 * PREFIX_LENGTH)
                + 1
            )
            batch, candidates = np.split(candidates, [batch_size])
            yield batch

    def _verify(self, word_ids, bounds, texts, items, candidate_starts) -> np.ndarray:
        """Return the best passage around each candidate, if its exact edit distance is allowed."""
        lengths = self._lengths[items]
        max_edits = self._allowed[items]
        text_offsets = bounds[texts] + PREFIX_LENGTH
        text_lengths = np.diff(bounds)[texts] - PREFIX_LENGTH
        starts = np.clip(
            candidate_starts - max_edits - 2 * PREFIX_LENGTH, 0, text_lengths
        )
        widths = (
            np.clip(
                candidate_starts + lengths + max_edits + 3 * PREFIX_LENGTH,
                0,
                text_lengths,
            )
            - starts
        )
        passages = _build_padded_rows(word_ids, text_offsets + starts, widths)
        patterns = _build_padded_rows(self._words, self._offsets[items], lengths)
        is_viable = _count_missing_words(patterns, passages) <= max_edits
        edits, begin, end = find_closest_passages(
            patterns[is_viable], lengths[is_viable], passages[is_viable]
        )
        matches = np.c_[
            texts[is_viable],
            items[is_viable],
            edits,
            starts[is_viable] + begin,
            end - begin,
        ]
        return matches[edits <= max_edits[is_viable]]


def find_closest_passages(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the text passage closest to each row's pattern.

    Rows must be sorted by descending pattern length. Each dynamic programming cell stores
    edits * edit_cost + start, so taking the minimum also tracks where the passage starts.
    """
    edit_cost = texts.shape[1] + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    costs = np.tile(np.arange(edit_cost), (len(texts), 1))
    for position in range(patterns.shape[1]):
        n_active = np.count_nonzero(lengths > position)
        diagonal = costs[:n_active, :-1] + edit_cost * (
            texts[:n_active] != patterns[:n_active, position, None]
        )
        row = costs[:n_active] + edit_cost
        np.minimum(row[:, 1:], diagonal, out=row[:, 1:])
        costs[:n_active] = (
            np.minimum.accumulate(row - insertion_costs, axis=1) + insertion_costs
        )
    return *np.divmod(costs.min(axis=1), edit_cost), costs.argmin(axis=1)


def _count_missing_words(patterns: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Count pattern words definitely absent from each passage, a cheap edit distance lower bound."""
    rows = np.arange(len(passages))[:, None]
    n_slots = _SLOTS_PER_WORD * passages.shape[1] + 1
    seen = np.zeros((len(passages), n_slots), bool)
    seen[rows, passages % n_slots] = True
    return np.count_nonzero(
        ~seen[rows, patterns % n_slots] & (patterns != _OOV_ID), axis=1
    )


def _min_row_per_key(rows: np.ndarray, key_columns: int) -> np.ndarray:
    """Sort rows and deduplicate on the first `key_columns` columns, keeping the smallest row."""
    rows = rows[np.lexsort(rows.T[::-1])]
    keys = rows[:, :key_columns]
    return rows[np.diff(keys, axis=0, prepend=keys[:1] - 1).any(axis=1)]


def _build_padded_rows(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(lengths.max())
    rows = word_ids.take(starts[:, None] + positions, mode="clip")
    return np.where(positions < lengths[:, None], rows, _OOV_ID)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text())
    with_sizes = items.withColumn("size", octet_length("text")).filter("size > 0")
    with_offsets = with_running_total(
        with_sizes, [], ["item_id", "text"], "size", "end"
    )
    block = ((col("end") - col("size")) / block_bytes).cast("long")
    blocks = materialize(with_offsets.select("item_id", "text", block.alias("block")))
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        block_items = blocks.filter(col("block") == block_id).toArrow()
        yield block_items.sort_by([("item_id", "ascending"), ("text", "ascending")])


def _compute_clean_mask(index: Broadcast, texts: pa.Array) -> np.ndarray:
    return np.bincount(index.value.search(texts)[:, 0], minlength=len(texts)) == 0


def _search_chunks(index: Broadcast, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        text_indices, item_indices, *match_columns = index.value.search(chunk["text"]).T
        id_columns = [
            chunk["identity"].take(text_indices),
            index.value.item_ids.take(item_indices),
        ]
        yield pa.record_batch(
            [*id_columns, *match_columns], ["identity", *_LEAK_COLUMNS]
        )
