"""Locality-sensitive hashing for edit distance, over every window of a long sequence.

Chakraborty, Goldenberg and Koucky (2016) embed a string using a random walk: each step emits the
current symbol, and a random bit that depends on the symbol and the step decides whether to advance.
After an edit the walks over two strings diverge but soon resynchronize, so a small edit distance
becomes a small Hamming distance. Bits sampled from the embedding therefore form a hash under which
similar strings tend to collide. Independent hash tables are added until the target recall is met.

Symbols are random 64-bit integers, which also supply the walk's random bits.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hazelake.llm.tasks import expand_counts, sizes_to_offsets, split_ranges_by_size

# Walks from nearby positions converge, so a match is also found from this many symbols before it.
PREFIX_LENGTH = 8

_SAMPLES = 4
_STEPS_PER_SYMBOL = 2
_WINDOW_BATCH_SIZE = 2**16
_COLLISION_BATCH_SIZE = 2**17
_TRIALS = 1000
_MAX_TABLES = 500


def random_symbols(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate random 64-bit symbols for an alphabet of size `count`."""
    return rng.integers(2**64, size=count, dtype=np.uint64)


class Ground(NamedTuple):
    """The byte and bit planes of a sequence: one row per byte, and per bit, of its symbols."""

    bytes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Ground":
        """Split a sequence of symbols into byte and bit planes."""
        byte_planes = symbols.view(np.uint8).reshape(-1, 8).T.copy()
        bit_planes = byte_planes[:, None] >> np.arange(8, dtype=np.uint8)[:, None] & 1
        return cls(byte_planes, bit_planes.reshape(64, -1))


class Walk(NamedTuple):
    """One hash function: the bit index tested at each step (`coins`) and the `sampled` steps."""

    coins: list[int]
    sampled: list[int]

    @classmethod
    def draw(cls, rng: np.random.Generator, window_length: int) -> "Walk":
        """Generate a random walk over `window_length` symbols, with one sample per quarter."""
        fractions = (np.arange(_SAMPLES) + rng.random(_SAMPLES)) / _SAMPLES
        sampled_steps = (
            (fractions * window_length * _STEPS_PER_SYMBOL).astype(int).tolist()
        )
        return cls(
            np.resize(rng.permutation(64), sampled_steps[-1]).tolist(), sampled_steps
        )

    def keys(self, planes: Ground) -> np.ndarray:
        """Return each window's hash key, made of one byte per sampled symbol of its embedding.

        Steps are processed in reverse: a walk's samples equal those of a walk starting one step
        later from the same or the next position. All windows can thus be updated by array shifts.
        """
        samples = planes.bytes[:_SAMPLES].copy()
        for step in reversed(range(len(self.coins))):
            later_samples = samples[bisect_right(self.sampled, step) :]
            delta = later_samples[:, 1:] - later_samples[:, :-1]
            delta *= planes.bits[self.coins[step], :-1]
            later_samples[:, :-1] += delta
        keys = samples[0].astype(np.uint32)
        for sample in samples[1:]:
            keys <<= 8
            keys |= sample
        return keys

    def ends(self, planes: Ground, positions: np.ndarray) -> np.ndarray:
        """Return the last sampled position of each walk starting at `positions`."""
        for bit_index in self.coins:
            positions = positions + planes.bits[bit_index].take(positions, mode="clip")
        return positions


class _HashTable:
    """Pattern hash keys for one walk. Patterns that end before the last sample are not indexed."""

    def __init__(self, walk: Walk, planes: Ground, offsets: np.ndarray) -> None:
        pattern_ids = np.flatnonzero(walk.ends(planes, offsets[:-1]) < offsets[1:])
        keys = walk.keys(planes)[offsets[pattern_ids]]
        self.patterns = pattern_ids[np.argsort(keys)]
        self._walk, self._keys = walk, np.sort(keys)
        self._slot_bits = min(len(keys).bit_length() + 8, 20)
        self._occupied = np.zeros(2**self._slot_bits, bool)
        self._occupied[self._slots(keys)] = True

    def buckets(self, planes: Ground) -> np.ndarray:
        """Return a row per colliding window: its position and the matching range of `patterns`."""
        keys = self._walk.keys(planes)
        positions = np.flatnonzero(self._occupied.take(self._slots(keys)))
        starts = np.searchsorted(self._keys, keys[positions])
        stops = np.searchsorted(self._keys, keys[positions], side="right")
        return np.c_[positions, starts, stops][starts < stops]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(0x9E3779B1) >> 32 - self._slot_bits


class WindowIndex:
    """LSH index to find windows that may be within `edit_share` edits per symbol of a pattern.

    Patterns should be of similar length; the shortest sets the window length. Hash tables are added
    until every pattern is indexed, which guarantees that exact copies are found, and the target
    `recall` is met on trial copies with the maximum allowed number of random edits.
    """

    def __init__(
        self,
        patterns: list[np.ndarray],
        edit_share: float,
        recall: float,
        rng: np.random.Generator,
    ) -> None:
        self._window = min(map(len, patterns))
        self._tables = []
        planes = Ground.of(np.concatenate(patterns))
        offsets = sizes_to_offsets(list(map(len, patterns)))
        source_ids = rng.integers(len(patterns), size=_TRIALS)
        trials = [
            _apply_random_edits(patterns[source_id], edit_share, rng)
            for source_id in source_ids
        ]
        trial_planes = Ground.of(np.concatenate(trials))
        trial_ids = expand_counts(list(map(len, trials)))[0]
        # Require two standard errors above the target, so sampling noise does not end the loop early.
        min_recall = min(recall + 2 * np.sqrt(recall * (1 - recall) / _TRIALS), 1)

        is_indexed = np.zeros(len(patterns), bool)
        is_matched = np.zeros(_TRIALS, bool)
        while not is_indexed.all() or is_matched.mean() < min_recall:
            if len(self._tables) == _MAX_TABLES:
                raise ValueError(
                    f"a recall of {recall} is out of reach at {edit_share} edits"
                )
            self._tables.append(
                table := _HashTable(Walk.draw(rng, self._window), planes, offsets)
            )
            is_indexed[table.patterns] = True
            ranks = np.full(len(patterns), -1)
            ranks[table.patterns] = np.arange(len(table.patterns))
            positions, starts, stops = table.buckets(trial_planes).T
            source_ranks = ranks[source_ids[trial_ids[positions]]]
            is_matched[
                trial_ids[positions[(starts <= source_ranks) & (source_ranks < stops)]]
            ] = True

    def candidates(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hash collisions as (positions in `symbols`, pattern indices).

        Patterns with similar prefixes share buckets, so one window may collide with many of them.
        All collisions are returned; a batch exceeds the size limit by at most one bucket.
        """
        slice_length = _WINDOW_BATCH_SIZE + self._window * _STEPS_PER_SYMBOL
        pattern_ids = np.concatenate([table.patterns for table in self._tables])
        for offset in range(0, len(symbols), _WINDOW_BATCH_SIZE):
            buckets = self._buckets(Ground.of(symbols[offset : offset + slice_length]))
            positions, starts, stops = buckets[buckets[:, 0] < _WINDOW_BATCH_SIZE].T
            for low, high in split_ranges_by_size(
                stops - starts, _COLLISION_BATCH_SIZE
            ):
                bucket_ids, ranks = expand_counts(stops[low:high] - starts[low:high])
                yield offset + positions[low + bucket_ids], pattern_ids[
                    starts[low + bucket_ids] + ranks
                ]

    def _buckets(self, planes: Ground) -> np.ndarray:
        """Return all tables' buckets sorted by position, as ranges of their concatenated patterns."""
        offsets = sizes_to_offsets([len(table.patterns) for table in self._tables])
        per_table = [
            table.buckets(planes) + [0, offset, offset]
            for table, offset in zip(self._tables, offsets)
        ]
        buckets = np.concatenate(per_table)
        return buckets[np.argsort(buckets[:, 0])]


def allowed_edits(length, edit_share: float):
    """Return the maximum number of edits for a sequence length or an array of lengths."""
    return np.floor(length * edit_share + 1e-9).astype(np.int64)


def _apply_random_edits(
    pattern: np.ndarray, edit_share: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random insertions, substitutions and deletions, plus a random prefix."""
    symbols = pattern.tolist()
    for edit_type in rng.integers(3, size=allowed_edits(len(pattern), edit_share)):
        position = rng.integers(len(symbols))
        symbols[position : position + (edit_type > 0)] = random_symbols(
            rng, int(edit_type < 2)
        ).tolist()
    return np.concatenate(
        [random_symbols(rng, PREFIX_LENGTH), np.array(symbols, np.uint64)]
    )
