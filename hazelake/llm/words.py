"""Vectorized word tokenization that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazelake.llm.tasks import sizes_to_offsets

# Matches a Chinese or Japanese character (written without spaces), or a non-ASCII separator.
_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def byte_class_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a mask of the bytes in a class, given as a lookup table of 256 zeros and ones."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def find_word_boundaries(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes. Runs never span two texts."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~is_continuation[:-1]),
        np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1,
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the offsets that delimit each text.

    A word is a lowercased run of letters and digits, or a single Chinese or Japanese character.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_OR_SEPARATOR_PATTERN, r" \1 "
    )
    data, offsets = strings_to_buffers(normalized)
    is_word_byte = byte_class_mask(data, _WORD_BYTE_TABLE)
    starts, ends = find_word_boundaries(is_word_byte, offsets)
    return buffers_to_strings(
        data[is_word_byte], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
