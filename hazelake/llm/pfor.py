"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block stores 128 values
as offsets from its minimum. These are bit-packed at a width that fits a chosen percentile, and the
high bits of the rest are patched in from an exception list. All fields are little-endian:

    uint32          base value (the block minimum)
    uint8 x 3       bit width, exception count, bytes per exception's high bits
    16 x width      low bits of the 128 offsets, in input order
    uint8 each      exception positions within the block
    1 to 4 each     exception high bits

Encoding and decoding are vectorised over a byte matrix with a row per block. Padding is not stored.
"""

import math

import numpy as np

from hazelake.llm.tasks import expand_counts

BLOCK_SIZE = 128
PERCENTILE = 90.0

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_WORD_BITS = 32
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes, padding the final block with the last value."""
    blocks = np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE)).reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = base = sorted_blocks[:, 0]
    cutoff_rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1)
    headers["width"] = bit_width = _bit_length(sorted_blocks[:, cutoff_rank - 1] - base)
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - base) - bit_width + 7
    ) // 8

    offsets = blocks - base[:, None]
    low_mask = ((1 << bit_width) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(offsets > low_mask), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    high_bits = offsets[block_ids, positions] >> bit_width[block_ids]

    layout = _BlockLayout(headers)
    buffer = np.zeros(layout.used.shape, np.uint8)
    buffer[:, : _HEADER_DTYPE.itemsize] = headers.view(np.uint8).reshape(
        -1, _HEADER_DTYPE.itemsize
    )
    offsets &= low_mask
    for n_bits, rows, packed_cols in layout.widths():
        buffer[rows, packed_cols] = _pack_bits(offsets[rows], n_bits)
    buffer[block_ids, layout.place_at] = positions
    for byte_index, has_byte in layout.high_bytes():
        buffer[block_ids[has_byte], layout.high_at[has_byte] + byte_index] = (
            high_bits[has_byte] >> 8 * byte_index & 0xFF
        )
    return buffer[layout.used], layout.sizes


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up `data`, given the byte offset of each."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    layout = _BlockLayout(headers)
    buffer = np.zeros(layout.used.shape, np.uint8)
    buffer[layout.used] = data

    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for n_bits, rows, packed_cols in layout.widths():
        blocks[rows] = _unpack_bits(buffer[rows, packed_cols], n_bits)
    block_ids = layout.owners
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte_index, has_byte in layout.high_bytes():
        byte_values = buffer[block_ids[has_byte], layout.high_at[has_byte] + byte_index]
        high_bits[has_byte] |= byte_values.astype(np.uint32) << 8 * byte_index
    blocks[block_ids, buffer[block_ids, layout.place_at]] |= (
        high_bits << headers["width"][block_ids]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()


class _BlockLayout:
    """Byte offsets of each block's sections within its buffer row, derived from the headers."""

    def __init__(self, headers: np.ndarray) -> None:
        self._width, n_exceptions, high_size = (
            headers[name].astype(np.int16) for name in _HEADER_DTYPE.names[1:]
        )
        packed_end = _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * self._width
        self.sizes = packed_end + n_exceptions * (1 + high_size)
        columns = np.arange(
            self.sizes.max(initial=_HEADER_DTYPE.itemsize), dtype=np.int16
        )
        self.used = columns < self.sizes[:, None]
        self.owners, exception_index = expand_counts(n_exceptions)
        self._high_size = high_size[self.owners]
        self.place_at = packed_end[self.owners] + exception_index
        self.high_at = (packed_end + n_exceptions)[
            self.owners
        ] + exception_index * self._high_size

    def widths(self):
        """Yield each non-zero bit width, the rows using it and the packed data's column slice."""
        for n_bits in np.unique(self._width[self._width > 0]).tolist():
            packed_cols = slice(
                _HEADER_DTYPE.itemsize, _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * n_bits
            )
            yield n_bits, np.flatnonzero(self._width == n_bits), packed_cols

    def high_bytes(self):
        """Yield each byte index of the high bits, with a mask of the exceptions that use it."""
        return ((i, self._high_size > i) for i in range(self._high_size.max(initial=0)))


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack_bits(blocks: np.ndarray, n_bits: int) -> np.ndarray:
    """Bit-pack each group of 32 values into exactly `n_bits` 32-bit words."""
    lanes = blocks.reshape(-1, _WORD_BITS).T.copy()
    words = np.zeros((n_bits, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * n_bits, _WORD_BITS)
        words[word] |= values << shift
        if shift + n_bits > _WORD_BITS:
            words[word + 1] |= values >> _WORD_BITS - shift
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, n_bits: int) -> np.ndarray:
    words = packed.ravel().view("<u4").reshape(-1, n_bits).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * n_bits, _WORD_BITS)
        lanes[lane] = words[word] >> shift
        if shift + n_bits > _WORD_BITS:
            lanes[lane] |= words[word + 1] << _WORD_BITS - shift
    lanes &= (1 << n_bits) - 1
    return lanes.T.reshape(-1, BLOCK_SIZE)
