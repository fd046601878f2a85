"""Encode text to token IDs with the `tokenizers` library.

Byte-level BPE never merges across word boundaries, so texts are split at those boundaries and the
encodings of distinct pieces are cached. This produces the same IDs as encoding the full text, at a
fraction of the cost. All other tokenizer types receive the texts unsplit.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hazelake.llm.tasks import sizes_to_offsets
from hazelake.llm.words import byte_class_mask, strings_to_buffers, buffers_to_strings

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Limit the piece cache to about 100 MB per Python worker.
REMEMBERED_PIECES = 650_000
MAX_CACHED_PIECE_LENGTH = 32

_PIECES_PER_CALL = 128
_WHITESPACE = bytes(chr(byte) in " \t\r\n" for byte in range(256))
_PUNCTUATION = bytes(chr(byte) in ".,;:!?" for byte in range(256))
_ALPHANUMERIC = bytes(byte < 0x80 and chr(byte).isalnum() for byte in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character. The highest is U+3000.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class DocumentEncoder:
    """Encode each text to token IDs followed by `end_id`. Safe to use inside Spark tasks.

    `tokenizer_file` is read only on the driver and defaults to `DEFAULT_TOKENIZER_FILE` in
    `$TOKENIZER_DIR`. With `specials_as_text`, special tokens in the input are encoded as ordinary
    text, which prevents a document from injecting an end-of-document token.
    """

    def __init__(
        self,
        spark: SparkSession,
        end_id: int,
        tokenizer_file: str | None = None,
        specials_as_text: bool = False,
    ) -> None:
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = spark.sparkContext.broadcast(path.read_text("utf-8"))
        self._specials_as_text = specials_as_text
        self.end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count for each text."""
        ids, offsets = load_encoder(
            self._definition.value, self._specials_as_text
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class TextEncoder:
    """Encode full texts directly with the underlying tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class PieceEncoder(TextEncoder):
    """Split texts at word boundaries and tokenize only the pieces that are not cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._known: dict[str, bytes] = {}
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = buffers_to_strings(data, boundaries).dictionary_encode()
        ids, offsets = strings_to_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs packed into one binary value, encoding any cache misses."""
        keys = pieces.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        is_cache_miss = cached_ids.is_null()
        new_ids = self._encode_new(pieces.filter(is_cache_miss))
        ids_to_cache = new_ids[: REMEMBERED_PIECES - len(self._known)].to_numpy(
            zero_copy_only=False
        )
        new_entries = zip(
            keys[is_cache_miss.to_numpy(zero_copy_only=False)], ids_to_cache
        )
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces, concatenating them at word boundaries to reduce call overhead."""
        data, offsets = strings_to_buffers(pieces)
        needs_split = ~_word_end_mask(data)[offsets]
        needs_split[::_PIECES_PER_CALL] = True
        ids, _ = super().encode(buffers_to_strings(data, offsets[needs_split]))
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return buffers_to_strings(ids.view(np.uint8), id_offsets * 4).view(
            pa.large_binary()
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str, specials_as_text: bool = False) -> TextEncoder:
    """Build the fastest exact encoder for a JSON tokenizer definition and cache it across tasks.

    Tokenizer parallelism is disabled by default because Spark already runs one task per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return (
        PieceEncoder(tokenizer)
        if _respects_word_boundaries(tokenizer)
        else TextEncoder(tokenizer)
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark word ends: whitespace after non-whitespace, and punctuation after a letter or digit."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = byte_class_mask(data[1:], _WHITESPACE) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_word_end[after_multibyte] = ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    is_word_end[1:-1] |= byte_class_mask(data[1:], _PUNCTUATION) & byte_class_mask(
        data[:-1], _ALPHANUMERIC
    )
    return is_word_end


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer preserves every input byte and never crosses a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            map(_crosses_word_boundary, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _crosses_word_boundary(token: AddedToken) -> bool:
    token_bytes = np.frombuffer(token.content.encode(), np.uint8)
    return (
        token.lstrip
        or token.rstrip
        or token.single_word
        or _word_end_mask(token_bytes).any()
    )
