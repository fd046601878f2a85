"""Shard file format for compressed token ids, with random access to any token range.

blocks                      concatenated token ids of all documents, see `pfor`
int64 x (n_blocks + 1)      block index: each block's start offset, then the final end offset
17 bytes per document       document id (int64), id validity flag (uint8), token count (int64)
trailer                     block count (int64), document count (int64) and `MAGIC`
"""

import struct

import numpy as np
import pyarrow as pa

from hazelake.llm import pfor
from hazelake.llm.tasks import sizes_to_offsets

MAGIC = b"PFORIDS1"

_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TRAILER = struct.Struct("<qq8s")


class ShardWriter:
    """Appends documents to an open file, buffering only the index and one block in memory."""

    def __init__(
        self, file: pa.NativeFile, percentile: float = pfor.PERCENTILE
    ) -> None:
        self.n_documents = self.n_tokens = 0
        self._file, self._percentile = file, percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes, self._documents = [], []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), lengths]
        self._documents.append(
            np.rec.fromarrays(fields, dtype=_INDEX_ENTRY_DTYPE).tobytes()
        )
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the index and the trailer."""
        self._write_blocks(self._waiting)
        index = sizes_to_offsets(np.concatenate(self._block_sizes)).astype("<i8")
        self._file.write(index)
        self._file.write(b"".join(self._documents))
        self._file.write(_TRAILER.pack(len(index) - 1, self.n_documents, MAGIC))

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, sizes = pfor.encode(token_ids, self._percentile)
        self._file.write(data)
        self._block_sizes.append(sizes)


class ShardReader:
    """Random-access reader for an open shard. `offsets` holds the token boundaries of `doc_ids`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token shard")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        doc_index_offset = trailer_offset - n_documents * _INDEX_ENTRY_DTYPE.itemsize
        self._index = self._between(
            doc_index_offset - 8 * (n_blocks + 1), doc_index_offset
        ).view("<i8")
        doc_index = self._between(doc_index_offset, trailer_offset).view(
            _INDEX_ENTRY_DTYPE
        )
        self.doc_ids = pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])
        self.offsets = sizes_to_offsets(doc_index["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, decoding only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"the shard has {self.offsets[-1]} ids, not {start} to {stop}"
            )
        first_block, start_in_block = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._index[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        values = pfor.decode(
            self._between(bounds[0], bounds[-1]), bounds[:-1] - bounds[0]
        )
        return values[start_in_block : start_in_block + stop - start]

    def _between(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(stop - start, start), np.uint8)
