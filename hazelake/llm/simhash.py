"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from hazelake.llm.covering import CHUNK_ROWS, find_hamming_edges
from hazelake.llm.documents import document_key, row_struct, text_or_empty
from hazelake.llm.groups import join_group_summaries, aggregate_salted_groups, with_salt
from hazelake.llm.tasks import expand_counts, map_texts
from hazelake.llm.words import strings_to_buffers, find_word_boundaries
from hazelake.operators.graphs import with_connected_components
from hazelake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `identity` and the SimHash `fingerprint` of its text, as a long.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it is
    set in the XXH64 of more than half of the shingles, including duplicates, so a tie gives 0. Text
    shorter than a shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(document_key(), text_or_empty())
    return map_texts(
        texts, partial(_fingerprint_chunk, shingle_words), "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Null,
    empty and blank texts are matched like any others, and long text is hashed in full. Duplicate
    rows are preserved. `component_id` is null only if every id in the connected component is null.
    Empty input returns no rows.
    """
    members = _assign_representatives(docs, shingle_words, max_distance, chunk_rows)
    component_id = col("leader.doc_id").alias("component_id")
    return members.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component, the one with its id."""
    members = _assign_representatives(docs, shingle_words, max_distance, CHUNK_ROWS)
    representatives = members.filter("identity = leader").select("identity").distinct()
    matched = docs.select(document_key(), row_struct()).join(
        representatives.hint("shuffle_hash"), "identity"
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return matched.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Label each row with the document key of its component's representative, as `leader`.

    Exact duplicates share a fingerprint, so the search and graph use only distinct fingerprints.
    """
    fingerprints = with_salt(
        materialize(compute_fingerprints(docs, shingle_words)), "identity"
    )
    sort_key = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    distinct_fingerprints = materialize(
        aggregate_salted_groups(
            fingerprints, ["fingerprint"], F.min(sort_key).alias("rank")
        )
    )
    edges = find_hamming_edges(distinct_fingerprints, max_distance, chunk_rows)
    nodes = with_connected_components(
        distinct_fingerprints.select("fingerprint", "rank"),
        "fingerprint",
        edges,
        "root",
    )
    nodes = with_salt(nodes, "fingerprint")
    representative = F.min("rank")["identity"].alias("leader")
    labelled_nodes = join_group_summaries(
        nodes, aggregate_salted_groups(nodes, ["root"], representative), ["root"]
    )
    representatives = distinct_fingerprints.join(
        labelled_nodes.select("fingerprint", "leader"), "fingerprint"
    )
    return join_group_summaries(fingerprints, representatives, ["fingerprint"])


def _fingerprint_chunk(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    normalised = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    data, offsets = strings_to_buffers(pa.array(normalised, pa.large_binary()))
    starts, ends = find_word_boundaries(data != ord(" "), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.where(
        n_words < shingle_words, n_words > 0, n_words - shingle_words + 1
    )

    doc_indices, positions = expand_counts(n_shingles)
    first_word = word_offsets[doc_indices] + positions
    last_word = first_word + np.minimum(n_words, shingle_words)[doc_indices] - 1
    buffer = data.tobytes()
    spans = zip(memoryview(starts[first_word]), memoryview(ends[last_word]))
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in spans),
        "<u8",
        len(first_word),
    )

    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            doc_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            2 * (byte_counts @ _BYTE_TO_BITS) > n_shingles[:, None]
        )
    return [fingerprints.view("<i8").ravel()]
