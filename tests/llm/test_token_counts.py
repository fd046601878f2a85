"""Test the distributed EOS scan against a sequential scan of the token stream."""

import numpy as np
import pytest

from hazelake.llm.token_counts import count_document_tokens, list_token_files
from tests.llm.corpora import make_corpus, collect_sorted_rows

EOS_TOKEN_ID = 7


def split_token_stream(stream):
    documents, start = [], 0
    for pos, token in enumerate(stream):
        if token == EOS_TOKEN_ID or pos == len(stream) - 1:
            documents.append(
                (len(documents), start, pos + 1 - start, token == EOS_TOKEN_ID)
            )
            start = pos + 1
    return documents


def write(folder, ids_per_file, id_bytes=2):
    folder.mkdir(exist_ok=True)
    for file_index, ids in enumerate(ids_per_file):
        np.array(ids, f"<u{id_bytes}").tofile(folder / f"{file_index}.bin")
    return str(folder)


@pytest.mark.parametrize(("block_tokens", "id_bytes"), [(1, 2), (5, 4), (10_000, 2)])
def test_documents_span_blocks_and_files(
    spark, as_on_a_cluster, tmp_path, block_tokens, id_bytes
):
    rng = np.random.default_rng(0)
    ids_per_file = [
        [EOS_TOKEN_ID, EOS_TOKEN_ID, 1],
        [],
        [EOS_TOKEN_ID * 256] * 300,
        rng.integers(4, 12, 200),
        [EOS_TOKEN_ID],
        [3, 3],
    ]
    listing = list_token_files(
        spark, write(tmp_path / "with space%20", ids_per_file, id_bytes)
    )
    counts = count_document_tokens(listing, EOS_TOKEN_ID, id_bytes, block_tokens)
    assert collect_sorted_rows(counts) == split_token_stream(
        np.concatenate(ids_per_file)
    )


@pytest.mark.parametrize("stream", [[], [1, 2, 3], [1, 2, EOS_TOKEN_ID]])
def test_handles_streams_with_and_without_trailing_eos(spark, tmp_path, stream):
    listing = list_token_files(spark, write(tmp_path, [stream]))
    assert collect_sorted_rows(
        count_document_tokens(listing, EOS_TOKEN_ID, block_tokens=2)
    ) == split_token_stream(stream)


def test_ignores_duplicates_and_nulls_in_file_listing(spark, tmp_path):
    path = f"{write(tmp_path, [[1, EOS_TOKEN_ID]])}/0.bin"
    rows = [(path, 4), (path, 4), (None, 4), (path, None)]
    listing = make_corpus(spark, rows, "path string, length long")
    assert collect_sorted_rows(count_document_tokens(listing, EOS_TOKEN_ID)) == [
        (0, 0, 2, True)
    ]


def test_rejects_truncated_file_and_out_of_range_eos_id(spark, tmp_path):
    listing = list_token_files(spark, write(tmp_path, [[1, 2, 3]], id_bytes=1))
    with pytest.raises(Exception, match="0.bin is cut off"):
        count_document_tokens(listing, EOS_TOKEN_ID)
    with pytest.raises(ValueError, match="must fit"):
        count_document_tokens(listing, 2**16)
