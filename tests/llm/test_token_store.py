"""Test that token IDs round-trip through PFOR blocks, shards and the token store."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazelake.llm import pfor
from hazelake.llm.queries import packed_token_ids
from hazelake.llm.shards import ShardReader, ShardWriter
from hazelake.llm.tasks import sizes_to_offsets
from hazelake.llm.token_store import read_manifest, read_token_store, write_token_store
from hazelake.llm.tokenizer import DocumentEncoder
from tests.llm.corpora import make_corpus, sort_rows, generate_text, collect_sorted_rows

BIT_WIDTH_STRATEGY = st.integers(0, 32)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 700),
    BIT_WIDTH_STRATEGY,
    BIT_WIDTH_STRATEGY,
    st.floats(0, 100),
    st.integers(0),
)
def test_pfor_round_trips_any_bit_width(count, bits, outlier_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    widths = np.where(rng.random(count) < 0.05, outlier_bits, bits)
    values = rng.integers(2**widths, dtype=np.uint32)
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_pfor_byte_layout_with_one_outlier():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[4] = 1000 + (0x1234 << 2)
    data, sizes = pfor.encode(values)
    header = "e8030000" + "020102"
    packed = "e4" * 32
    exception = "04" + "3412"
    assert data.tobytes().hex() == header + packed + exception
    assert sizes.tolist() == [42]


def test_shard_reader_reads_ranges_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(50_000, size=1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([None, 5]), ids[:100], np.array([1, 99]))
    writer.append(pa.array([-6]), ids[100:], np.array([900]))
    writer.finish()
    content = sink.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert shard.doc_ids.to_pylist() == [None, 5, -6]
    for start, stop in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.ids(0, 1001)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_on_a_cluster, tmp_path, encode
):
    long_text = (generate_text(0, 5000) + "\n") * 62
    rows = [
        (9, "Last."),
        (3, None),
        (None, "no id"),
        (4, ""),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(5, "other"), (-1, "é中😀"), (6, long_text), (6, long_text)]
    encoder = DocumentEncoder(spark, end_id=2)
    folder = str(tmp_path)
    write_token_store(make_corpus(spark, rows), folder, encoder, shard_tokens=1000)
    (tmp_path / "shards" / "left-by-a-lost-executor.pfor").write_bytes(b"half")

    stored = collect_sorted_rows(
        read_token_store(spark, folder), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in stored] == [None, -1, 3, 4, 5, 5, 5, 6, 6, 9]
    assert [start for start, *_ in stored] == sizes_to_offsets(
        [len(r[2]) for r in stored]
    )[:-1].tolist()
    assert sort_rows(r[1:] for r in stored) == sort_rows(
        (i, [*encode(t), 2]) for i, t in rows
    )
    assert max(collect_sorted_rows(read_manifest(spark, folder), "n_tokens"))[
        0
    ] < 1.5 * len(stored[-2][2])
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, []), folder, encoder)


def test_empty_input_writes_empty_store(spark, folder):
    write_token_store(make_corpus(spark, []), folder, DocumentEncoder(spark, end_id=2))
    assert read_token_store(spark, folder).count() == 0


def test_stored_tokens_match_reference_tokenizer_on_dataset(
    spark, corpus_dir, texts, encode
):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = packed_token_ids(spark, corpus_dir)
    assert (
        collect_sorted_rows(result, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )
