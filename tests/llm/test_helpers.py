"""Test word splitting, chunking, salted aggregation and the tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, greatest, lit, spark_partition_id
from tokenizers import Tokenizer

from hazelake.llm import tokenizer
from hazelake.llm.groups import join_group_summaries, aggregate_salted_groups, with_salt
from hazelake.llm.tasks import split_ranges_by_size
from hazelake.llm.words import tokenize_words

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.,!?'<|>é中😀\x00\x1c\x85\xa0  　",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join), max_size=5
)


def split_at(values, offsets):
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


def test_tokenize_words_ignores_case_and_punctuation_and_respects_text_boundaries():
    texts = pa.array(["skipped", "Éa, “B2”—c", "", "d", "e\xa0中文 ?"]).slice(1)
    words, offsets = tokenize_words(texts)
    assert split_at(words.to_pylist(), offsets) == [
        ["éa", "b2", "c"],
        [],
        ["d"],
        ["e", "中", "文"],
    ]


def test_ranges_cover_all_rows_including_oversized_rows():
    assert list(split_ranges_by_size(np.array([4, 4, 4, 99, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, as_on_a_cluster, setting
):
    setting("spark.sql.shuffle.partitions", "16")
    salted = with_salt(
        spark.range(4000).withColumn("key", greatest("id", lit(3990))), "id"
    )
    joined = join_group_summaries(
        salted, aggregate_salted_groups(salted, ["key"], count("*").alias("n")), ["key"]
    )
    partition_counts = (
        joined.filter("n = 3991").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 3991
    assert max(row["count"] for row in partition_counts) < 3991 / 3


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_piece_encoder_matches_full_text_encoding(tokenizer_folder, encode, texts):
    encoder = tokenizer.load_encoder(
        (tokenizer_folder / tokenizer.DEFAULT_TOKENIZER_FILE).read_text("utf-8")
    )
    assert isinstance(encoder, tokenizer.PieceEncoder)
    assert split_at(*encoder.encode(pa.array(texts, pa.string()))) == list(
        map(encode, texts)
    )


def test_full_cache_does_not_change_token_ids(
    tokenizer_folder, encode, texts, monkeypatch
):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PIECES", 100)
    tokenizer_path = tokenizer_folder / tokenizer.DEFAULT_TOKENIZER_FILE
    encoder = tokenizer.PieceEncoder(Tokenizer.from_file(str(tokenizer_path)))
    sample_texts = [text or "" for text in texts.values()][:50]
    for _ in range(2):
        assert split_at(*encoder.encode(pa.array(sample_texts))) == list(
            map(encode, sample_texts)
        )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", tokenizer.DEFAULT_TOKENIZER_FILE]
)
def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_folder, name):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_folder / name))
    reference_tokenizer.encode_special_tokens = True
    text = "One  more, <|endoftext|> Word."
    encoder = tokenizer.load_encoder((tokenizer_folder / name).read_text("utf-8"), True)
    ids, _ = encoder.encode(pa.array([text]))
    assert (
        ids.tolist() == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert reference_tokenizer.token_to_id("<|endoftext|>") not in ids
