"""Test that data mixing respects the target entropy, epoch limit and token budget."""

import math
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazelake.llm.mixing import Mixture, MixtureConfig
from hazelake.llm.queries import temperature_mixture
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
DOC_COUNTS_BY_SOURCE = {"web": 800, "books": 160, None: 40}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus with ten tokens per document."""
    sources = Counter(DOC_COUNTS_BY_SOURCE).elements()
    return make_corpus(
        spark,
        [(n, "word " * 9, source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return Mixture(
        docs, MixtureConfig(target_entropy=0.85, max_epochs=10, block_tokens=100)
    )


def normalized_entropy(weights):
    return -sum(row.weight * math.log(row.weight) for row in weights) / math.log(
        len(weights)
    )


def test_exponent_achieves_target_entropy(mixture):
    weights = mixture.weights().collect()
    assert normalized_entropy(weights) == pytest.approx(0.85, abs=1e-8)
    for row in weights:
        raw_weights = {
            source: count**row.exponent
            for source, count in DOC_COUNTS_BY_SOURCE.items()
        }
        assert row.weight == pytest.approx(
            raw_weights[row.source] / sum(raw_weights.values())
        )


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    weights = (
        Mixture(docs, MixtureConfig(target_entropy=1, max_epochs=2, budget=5000))
        .weights()
        .collect()
    )
    assert max(row.quota / row.size for row in weights) == 2
    assert sum(row.quota for row in weights) == pytest.approx(5000, abs=2)
    assert normalized_entropy(weights) < 0.95
    with pytest.raises(ValueError, match="more than 2 epochs"):
        Mixture(docs, MixtureConfig(max_epochs=2, budget=20_001))


def test_each_source_fills_quota_in_permuted_blocks(mixture):
    samples = sorted(mixture.draws().collect(), key=lambda sample: sample.offset)
    for source in mixture.weights().collect():
        source_samples = [
            sample for sample in samples if sample.source == source.source
        ]
        *offsets, total_tokens = accumulate(
            (sample.n_tokens for sample in source_samples), initial=0
        )
        assert [sample.offset for sample in source_samples] == offsets
        assert source.quota <= total_tokens < source.quota + 10
        epochs = source.quota / source.size
        repeats = Counter(sample.doc_id for sample in source_samples)
        assert set(repeats.values()) <= {math.floor(epochs), math.ceil(epochs)}
        block_order = [
            key
            for key, _ in groupby(
                (sample.epoch, sample.block) for sample in source_samples
            )
        ]
        assert len(block_order) == len(set(block_order))
        assert block_order != sorted(block_order)


def test_documents_match_samples_regardless_of_partitioning(
    docs, mixture, as_on_a_cluster
):
    config = MixtureConfig(target_entropy=0.85, max_epochs=10, block_tokens=100)
    mixed_docs = Mixture(docs.repartition(5), config).documents()
    assert collect_sorted_rows(mixed_docs, "doc_id") == collect_sorted_rows(
        mixture.draws(), "doc_id"
    )
    assert_extra_columns_preserved(mixed_docs, docs)


def test_edge_case_rows_from_equal_sized_sources_are_sampled_once(spark):
    rows = [
        (1, None, "a"),
        (None, "", "a"),
        (2, "x", "a"),
        (2, "x", "a"),
        (3, "y " * 99_999, "a"),
    ]
    rows += [(3, "z " * 100_005, None)]
    mixture = Mixture(make_corpus(spark, rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(mixture.weights(), "weight") == [(0.5,), (0.5,)]
    assert collect_sorted_rows(
        mixture.documents(), "doc_id", "text", "source"
    ) == sort_rows(rows)
    assert Mixture(make_corpus(spark, [], DOCUMENTS_SCHEMA)).draws().count() == 0


def test_single_source_with_custom_token_counts(spark):
    docs = make_corpus(spark, [(4, "", "a"), (None, "", "a")], DOCUMENTS_SCHEMA)
    samples = Mixture(docs, MixtureConfig(budget=10), tokens=col("doc_id")).draws()
    assert collect_sorted_rows(samples, "n_tokens", "epoch") == [
        (1, 0),
        (1, 1),
        (4, 0),
        (4, 1),
    ]


def test_mixes_dataset_without_python_udfs(spark, corpus_dir, texts, capsys):
    samples = temperature_mixture(spark, corpus_dir)
    total_tokens = sum(len((text or "").split()) + 1 for text in texts.values())
    assert samples.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_tokens, rel=0.15
    )
    samples.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "NestedLoop"))
