"""Test that each pipeline stage processes the previous stage's output, using synthetic text."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import unhex

import corpus_pipeline
from hazelake.llm.documents import TABLE_SCHEMAS
from hazelake.llm.token_store import read_token_store
from hazelake.sources.scratch import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    collect_sorted_rows,
)

TEXT_SHUFFLE_PATTERN = r"\) Exchange\nInput .*\b(?:text|row)#"

BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_DOCS = [
    (n, generate_text(n + 2, 40), "large" if n < 160 else "small") for n in range(200)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n + 2, 40)} grobnik", "large") for n in range(200, 230)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].upper(), "small"),
    (301, CLEAN_DOCS[199][1], "small"),
]
CONTAMINATED_DOC = (302, f"{generate_text(400, 30)} {BENCHMARK_ITEM}", "small")
BLANK_DOCS = [(303, None, None), (304, "", None)]
DOCUMENTS = [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *BLANK_DOCS]
ROWS = [(n, text, None, source, None) for n, text, source in DOCUMENTS]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(n, None, int(n >= 200)) for n in range(220)]
    for name, rows in {
        "documents": ROWS,
        "labels": labels,
        "benchmark": [(0, BENCHMARK_ITEM)],
    }.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_pipeline_applies_every_stage_and_preserves_columns(
    spark, dataset, folder, encode, capsys
):
    docs = input_docs = make_corpus(spark, [*ROWS, ROWS[1]], TABLE_SCHEMAS["documents"])
    id_counts, text_shuffles = {}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, dataset)
        result.explain("formatted")
        text_shuffles.append(
            len(re.findall(TEXT_SHUFFLE_PATTERN, capsys.readouterr().out))
        )
        docs = materialize(result)
        assert_extra_columns_preserved(docs, input_docs)
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert text_shuffles == [0, 1, 0, 1]
    assert id_counts["toxicity"] == Counter([1, *range(200), *range(300, 305)])
    assert id_counts["near_dedup"] == Counter([*range(200), 302, 303])
    assert id_counts["decontamination"] == Counter([*range(200), 303])
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"])
    # The one-token source hits the four-epoch cap at exponent 0.837, giving "small" a 24% weight.
    assert id_counts["mixing"][303] == 4
    assert sum(id_counts["mixing"][n] for n in range(160, 200)) == 48

    pipeline_output = corpus_pipeline.run_pipeline(spark, dataset, folder)
    assert (
        Counter(row.doc_id for row in pipeline_output.collect()) == id_counts["mixing"]
    )
    assert collect_sorted_rows(read_token_store(spark, folder), "doc_id", "ids") == [
        (doc_id, [*encode(text), 2])
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    ]


@pytest.mark.parametrize("rows", [[], [(None,) * 5, (1, "ff20c3", None, None, None)]])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_nulls_and_invalid_utf8(spark, dataset, name, rows):
    # These synthetic bytes are deliberately invalid UTF-8.
    invalid_utf8 = unhex("text").cast("string")
    docs = make_corpus(spark, rows, TABLE_SCHEMAS["documents"]).withColumn(
        "text", invalid_utf8
    )
    assert len(
        dict(corpus_pipeline.STAGES)[name](spark, docs, dataset).collect()
    ) == len(rows)
