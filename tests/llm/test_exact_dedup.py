"""Test that radix partitioning finds the same duplicate groups as full-text comparison."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from hazelake.llm.exact_dedup import flag_exact_duplicates, fold_ascii_case
from hazelake.llm.queries import exact_copies
from hazelake.specs import load_query_spec
from tests.comparison import assert_matches_sql
from tests.llm.corpora import make_corpus, sort_rows, collect_sorted_rows


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        ids_by_text[text or ""].append(doc_id)
    return sort_rows(
        (doc_id, ids[-1], len(ids), i == len(ids) - 1)
        for ids in ids_by_text.values()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(("width", "growth"), [(1, 2), (4, 1)])
def test_handles_shared_prefixes_and_radix_digit_boundaries(
    spark, as_on_a_cluster, width, growth
):
    rng = random.Random(0)
    rows = list(enumerate("".join(rng.choices("a\0é", k=n % 6)) for n in range(400)))
    result = flag_exact_duplicates(
        make_corpus(spark, rows), first_digit_bytes=width, digit_growth=growth
    )
    assert collect_sorted_rows(result) == reference_exact_dedup(rows)


def test_handles_edge_cases(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a"),
        (4, "a"),
        (None, "b"),
        (None, "b"),
    ]
    rows += [(5, "c"), (5, "c"), (5, "d"), (5, "e"), (6, long_text), (7, long_text)]
    rows += [(8, long_text + "y")]
    assert collect_sorted_rows(
        flag_exact_duplicates(make_corpus(spark, rows))
    ) == reference_exact_dedup(rows)
    assert flag_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_only_ascii_case_is_folded(spark):
    lowercased_docs = fold_ascii_case(
        make_corpus(spark, [(1, "Aé"), (2, "aé"), (3, "aÉ"), (4, None)])
    )
    result = flag_exact_duplicates(lowercased_docs, carry=[col("text").alias("node")])
    assert collect_sorted_rows(result, "doc_id", "keep_id", "node") == [
        (1, 2, "aé"),
        (2, 2, "aé"),
        (3, 3, "aÉ"),
        (4, 4, ""),
    ]


def test_matches_reference_sql_on_dataset(spark, data_dir, database):
    assert_matches_sql(
        exact_copies(spark, data_dir), database, load_query_spec(exact_copies)
    )
