"""Tests that the ordinal model recovers known weights and predicts grades for unseen texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from hazelake.llm.documents import read_corpus_table
from hazelake.llm.ordinal import SparseRows, fit_ordinal
from hazelake.llm.queries import toxicity_grades
from hazelake.llm.toxicity import TrainingConfig, train_on_flags, train_on_grades
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    collect_sorted_rows,
)

# Synthetic insults, indexed by toxicity grade.
INSULTS = ["", "snarb", "grobnik", "grobnik vexlor"]


@pytest.fixture(scope="module")
def examples(spark):
    grades = random.Random(0).choices(range(4), weights=[12, 3, 1, 1], k=1000)
    docs = [
        (n, f"{generate_text(n % 7, 20)} {INSULTS[grade]}")
        for n, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 3),
        (5000, 3),
        (1000, 0),
    ]
    docs += [docs[0], (None, "snarb"), (1000, None)]
    return make_corpus(spark, docs), spark.createDataFrame(
        labels, "doc_id long, grade int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_on_grades(*examples)


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    dense = rng.normal(size=(30_000, 3)) * (rng.random((30_000, 3)) < 0.6)
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape)
    fitted = fit_ordinal(features, grades * 2, ridge=0)
    assert fitted.grades.tolist() == [0, 2, 4, 6]
    assert fitted.weights == pytest.approx(weights, abs=0.07)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.07)
    assert fitted.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_predicts_grades_for_unseen_texts(spark, model):
    rows = [
        (grade, f"{insult.upper()}! {generate_text(99, 20)}")
        for grade, insult in enumerate(INSULTS)
    ]
    for row in model.score(make_corpus(spark, rows)).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    long_text = generate_text(1, 400_000)
    clean = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    toxic = [(None, "grobnik"), (3, "grobniks"), (5, long_text + " grobnik" * 200)]
    docs = make_corpus(spark, clean + toxic)
    assert collect_sorted_rows(model.score(docs).filter("toxic"), "doc_id") == [
        (None,),
        (3,),
        (5,),
    ]
    filtered_df = model.drop_toxic(docs)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean
    assert_extra_columns_preserved(filtered_df, docs)
    assert model.score(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("max_examples", [0, 1])
def test_too_few_examples_produce_constant_model(examples, max_examples):
    model = train_on_grades(*examples, TrainingConfig(max_examples=max_examples))
    assert len(model.terms) == 0
    assert model.score(examples[0]).select("expected_severity").distinct().count() == 1


def test_train_on_flags_learns_three_grades_and_generalizes(spark, datasets):
    """10% of the flagged documents contain only insults too rare to be learned as word features."""
    docs = read_corpus_table(spark, f"{datasets}/sf0.1", "documents")
    labels = read_corpus_table(spark, f"{datasets}/sf0.1", "labels")
    model = train_on_flags(docs, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0").select(
        "doc_id", col("toxic").alias("label")
    )
    scored_df = model.score(docs).join(held_out, "doc_id")
    toxic_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert model.regression.grades.tolist() == [0, 1, 2]
    assert toxic_rate_by_label[1] > 0.95
    assert toxic_rate_by_label[0] < 0.005


def test_toxicity_grades_covers_all_documents(spark, corpus_dir, texts):
    assert collect_sorted_rows(toxicity_grades(spark, corpus_dir), "doc_id") == [
        (doc_id,) for doc_id in texts
    ]
