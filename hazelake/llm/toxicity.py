"""Predict toxicity severity grades with ordinal regression on sparse text features.

Terms are words and their stems, which help the model generalize to unseen inflections. Training
uses a bounded sample of the labelled documents. Spark selects the terms associated with the grade
and extracts their features, and the resulting small sparse problem is solved on the driver.
Scoring then processes the full text of every document without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, sqrt, xxhash64, zeroifnull

from hazelake.llm.documents import doc_id, valid_utf8_text
from hazelake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from hazelake.llm.tasks import (
    Batches,
    expand_counts,
    filter_texts,
    map_batches,
    map_texts,
    iter_text_chunks,
)
from hazelake.llm.words import lookup_vocabulary_indices, tokenize_words
from hazelake.sources.scratch import materialize

CLEAN, MILD, SEVERE = 0, 1, 2
MAX_SEVERITY = 0.5
STEM_LENGTH = 4

# Smoothing constant added to the word count to limit a single word's weight in very short texts.
_LENGTH_PRIOR = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings.

    Up to `max_examples` labelled document IDs are sampled by hash, and up to `max_terms` terms are
    selected. Each term must occur in at least `min_examples` examples, whose mean grade must be at
    least `min_z` standard errors from the overall mean.
    """

    max_examples: int = 20_000
    max_terms: int = 4096
    min_examples: int = 3
    min_z: float = 4.0
    ridge: float = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with one weight per entry in `terms`."""

    terms: pa.Array
    regression: OrdinalModel

    def score(self, docs: DataFrame, max_severity: float = MAX_SEVERITY) -> DataFrame:
        """Return `doc_id`, `toxic`, `expected_severity`, `grade` and `grade_probabilities` per row.

        A text is toxic if its expected severity exceeds `max_severity`. `grade` is the most likely
        grade, with ties going to the lower one. Null or empty text is scored as having no known
        terms, and long text is not truncated. IDs may be null or duplicated. Empty input returns
        no rows.
        """
        output_ddl = (
            "expected_severity double, grade int, grade_probabilities array<double>"
        )
        scored = map_texts(
            docs.select(doc_id(), valid_utf8_text()), self._predict, output_ddl
        )
        is_toxic = (col("expected_severity") > max_severity).alias("toxic")
        return scored.select(
            "doc_id", is_toxic, "expected_severity", "grade", "grade_probabilities"
        )

    def drop_toxic(
        self, docs: DataFrame, max_severity: float = MAX_SEVERITY
    ) -> DataFrame:
        """Filter out rows that `score` would flag as toxic, preserving all columns."""
        return filter_texts(
            docs,
            valid_utf8_text(),
            lambda texts: self._predict(texts)[0] <= max_severity,
        )

    def _predict(self, texts: pa.Array) -> list:
        grades = self.regression.grades
        probabilities = self.regression.probabilities(
            _extract_features(self.terms, texts)
        )
        probability_lists = pa.FixedSizeListArray.from_arrays(
            probabilities.ravel(), len(grades)
        )
        return [
            probabilities @ grades,
            grades[probabilities.argmax(axis=1)],
            probability_lists,
        ]


def train_on_grades(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model from `labels` with a `doc_id` and an integer `grade`, where 0 means clean.

    Labels with nulls are ignored. Duplicate IDs resolve to the highest grade and the first text in
    sort order. With no training examples, the model predicts clean for every document.
    """
    terms, features, grades = _build_training_set(
        docs, labels.select("doc_id", "grade"), config
    )
    return ToxicityModel(terms, fit_ordinal(features, grades, config.ridge))


def train_on_flags(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a three-grade model from `labels` with a `doc_id` and a binary `toxic` flag.

    A term is offensive if it occurs mostly in flagged examples. Flagged examples are graded
    `SEVERE` if their length-normalized offensive term score is above their median, and `MILD`
    otherwise. All other behavior matches `train_on_grades`.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("grade"))
    terms, features, grades = _build_training_set(docs, binary_labels, config)
    is_flagged = grades > CLEAN
    if is_flagged.any():
        is_offensive = features.transposed().times(np.where(is_flagged, 1, -1)) > 0
        scores = features.times(is_offensive)
        grades = np.where(
            is_flagged & (scores > np.median(scores[is_flagged])), SEVERE, grades
        )
    return ToxicityModel(terms, fit_ordinal(features, grades, config.ridge))


def _build_training_set(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, SparseRows, np.ndarray]:
    """Return the selected terms, feature matrix and grades for up to `max_examples` documents."""
    valid_labels = labels.select(doc_id(), col("grade").cast("int")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    labelled_docs = docs.select(doc_id(), valid_utf8_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    )
    terms = _select_terms(examples, config)

    output_ddl = "places array<int>, values array<double>"
    table = (
        map_texts(examples, partial(_extract_feature_lists, terms), output_ddl)
        .toArrow()
        .sort_by("doc_id")
    )
    features = SparseRows(
        pc.list_parent_indices(table["places"]).to_numpy(),
        pc.list_flatten(table["places"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(terms)),
    )
    return terms, features, table["grade"].to_numpy()


def _select_terms(examples: DataFrame, config: TrainingConfig) -> pa.Array:
    moment_cols = ["n", "total", "squares"]
    partial_moments = map_batches(
        examples, _compute_term_moments, "term string, n long, total long, squares long"
    )
    term_moments = partial_moments.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in moment_cols)
    )
    frequent_terms = materialize(term_moments.filter(col("n") >= config.min_examples))
    n, total, sum_squares = frequent_terms.agg(
        *(zeroifnull(F.sum(name)) for name in moment_cols)
    ).first()
    if n * sum_squares == total**2:
        return pa.array([], pa.large_string())
    mean = total / n
    variance = (n * sum_squares - total**2) / n**2
    z_score = F.abs(col("total") - col("n") * mean) / sqrt(col("n") * variance)
    top_terms = (
        frequent_terms.filter(z_score >= config.min_z)
        .orderBy(z_score.desc(), "term")
        .limit(config.max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.large_string())


def _compute_term_moments(batches: Batches) -> Batches:
    """Yield each term's document frequency, grade sum and sum of squared grades per chunk."""
    for chunk in iter_text_chunks(batches):
        terms, doc_indices, term_indices, _ = _extract_term_occurrences(chunk["text"])
        doc_indices, term_indices, _ = _count_pairs(
            doc_indices, term_indices, len(terms)
        )
        grades = chunk["grade"].to_numpy()[doc_indices]
        moments = [
            np.bincount(term_indices, grades**power).astype(np.int64)
            for power in range(3)
        ]
        yield pa.record_batch(
            [terms.cast(pa.string()), *moments], ["term", "n", "total", "squares"]
        )


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct terms, each occurrence's document and term index, and per-text word counts."""
    words, offsets = tokenize_words(texts)
    encoded_words = words.dictionary_encode()
    word_counts = np.diff(offsets)
    stems = pc.utf8_replace_slice(encoded_words.dictionary, STEM_LENGTH, 2**31, "*")
    terms = pa.concat_arrays([encoded_words.dictionary, stems]).dictionary_encode()
    term_indices = terms.indices.to_numpy().reshape(2, len(stems))[
        :, encoded_words.indices.to_numpy()
    ]
    return (
        terms.dictionary,
        np.tile(expand_counts(word_counts)[0], 2),
        term_indices.ravel(),
        word_counts,
    )


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, column) pairs in row-major order, with their counts."""
    flat_indices, counts = np.unique(rows * n_columns + columns, return_counts=True)
    return *np.divmod(flat_indices, n_columns), counts


def _extract_features(known: pa.Array, texts: pa.Array) -> SparseRows:
    """Compute sublinear term frequencies for the `known` vocabulary.

    Length normalization is deliberately weak so that padding a text does not hide offensive terms.
    """
    terms, doc_indices, term_indices, word_counts = _extract_term_occurrences(texts)
    columns = lookup_vocabulary_indices(known, terms)[term_indices]
    rows, columns, counts = _count_pairs(
        doc_indices[columns >= 0], columns[columns >= 0], len(known)
    )
    values = np.sqrt(counts / np.sqrt(word_counts[rows] + _LENGTH_PRIOR))
    return SparseRows(rows, columns, values, (len(texts), len(known)))


def _extract_feature_lists(known: pa.Array, texts: pa.Array) -> list[pa.Array]:
    features = _extract_features(known, texts)
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(offsets, array) for array in features[1:3]]
