"""Queries that run the corpus operators on a dataset directory with production parameters."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, sha2

from hazelake.llm.decontamination import flag_contamination
from hazelake.llm.documents import read_corpus_table
from hazelake.llm.exact_dedup import flag_exact_duplicates, fold_ascii_case
from hazelake.llm.license_catalog import load_builtin_catalog
from hazelake.llm.licenses import scan_licenses
from hazelake.llm.line_dedup import drop_repeated_lines
from hazelake.llm.mixing import Mixture
from hazelake.llm.simhash import find_near_duplicates
from hazelake.llm.token_store import map_token_store, write_token_store
from hazelake.llm.tokenizer import DocumentEncoder
from hazelake.llm.toxicity import ToxicityModel, train_on_flags
from hazelake.sources.scratch import scratch_path

EOS_TOKEN_ID = 2


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    return train_toxicity_model(spark, data_dir).score(_documents(spark, data_dir))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return draws that rebalance the sources, with a token budget equal to the corpus size."""
    return Mixture(_documents(spark, data_dir)).draws()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, ignoring ASCII case, and identify the copy to keep for each."""
    lowercased = fold_ascii_case(_documents(spark, data_dir))
    return flag_exact_duplicates(
        lowercased, carry=[sha2("text", 256).alias("text_sha256")]
    )


def known_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against known licences and list the notices it contains."""
    return scan_licenses(_documents(spark, data_dir), load_builtin_catalog(spark))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line sequences seen earlier in the corpus."""
    return drop_repeated_lines(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and approximate matches of benchmark items in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_documents(spark, data_dir), benchmark)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and summarise the stored data per document."""
    return write_and_audit_token_store(
        _documents(spark, data_dir), scratch_path(spark, "tokens")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(_documents(spark, data_dir))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the dataset's labelled documents."""
    return train_on_flags(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def write_and_audit_token_store(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write a token store, and read back `doc_id`, `start`, `n_tokens` and `ids_crc32` from it."""
    spark = docs.sparkSession
    write_token_store(docs, output_dir, DocumentEncoder(spark, EOS_TOKEN_ID))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_store(spark, output_dir, _compute_checksums, schema)


def _compute_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    token_ids = documents["ids"].values.to_numpy()
    offsets = documents["ids"].offsets.to_pylist()
    checksums = [
        zlib.crc32(token_ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]
    with_counts = documents.append_column(
        "n_tokens", documents["ids"].value_lengths().cast(pa.int64())
    )
    return with_counts.drop_columns("ids").append_column(
        "ids_crc32", pa.array(checksums, pa.int64())
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
