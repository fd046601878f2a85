"""Pipeline that turns raw documents into tokenized training data.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT

Each stage takes the session, the previous stage's output, and the dataset directory. See each
stage's operator for how it handles null, empty and very long texts, null and duplicate ids, ties
and empty tables. Extra columns pass through the first four stages unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hazelake.llm.decontamination import drop_contaminated
from hazelake.llm.documents import read_corpus_table
from hazelake.llm.mixing import Mixture
from hazelake.llm.queries import write_and_audit_token_store, train_toxicity_model
from hazelake.llm.simhash import drop_near_duplicates
from hazelake.session import build_session
from hazelake.sources.scratch import materialize, scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Texts with no words are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of near-duplicate or blank texts."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, including null. Upsampling produces duplicate rows."""
    return Mixture(docs).documents()


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to a token store (a scratch path by default) and return its listing."""
    return write_and_audit_token_store(docs, output or scratch_path(spark, "tokens"))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the dataset's documents, materializing to Parquet between stages."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token store")
    args = parser.parse_args()
    listing = run_pipeline(build_session("corpus pipeline"), args.dataset, args.output)
    listing.write.parquet(f"{args.output}/documents")


if __name__ == "__main__":
    main()
