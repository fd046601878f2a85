"""Read and write token stores: folders of compressed shards that form one stream of token IDs.

`shards/` holds the binary files, and the Parquet `manifest/` lists them in stream order. Each task
attempt writes its own files. The manifest is committed last and only references files from
successful attempts, so executor loss can leave orphaned files but never a corrupt or partial stream.
"""

import uuid
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from hazelake.llm import pfor, storage
from hazelake.llm.documents import doc_id, valid_utf8_text
from hazelake.llm.shards import ShardReader, ShardWriter
from hazelake.llm.tasks import (
    Batches,
    map_batches,
    split_ranges_by_size,
    get_shuffle_parallelism,
    iter_text_chunks,
)
from hazelake.llm.tokenizer import DocumentEncoder
from hazelake.operators.ordered import cumulative_sum
from hazelake.sources import files

SHARD_TOKENS = 2**26

_TOKENS_PER_BATCH = 2**19
_DOCUMENTS_SCHEMA = "doc_id long, start long, ids array<int>"
_SHARD_STATS_SCHEMA = "shard string, n_documents long, n_tokens long, n_bytes long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    percentile: float = pfor.PERCENTILE,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents without truncation and write the token IDs in ascending `doc_id` order.

    Null or empty text encodes to just the end-of-document ID, and documents never span shards. Null
    `doc_id` values sort first. Rows with a duplicate `doc_id` are all written, in an order determined
    only by their text. Empty input produces an empty store. Fails if `folder` already holds a store.
    """
    if not 0 <= percentile <= 100 or shard_tokens < 1:
        raise ValueError("percentile must be from 0 to 100 and shard_tokens positive")
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), valid_utf8_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    write_partition = partial(
        _write_shards, f"{folder}/shards", encoder, percentile, shard_tokens
    )
    # One small row per shard fits in a single partition, which also yields a single manifest file.
    start_offset = cumulative_sum(col("n_tokens"), [], ["shard"]) - col("n_tokens")
    manifest = map_batches(
        sorted_docs, write_partition, _SHARD_STATS_SCHEMA
    ).withColumn("start", start_offset)
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `shard` with `n_documents`, `n_tokens`, `n_bytes` and its `start` offset."""
    return spark.read.schema(f"{_SHARD_STATS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the shards into one row per document: `doc_id`, `start` offset and token `ids`.

    Spark has no unsigned types, so IDs of 2^31 or more are reinterpreted as signed 32-bit integers.
    """
    return map_token_store(spark, folder, lambda batch: batch, _DOCUMENTS_SCHEMA)


def map_token_store(
    spark: SparkSession,
    folder: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each batch of `read_token_store` rows in the worker that decodes it."""
    shards = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_parallelism(spark), "start"
    )
    read_partition = partial(
        _read_shards, f"{files.qualify_path(spark, folder)}/shards"
    )
    return map_batches(
        shards, lambda batches: map(func, read_partition(batches)), schema
    )


def _write_shards(
    folder: str,
    encoder: DocumentEncoder,
    percentile: float,
    shard_tokens: int,
    batches: Batches,
) -> Batches:
    """Write chunks to shards, rolling over after `shard_tokens`. File names sort in stream order."""
    chunks = iter_text_chunks(batches)
    for shard_index, first_chunk in enumerate(chunks):
        shard_name = f"{TaskContext.get().partitionId():08}-{shard_index:06}-{uuid.uuid4().hex}.pfor"
        with storage.open_output_stream(f"{folder}/{shard_name}") as file:
            writer = ShardWriter(file, percentile)
            for chunk in chain([first_chunk], chunks):
                writer.append(chunk["doc_id"], *encoder(chunk["text"]))
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
            n_bytes = file.tell()
        stats = {
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard_name, **stats}])


def _read_shards(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with storage.open_input_file(f"{folder}/{entry['shard']}") as file:
            reader = ShardReader(file)
            for start, stop in split_ranges_by_size(
                np.diff(reader.offsets), _TOKENS_PER_BATCH
            ):
                offsets = reader.offsets[start : stop + 1]
                ids = reader.ids(offsets[0], offsets[-1]).view(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "ids": pa.ListArray.from_arrays(offsets - offsets[0], ids),
                    }
                )
