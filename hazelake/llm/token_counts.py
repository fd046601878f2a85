"""Count tokens per document in flat, unindexed token files.

Each file is a raw array of little-endian token IDs, with a separator ID terminating each document.
Files are split into fixed-size blocks, which tasks scan for separators independently. A document
can span many blocks or files, so a prefix scan over one summary row per block then computes the
end offset of the last document before each block.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from hazelake.llm import storage
from hazelake.llm.tasks import Batches, map_batches, get_shuffle_parallelism
from hazelake.operators.ordered import SLICE_COL, sort_into_slices
from hazelake.sources.scratch import materialize

BLOCK_TOKENS = 2**22

_BLOCK_KEY = ["path", "first"]


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and byte `length` of each token file in `folder` without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select("path", "length")


def count_document_tokens(
    token_files: DataFrame,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document, treating the files as a single stream ordered by `path`.

    `doc_index` is zero-based, `start` is the document's token offset, and `n_tokens` includes the
    separator, so an empty document has 1 token. Tokens after the last separator form a final
    document with `terminated` set to false. Empty files, rows with nulls and duplicate rows in the
    listing are ignored. A file that ends mid-ID or is shorter than its `length` raises an error.
    """
    if id_bytes not in (1, 2, 4) or not 0 <= separator < 256**id_bytes:
        raise ValueError(
            "ids take 1, 2 or 4 bytes, and the separator must fit into them"
        )
    if not 0 < block_tokens < 2**31:
        raise ValueError("block_tokens must be a positive 32-bit number")
    scanned_blocks = materialize(
        map_batches(
            _split_into_blocks(token_files, id_bytes * block_tokens),
            partial(_find_separators, separator, np.dtype(f"<u{id_bytes}")),
            "path string, first long, n_ids long, ends array<int>",
        )
    )
    summaries = scanned_blocks.select(
        *_BLOCK_KEY,
        "n_ids",
        F.size("ends").alias("n_docs"),
        try_element_at("ends", lit(-1)).alias("last_end"),
    )
    prefix_totals, stream_totals = _prefix_scan(summaries)

    doc_ends = scanned_blocks.select(*_BLOCK_KEY, "ends").join(
        prefix_totals, _BLOCK_KEY
    )
    doc_ends = doc_ends.withColumn(
        "ends", transform("ends", lambda end: end + col("ids_before"))
    )
    starts = F.slice(array_prepend("ends", zeroifnull("end_before")), 1, F.size("ends"))
    spans = arrays_zip(starts.alias("start"), col("ends").alias("end"))
    terminated_docs = doc_ends.select(
        "docs_before", posexplode(spans).alias("place", "span")
    ).select(
        (col("docs_before") + col("place")).alias("doc_index"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        lit(True).alias("terminated"),
    )
    trailing_doc = stream_totals.select(
        col("n_docs").alias("doc_index"),
        zeroifnull("last_end").alias("start"),
        (col("n_ids") - zeroifnull("last_end")).alias("n_tokens"),
        lit(False).alias("terminated"),
    )
    return terminated_docs.unionByName(trailing_doc.filter("n_tokens > 0"))


def _split_into_blocks(token_files: DataFrame, block_bytes: int) -> DataFrame:
    """Split files into byte ranges and repartition them to avoid skew from uneven file sizes."""
    valid_files = (
        token_files.select("path", "length").dropna().filter("length > 0").distinct()
    )
    offset = explode(sequence(lit(0), col("length") - 1, lit(block_bytes)))
    size = least(lit(block_bytes), col("length") - col("first"))
    blocks = valid_files.withColumn("first", offset).select(
        *_BLOCK_KEY, size.alias("size")
    )
    return blocks.repartition(get_shuffle_parallelism(token_files.sparkSession))


def _find_separators(separator: int, id_type: np.dtype, batches: Batches) -> Batches:
    """Scan blocks for separators. `ends` holds the block-relative token offset after each one."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with storage.open_input_file(block["path"]) as file:
            data = file.read_at(block["size"], block["first"])
        if len(data) < block["size"] or len(data) % id_type.itemsize:
            raise ValueError(f"{block['path']} is cut off")
        ids = np.frombuffer(data, id_type)
        ends = pa.array(np.flatnonzero(ids == separator) + 1, pa.int32())
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "first": [block["first"]],
                "n_ids": [len(ids)],
                "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
            }
        )


def _prefix_scan(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the exclusive prefix totals for each block and the totals for the whole stream.

    The scan has two levels. Slices of consecutive blocks are scanned in parallel, so the global
    scan across slices only processes one row per slice.
    """
    sliced_summaries = sort_into_slices(summaries, _BLOCK_KEY)
    blocks = _add_prefix_totals(
        sliced_summaries, Window.partitionBy(SLICE_COL).orderBy(*_BLOCK_KEY)
    )
    slices = materialize(
        _add_prefix_totals(
            _merge_summaries(blocks, SLICE_COL), Window.orderBy(SLICE_COL)
        )
    )
    slice_offsets = slices.select(
        SLICE_COL, struct("ids_before", "docs_before", "end_before").alias("to")
    )
    prefix_totals = blocks.join(slice_offsets, SLICE_COL).selectExpr(
        *_BLOCK_KEY,
        "to.ids_before + ids_before AS ids_before",
        "to.docs_before + docs_before AS docs_before",
        "coalesce(to.ids_before + end_before, to.end_before) AS end_before",
    )
    return prefix_totals, _merge_summaries(slices)


def _add_prefix_totals(summaries: DataFrame, window_spec: Window) -> DataFrame:
    """Add the token count, document count and last document end offset over all preceding rows."""
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    with_totals = summaries.withColumns(
        {
            "ids_before": zeroifnull(F.sum("n_ids").over(preceding_rows)),
            "docs_before": zeroifnull(F.sum("n_docs").over(preceding_rows)),
        }
    )
    return with_totals.withColumn(
        "end_before", F.max(expr("ids_before + last_end")).over(preceding_rows)
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate consecutive prefix-scanned summaries into one summary per group."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_ids").alias("n_ids"),
        F.sum("n_docs").alias("n_docs"),
        F.max(expr("ids_before + last_end")).alias("last_end"),
    )
