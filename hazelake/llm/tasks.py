"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hazelake
from hazelake.session import set_defaults
from hazelake.sources import files
from hazelake.sources.scratch import scratch_path

CHUNK_BYTES = 2 * 2**20

Batches = Iterable[pa.RecordBatch]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this package to be installed on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the `text` column, which must be non-null, with the columns defined in `output_ddl`.

    `func` receives an array of complete texts and returns one sequence of values per output column.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            arrays = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return map_batches(df, transform_batches, schema)


def filter_texts(
    df: DataFrame, text_col: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return rows where `text_col` satisfies `predicate`. Only that column is sent to Python."""
    _prepare_session(df.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [predicate(c["text"]) for c in chunks], pa.bool_()
        ).combine_chunks()

    return df.filter(predicate_udf(text_col))


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to `CHUNK_BYTES` of `text`, plus at most one extra row."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that each total under `limit`, excluding their last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within that segment."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(counts)[segment_indices],
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Limit Arrow batch size and ship this package to executors unless it is already an archive."""
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )
    package_dir = Path(hazelake.__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
