"""Scratch space in the cluster's shared checkpoint folder.

Data written here survives executor loss. Each session gets its own folder,
which is deleted when the application exits.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hazelake.session import is_local_mode
from hazelake.sources import files


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_scratch_folder(spark, _get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch space and return a DataFrame that reads it back.

    This truncates the lineage and lets several steps share one computation. Unlike a checkpoint,
    Parquet supports column pruning and gives the planner accurate sizes for join selection.
    """
    return _store(df, scratch_path(df.sparkSession, "rows"))


class IterationCheckpoint:
    """Checkpoints the state of a loop, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._folder: files.ManagedFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous result, which can then no longer be read."""
        spark = df.sparkSession
        folder = files.ManagedFolder(
            spark, _get_scratch_folder(spark, _get_shared_folder(spark)), "pass-"
        )
        materialized_df = _store(df, f"{folder.path}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_scratch_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = files.ManagedFolder(spark, shared_folder, "hazelake-")
    folder.remove_at_exit()
    return folder.path
