"""Partitioned Parquet tables with safe partition overwrites.

A table is a plain folder that any Parquet reader can read. Concurrent writers are not supported.
"""

import dataclasses
import datetime
import json
from collections.abc import Callable, Collection, Iterator
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from hazelake.operators.keys import IntegrityError, check_key, key_checked
from hazelake.operators.sieve import bloom_anti_join
from hazelake.session import configure
from hazelake.sources import files
from hazelake.sources.scratch import materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIX = "_staged-"
_SPARK_STAGING_PREFIX = ".spark-staging-"
_DAMAGED_MARKER = "_damaged"
_SETTINGS_FILE = "_settings.json"

LOCATION_BUCKETS = 8
SMALL_FILE_BYTES = 256 * 2**10

# Validates rows before they are committed, and raises to abort the write.
Check = Callable[[DataFrame], None]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def collect_partition_values(
    df: DataFrame, partition_column: Column | str = "event_date"
) -> list:
    """Collect the distinct partition values (dates or buckets), a small list even for a large `df`."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]


class Partitioning(NamedTuple):
    """A table's partition column and the SQL expression that derives it."""

    column: str
    sql: str


BY_EVENT_DATE = Partitioning("event_date", "event_date")


def by_location_bucket(buckets: int = LOCATION_BUCKETS) -> Partitioning:
    """Partition by location hash. The column name includes the bucket count to expose mismatches."""
    return Partitioning(
        f"bucket_of_{buckets:d}", f"pmod(hash(location_id), {buckets:d})"
    )


def by_day(column: str) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning("day", f"to_date({column})")


def by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column."""
    return Partitioning("month", f"trunc({column}, 'month')")


@dataclasses.dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with a declared schema.

    `replace` checks that the `key` is unique and that it and the `required` columns are non-null.
    `distribute` optionally overrides how rows are repartitioned across write tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning = BY_EVENT_DATE
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    distribute: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (default: all). A table that does not exist reads as empty.

        Other partitions are pruned before file listing.
        """
        if files.exists(self.spark, f"{self.path}/{_DAMAGED_MARKER}"):
            raise IntegrityError(
                f"{self.path} lost a partition in a failed commit; rebuild it"
            )
        paths = [self.path]
        if partitions is not None:
            paths = [
                f"{self.path}/{name}"
                for name in sorted(self._stored_folders(partitions))
            ]
        if not (paths and self.exists()):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of `df` under this table's partitioning."""
        return collect_partition_values(df, expr(self.partitioning.sql))

    def dates(self) -> list[datetime.date]:
        """Return the existing partitions of a date-partitioned table, oldest first."""
        values = {name.partition("=")[2] for name in self._stored_folders(None)}
        return sorted(map(datetime.date.fromisoformat, values - {_NULL_PARTITION}))

    def settings(self) -> dict:
        """Return the settings the table was built with, for use by the jobs that update it."""
        return json.loads(
            files.read_bytes(self.spark, f"{self.path}/{_SETTINGS_FILE}") or "{}"
        )

    def overwrite(self, df: DataFrame, **settings) -> None:
        """Overwrite the whole table like `replace`, but without validation, and save `settings`."""
        self._store(df, None, None)
        if settings:
            content = json.dumps(settings).encode()
            files.write_bytes(self.spark, f"{self.path}/{_SETTINGS_FILE}", content)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.recover()
        self._writer(df).mode("append").save()

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        `df` may be derived from this table and is written once, alongside the existing data.
        Spark commits the partitions only if the whole job, including its key check, succeeds, so
        a failure leaves the existing data readable. A `check` requires an extra staged copy.
        """
        validation_context = (
            key_checked(df, self.key, self.required) if self.key else nullcontext(df)
        )
        with validation_context as checked_df:
            self._store(checked_df, partitions, check)

    def upsert(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `df`, whose keys must be in `keys_df`.

        Only the partitions that contain those keys are rewritten.
        """
        self.recover()
        if partitions := self.partitions_of(keys_df):
            self.amend(partitions, keys_df.select(*self.key), df)

    def amend(
        self, partitions: Collection, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        """Rewrite `partitions`, deleting the rows matching `deletes_df` and adding `inserts_df`.

        This has the same guarantees and validation as `replace`. Retained rows are written by the
        task that reads them, so the shuffle scales with the change rather than the table. Rows in
        small files are the exception: they are shuffled with the inserts to compact those files.
        """
        if not self._stored_folders(partitions):
            self.replace(inserts_df, partitions)
            return
        columns, (partition_column, partition_sql) = (
            self.schema.names,
            self.partitioning,
        )
        is_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
        unshuffled_df, shuffled_df = bloom_anti_join(
            self.read(partitions).withColumn("_small", is_small_file), deletes_df
        )
        shuffled_df = shuffled_df.select(columns).unionByName(
            inserts_df.select(columns)
        )
        if self.key:
            shuffled_df = materialize(shuffled_df)
            check_key(
                unshuffled_df.select(columns).unionByName(shuffled_df),
                self.key,
                self.required,
            )
        compacted_df = (
            unshuffled_df.filter("_small").select(columns).unionByName(shuffled_df)
        )
        compacted_df = compacted_df.withColumn(
            partition_column, expr(partition_sql)
        ).hint("rebalance", partition_column)
        output_df = (
            unshuffled_df.filter("NOT _small")
            .select(columns)
            .unionByName(compacted_df.select(columns))
        )
        dataclasses.replace(self, key=(), distribute=lambda df: df).replace(
            output_df, partitions
        )

    def recover(self) -> None:
        """Complete any overwrite that passed validation but was interrupted during its commit."""
        for staging_path in self._unfinished(_SPARK_STAGING_PREFIX, "_SUCCESS"):
            if names := files.list_child_names(
                self.spark, staging_path, self.partitioning.column
            ):
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", staging_path
                )
                self._swap_in(
                    reader.parquet(*[f"{staging_path}/{name}" for name in names])
                )
            files.touch(self.spark, f"{staging_path}/published")
        for staging_path in self._unfinished(_STAGING_PREFIX, "checked"):
            self._publish(staging_path)

    def _unfinished(self, prefix: str, ready_marker: str) -> Iterator[str]:
        for name in files.list_child_names(self.spark, self.path, prefix):
            markers = files.list_child_names(self.spark, f"{self.path}/{name}", "")
            if ready_marker in markers and "published" not in markers:
                yield f"{self.path}/{name}"

    def _store(
        self, df: DataFrame, partitions: Collection | None, check: Check | None
    ) -> None:
        self.recover()
        names = set(files.list_child_names(self.spark, self.path, ""))
        partition_folders = {
            name for name in names if name.startswith(f"{self.partitioning.column}=")
        }
        visible_names = {name for name in names if not name.startswith(("_", "."))}
        if visible_names != partition_folders or names & {
            _DAMAGED_MARKER,
            "_spark_metadata",
        }:
            self._start_over(df, partitions, check)
        elif partition_folders or check:
            target_folders = (
                partition_folders
                if partitions is None
                else partition_folders & self._folder_names(partitions)
            )
            self._replace_folders(df, target_folders, check)
        else:
            self._writer(df).mode("append").save()

    def _start_over(
        self, df: DataFrame, partitions: Collection | None, check: Check | None
    ) -> None:
        """Fully rebuild a table that is damaged or has an incompatible layout."""
        if partitions is not None:
            raise IntegrityError(
                f"{self.path} is not partitioned by {self.partitioning.column}"
            )
        df = materialize(df)
        if check:
            check(df)
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def _replace_folders(
        self, df: DataFrame, target_folders: set[str], check: Check | None
    ) -> None:
        staging_folder = files.ManagedFolder(self.spark, self.path, _STAGING_PREFIX)
        try:
            if check:
                stale_folders = target_folders - self._stage(
                    staging_folder.path, df, check
                )
            else:
                rewrite_detector = files.RewriteDetector(
                    self.spark, self.path, target_folders
                )
                self._swap_in(df)
                stale_folders = rewrite_detector.untouched()
        except Exception:
            staging_folder.remove()
            if target_folders - self._stored_folders(None):
                files.touch(self.spark, f"{self.path}/{_DAMAGED_MARKER}")
            raise
        for name in stale_folders:
            files.touch(self.spark, f"{staging_folder.path}/vacated/{name}")
        files.touch(self.spark, f"{staging_folder.path}/checked")
        self._publish(staging_folder.path)
        staging_folder.remove()

    def _stage(self, staging_path: str, df: DataFrame, check: Check) -> set[str]:
        """Stage and validate `df`, and return the partition folders it will be written to."""
        df.select(self.schema.names).write.parquet(f"{staging_path}/rows")
        check(self._staged_rows(staging_path))
        return self._folder_names(self.partitions_of(self._staged_rows(staging_path)))

    def _swap_in(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def _publish(self, staging_path: str) -> None:
        """Commit any staged data and truncate the target partitions that received no rows."""
        if files.exists(self.spark, f"{staging_path}/rows"):
            self._swap_in(self._staged_rows(staging_path))
        for name in files.list_child_names(
            self.spark, f"{staging_path}/vacated", self.partitioning.column
        ):
            empty_df = empty_dataframe(self.spark, self.schema).drop(
                self.partitioning.column
            )
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        files.touch(self.spark, f"{staging_path}/published")

    def _stored_folders(self, partitions: Collection | None) -> set[str]:
        partition_folders = set(
            files.list_child_names(
                self.spark, self.path, f"{self.partitioning.column}="
            )
        )
        return (
            partition_folders
            if partitions is None
            else partition_folders & self._folder_names(partitions)
        )

    def _folder_names(self, partitions: Collection) -> set[str]:
        values = [_NULL_PARTITION if value is None else value for value in partitions]
        return {f"{self.partitioning.column}={value}" for value in values}

    def _staged_rows(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a partitioned Parquet writer for `df`.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        Files are sorted by the key so that lookups can skip most row groups.
        """
        partition_column, partition_sql = self.partitioning
        output_df = df.select(self.schema.names).withColumn(
            partition_column, expr(partition_sql)
        )
        distributed_df = (
            self.distribute(output_df)
            if self.distribute
            else output_df.hint("rebalance", partition_column)
        )
        writer = distributed_df.sortWithinPartitions(
            partition_column, *self.key
        ).write.format("parquet")
        return writer.partitionBy(partition_column).options(
            path=self.path, compression="zstd"
        )
