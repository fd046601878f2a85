"""A merge-on-read table for streaming upserts whose cost scales with batch size, not table size.

Late readings span many dates, so rewriting the affected partitions after each micro-batch
would rewrite much of the table every time. Instead, each batch writes only its changed rows, and
readers merge them with the base table. Batches rotate through a fixed number of slots, whose
changes are compacted into the base before the slots are reused. A slot becomes visible only
after its batch has written a commit marker.
"""

import datetime
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from hazelake.operators.joins import null_safe_join
from hazelake.operators.ranking import first_per_key
from hazelake.schemas import BOOLEAN, LONG, build_schema
from hazelake.sources import files
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Partitioning, Table, empty_dataframe

NUM_SLOTS = 32

_COMMITTED_BATCH_PREFIX = "_batch-"
_COMPACTION_MARKER = "_folding"

# A row filter. If it keeps one version of a key, it must also keep all newer versions.
KeyFilter = Callable[[DataFrame], DataFrame]


def make_key_filter(keys_df: DataFrame, *columns: str) -> KeyFilter:
    """Build a filter that applies a null-safe semi join against `keys_df` on `columns`."""
    return lambda df: null_safe_join(
        df, keys_df.select(*columns).distinct(), columns, "left_semi"
    )


@dataclass(frozen=True)
class LiveTable:
    """A `base` table merged on read with the changes in `changes_path`.

    Rows are deduplicated by `key`, keeping the highest `version` (by default, the latest batch).
    A row's partition in the base table must be determined by its key.
    """

    base: Table
    changes_path: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ("batch_id",)
    slots: int = NUM_SLOTS

    def read(self) -> DataFrame:
        """Read all current rows. While the stream runs, other readers should use `snapshot`."""
        return self._overlay(self.base.read(), self._changes(self._used_slots()))

    def snapshot(
        self,
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
        wait_seconds: float = 600,
    ) -> DataFrame:
        """Materialize a `view` of all committed batches. Safe to call while the stream is running.

        Only compaction moves files that a reader needs, so a snapshot that overlaps it is retried.
        """
        deadline = time.monotonic() + wait_seconds
        while True:
            initial_state = self._fold_state()
            try:
                snapshot_df = (
                    None if initial_state.folding else materialize(view(self.read()))
                )
            except Exception:
                if self._fold_state() == initial_state:
                    raise
            else:
                if snapshot_df is not None and self._fold_state() == initial_state:
                    return snapshot_df
            if time.monotonic() >= deadline:
                raise TimeoutError(
                    f"{self.base.path} is being folded; has its stream stopped?"
                )
            time.sleep(1)

    def dates(self) -> list[datetime.date]:
        """Return the dates that may have rows, oldest first. Requires a date-partitioned base."""
        changed_partitions = self.base.partitions_of(self._changes(self._used_slots()))
        return sorted({*self.base.dates(), *changed_partitions} - {None})

    def lookup(
        self, key_filter: KeyFilter, pruning_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows matching `key_filter`.

        If given, `pruning_df` is used for partition pruning; its partitions must cover the keys.
        """
        can_prune = pruning_df is not None and self.base.exists()
        return self.lookup_in(
            self.base.partitions_of(pruning_df) if can_prune else None, key_filter
        )

    def lookup_in(
        self, partitions: Collection | None, key_filter: KeyFilter
    ) -> DataFrame:
        """Return the current rows matching `key_filter`, whose keys must be in `partitions`."""
        return self._lookup(key_filter, partitions, self._used_slots())

    def lookup_before(self, batch_id: int, key_filter: KeyFilter) -> DataFrame:
        """Return the matching rows as they were before the batch, even if it is being replayed."""
        return self._lookup(
            key_filter, None, self._used_slots() - {self._slot(batch_id)}
        )

    def begin_batch(self, batch_id: int) -> None:
        """Compact earlier batches into the base table if this batch starts reusing their slots."""
        if (
            batch_id == 0
            or batch_id % self.slots
            or batch_id in self._finished().values()
        ):
            return
        files.touch(
            self.base.spark,
            f"{self.changes_path}/{self._slot(batch_id - 1)}/{_COMPACTION_MARKER}",
        )
        self.base.recover()
        changes_df = self._changes(self._used_slots())
        if partitions := self.base.partitions_of(changes_df):
            self.base.replace(
                self._overlay(self.base.read(partitions), changes_df), partitions
            )

    def write_batch(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Commit a batch's changes, overwriting any earlier attempt, and return the stored rows.

        `df` has one row per changed key. A row with `deleted` set to true is a tombstone.
        """
        is_deleted = col("deleted") if "deleted" in df.columns else lit(False)
        metadata_columns = [
            lit(batch_id).cast("long").alias("batch_id"),
            is_deleted.alias("deleted"),
        ]
        slot = self._slot(batch_id)
        changes_df = df.select(*self.base.schema.names, *metadata_columns)
        changes_df.write.parquet(f"{self.changes_path}/{slot}", mode="overwrite")
        files.touch(
            self.base.spark,
            f"{self.changes_path}/{slot}/{_COMMITTED_BATCH_PREFIX}{batch_id}",
        )
        return self._changes({slot})

    def _lookup(
        self, key_filter: KeyFilter, partitions: Collection | None, slots: set
    ) -> DataFrame:
        return self._current(
            key_filter(_union_changes(self.base.read(partitions), self._changes(slots)))
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the changes with the base rows, deduplicating only the changed keys."""
        changed_keys_df = changes_df.select(*self.key)
        matched_df = null_safe_join(base_df, changed_keys_df, self.key, "left_semi")
        unchanged_df = null_safe_join(base_df, changed_keys_df, self.key, "left_anti")
        return unchanged_df.unionByName(
            self._current(_union_changes(matched_df, changes_df))
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            versions_df, self.key, [desc(name) for name in self.version]
        )
        return latest_df.filter("deleted IS NOT TRUE").select(self.base.schema.names)

    def _changes(self, slots: set) -> DataFrame:
        schema = build_schema(self.base.schema, batch_id=LONG, deleted=BOOLEAN)
        if not slots:
            return empty_dataframe(self.base.spark, schema)
        paths = [f"{self.changes_path}/{slot}" for slot in sorted(slots)]
        return self.base.spark.read.schema(schema).parquet(*paths)

    def _slot(self, batch_id: int) -> str:
        return f"slot-{batch_id % self.slots}"

    def _used_slots(self) -> set[str]:
        """Return the slots of the batches committed since the last compaction."""
        batch_ids = self._finished()
        return {
            slot
            for slot, batch_id in batch_ids.items()
            if batch_id >= batch_ids.get(self._slot(0), 0)
        }

    def _finished(self) -> dict[str, int]:
        markers = files.glob_paths(
            self.base.spark, f"{self.changes_path}/slot-*/{_COMMITTED_BATCH_PREFIX}*"
        )
        return {
            path.parent.name: int(path.name.removeprefix(_COMMITTED_BATCH_PREFIX))
            for path in markers
        }

    def _fold_state(self) -> "_FoldState":
        """Return the compaction state.

        Compaction starts with a marker in the latest slot and ends when the next batch commits.
        """
        batch_ids = self._finished()
        latest_slot = max(batch_ids, key=batch_ids.get, default=self._slot(0))
        is_compacting = files.exists(
            self.base.spark, f"{self.changes_path}/{latest_slot}/{_COMPACTION_MARKER}"
        )
        return _FoldState(batch_ids.get(self._slot(0), 0), is_compacting)


class _FoldState(NamedTuple):
    first_batch: int
    folding: bool


class LiveTableSpec(NamedTuple):
    """The definition of a live table, independent of the job folder it is stored in."""

    name: str
    schema: StructType
    partitioning: Partitioning
    key: tuple[str, ...]
    version: tuple[str, ...] = ("batch_id",)

    def open(
        self, spark: SparkSession, folder: str, slots: int = NUM_SLOTS
    ) -> LiveTable:
        """Open the table in `folder`. Only the writer needs to know the number of `slots`."""
        base = Table(
            spark, f"{folder}/{self.name}/base", self.schema, self.partitioning
        )
        return LiveTable(
            base, f"{folder}/{self.name}/changes", self.key, self.version, slots
        )

    def open_existing(self, spark: SparkSession, folder: str) -> LiveTable:
        """Open the table in `folder`, raising if it is missing so a bad path is not read as empty."""
        if not files.exists(spark, f"{folder}/{self.name}"):
            raise FileNotFoundError(f"no stream keeps a {self.name} table in {folder}")
        return self.open(spark, folder)


def _union_changes(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return changes_df.unionByName(base_df, allowMissingColumns=True)
