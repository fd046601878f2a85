"""Tests for table storage, including partition replacement and failure recovery."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from hazelake.operators.keys import IntegrityError
from hazelake.schemas import DATE, LONG, STRING, build_schema
from hazelake.sources import scratch
from hazelake.sources.live_table import LiveTable
from hazelake.sources.table import Partitioning, Table, by_month
from tests.builders import (
    list_parquet_files,
    date_at,
    make_failing_df,
    make_df,
    rows,
    values,
)

NOTES_SCHEMA = build_schema(id=LONG, event_date=DATE, note=STRING)
CHANGES_SCHEMA = "id long, event_date date, note string, deleted boolean"
EXISTING_ROWS = [(1, date_at(0), "old"), (2, date_at(1), "old"), (3, None, "old")]


@pytest.fixture
def table(spark, folder):
    table = Table(spark, f"{folder}/notes", NOTES_SCHEMA, key=("id",))
    table.overwrite(make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, folder):
    assert rows(Table(spark, f"{folder}/nothing", NOTES_SCHEMA).read()) == []


def test_read_scans_only_requested_partitions(table):
    assert values(table.read([date_at(1), None, date_at(9)]), "id") == [2, 3]
    assert len(table.read([date_at(1)]).inputFiles()) == 1
    assert rows(table.read([date_at(9)])) == rows(table.read([])) == []


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, table
):
    untouched_files = list_parquet_files(f"{table.path}/event_date={date_at(0)}")
    table.replace(
        make_df(spark, NOTES_SCHEMA, [(4, date_at(1), "new")]), [date_at(1), None]
    )
    assert rows(table.read()) == [(1, date_at(0), "old"), (4, date_at(1), "new")]
    assert untouched_files < list_parquet_files(table.path)


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("id = 2"))
    assert rows(table.read()) == [EXISTING_ROWS[1]]


def test_failed_integrity_check_leaves_table_unchanged(spark, table):
    files_before = list_parquet_files(table.path)
    with pytest.raises(IntegrityError):
        table.replace(
            make_df(spark, NOTES_SCHEMA, [(7, date_at(0), "a"), (7, date_at(1), "b")])
        )
    assert list_parquet_files(table.path) == files_before


def test_interrupted_replace_is_recovered_exactly_once(spark, table):
    with mock.patch.object(Table, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.replace(make_df(spark, NOTES_SCHEMA, [(4, date_at(0), "new")]))
    table.append(make_df(spark, NOTES_SCHEMA, [(5, date_at(0), "later")]))
    table.recover()
    assert values(table.read(), "id") == [4, 5]


def test_failed_job_leaves_table_unchanged(table):
    for write in (table.overwrite, table.replace):
        with pytest.raises(SparkRuntimeException):
            write(make_failing_df(table.read()))
        assert rows(table.read()) == EXISTING_ROWS


def test_replace_does_not_write_staging_copy(table):
    with mock.patch.object(DataFrameWriter, "parquet") as mock_write_parquet:
        table.replace(table.read().replace("old", "new"))
    mock_write_parquet.assert_not_called()
    assert values(table.read(), "note") == ["new"] * 3


def test_replace_with_empty_input_truncates_table(table):
    table.replace(table.read().filter("id > 9"))
    table.replace(table.read().limit(0))
    assert rows(table.read()) == []


def test_partial_commit_is_recovered_exactly_once(spark, table):
    writer = make_df(spark, NOTES_SCHEMA, [(4, date_at(0), "new")]).write.partitionBy(
        "event_date"
    )
    writer.parquet(f"{table.path}/.spark-staging-killed")
    table.append(make_df(spark, NOTES_SCHEMA, [(5, date_at(0), "later")]))
    table.recover()
    assert values(table.read(), "id") == [2, 3, 4, 5]


def test_partition_lost_during_commit_fails_reads_until_rebuild(spark, folder, table):
    def simulate_partition_loss(*_):
        Path(f"{table.path}/event_date={date_at(0)}").rename(f"{folder}/elsewhere")
        raise OSError("the file system refused to rename a partition")

    with mock.patch.object(Table, "_swap_in", simulate_partition_loss), pytest.raises(
        OSError
    ):
        table.replace(make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    with pytest.raises(IntegrityError, match="rebuild"):
        table.read()
    table.overwrite(make_df(spark, NOTES_SCHEMA, EXISTING_ROWS))
    assert rows(table.read()) == EXISTING_ROWS


def test_changing_partitioning_requires_rebuild(spark, table):
    parity_table = Table(
        spark, table.path, NOTES_SCHEMA, Partitioning("parity", "id % 2")
    )
    with pytest.raises(IntegrityError, match="not partitioned by parity"):
        parity_table.replace(table.read(), [0, 1])
    parity_table.replace(table.read())
    assert values(parity_table.read([1]), "id") == [1, 3]


def test_upsert_inserts_updates_and_deletes(spark, folder):
    table = Table(spark, folder, NOTES_SCHEMA, by_month("event_date"), key=("id",))
    table.overwrite(
        make_df(spark, NOTES_SCHEMA, [(n, date_at(20 * n), "old") for n in range(4)])
    )
    new_rows = [(0, date_at(0), "new"), (9, date_at(200), "new")]
    table.upsert(
        make_df(spark, NOTES_SCHEMA, [*new_rows, (2, date_at(40), None)]),
        make_df(spark, NOTES_SCHEMA, new_rows),
    )
    assert rows(table.read(), "id", "note") == [
        (0, "new"),
        (1, "old"),
        (3, "old"),
        (9, "new"),
    ]


def test_live_table_is_consistent_across_compaction_and_batch_replay(spark, folder):
    live_table = LiveTable(
        Table(spark, f"{folder}/base", NOTES_SCHEMA),
        f"{folder}/changes",
        ("id",),
        slots=2,
    )
    batches = [
        {1: "a", 2: "a"},
        {1: "b", 3: "b"},
        {2: None},
        {3: None, 4: "d"},
        {3: "e"},
    ]
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        notes = batches[batch_id]
        changes = [
            (key, date_at(key), note, note is None) for key, note in notes.items()
        ]
        live_table.begin_batch(batch_id)
        live_table.write_batch(batch_id, make_df(spark, CHANGES_SCHEMA, changes))
        expected = {key: note for key, note in (expected | notes).items() if note}
        assert dict(rows(live_table.read(), "id", "note")) == expected
    assert rows(live_table.base.read(), "id", "note") == [(1, "b"), (4, "d")]


def test_snapshot_reads_only_committed_batches_and_never_overlaps_compaction(
    spark, folder
):
    live_table = LiveTable(
        Table(spark, f"{folder}/base", NOTES_SCHEMA),
        f"{folder}/changes",
        ("id",),
        slots=2,
    )
    batches = [
        make_df(spark, CHANGES_SCHEMA, [(key, date_at(0), "a", False)])
        for key in range(3)
    ]
    live_table.write_batch(0, batches[0])
    batches[1].write.parquet(f"{live_table.changes_path}/slot-1")
    assert values(live_table.snapshot(), "id") == [0]
    live_table.write_batch(1, batches[1])

    def compact_during_snapshot(current_df):
        if not live_table.base.exists():
            live_table.begin_batch(2)
            with pytest.raises(TimeoutError):
                live_table.snapshot(wait_seconds=0)
            live_table.write_batch(2, batches[2])
        return current_df

    assert values(live_table.snapshot(compact_during_snapshot), "id") == [0, 1, 2]


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.materialize(spark.range(3))
    first_files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert all(file.exists() for file in first_files)
    assert values(checkpoint.materialize(first_df.filter("id > 0")), "id") == [1, 2]
    assert not any(file.exists() for file in first_files)


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        Path(checkpoint_dir).name in file for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_spark, "rows")
