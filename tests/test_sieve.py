"""Tests for Bloom filter joins and the table updates that use them."""

import pytest
from pyspark.sql.functions import collect_list

from hazelake.operators import sieve
from hazelake.operators.keys import IntegrityError
from hazelake.schemas import DATE, LONG, build_schema
from hazelake.sources.table import Table
from tests.builders import list_parquet_files, date_at, make_df, sort_rows, rows, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

DATED_SCHEMA = build_schema(id=LONG, event_date=DATE)


@pytest.fixture
def table(spark, folder):
    table = Table(spark, folder, DATED_SCHEMA, key=("id",))
    table.overwrite(
        make_df(spark, DATED_SCHEMA, [(row_id, date_at(0)) for row_id in (1, 2, 3)])
    )
    return table


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_bloom_joins_are_exact_even_with_saturated_filter(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    records = [(a, b) for a in (None, *range(-50, 50)) for b in (None, 1, 1, 2)]
    join_keys = [
        (None, 1),
        (1, None),
        (1, None),
        (99, 1),
        *[(a, 2) for a in range(-20, 20)],
    ]
    input_df = make_df(spark, "a long, b long", records)
    keys_df = make_df(spark, "a int, b long", join_keys)
    assert rows(sieve.bloom_semi_join(input_df, keys_df)) == sort_rows(
        r for r in records if r in join_keys
    )
    unshuffled_df, shuffled_df = sieve.bloom_anti_join(input_df, keys_df)
    assert rows(unshuffled_df.union(shuffled_df)) == sort_rows(
        r for r in records if r not in join_keys
    )


@pytest.mark.parametrize(
    ("small_bytes", "files"), [(0, [[1, 3], [4]]), (10**6, [[1, 3, 4]])]
)
def test_upsert_compacts_only_small_files_with_new_rows(
    spark, monkeypatch, table, small_bytes, files
):
    monkeypatch.setattr("hazelake.sources.table.SMALL_FILE_BYTES", small_bytes)
    keys_df = make_df(spark, DATED_SCHEMA, [(2, date_at(0)), (4, date_at(0))])
    table.upsert(keys_df, make_df(spark, DATED_SCHEMA, [(4, date_at(0))]))
    ids_by_file_df = (
        table.read().groupBy("_metadata.file_name").agg(collect_list("id").alias("ids"))
    )
    assert sorted(sorted(row.ids) for row in ids_by_file_df.collect()) == files


def test_amend_rejects_key_conflict_with_retained_row(spark, table):
    files_before = list_parquet_files(table.path)
    with pytest.raises(IntegrityError, match="duplicate"):
        table.amend(
            [date_at(0)],
            make_df(spark, "id long", [(2,)]),
            make_df(spark, DATED_SCHEMA, [(3, date_at(0))]),
        )
    assert list_parquet_files(table.path) == files_before
