"""Tests for the CSV, topic and database connectors. Kafka and JDBC I/O is mocked."""

from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from hazelake.operators.keys import IntegrityError
from hazelake.operators.ordered import number_in_file_order
from hazelake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from hazelake.sources.csv_files import read_csv, write_csv
from hazelake.sources.jdbc import JdbcTable
from hazelake.sources.topic import FolderTopic, KafkaTopic, kafka_records_to_messages
from tests.builders import (
    timestamp_at,
    read_csv_lines,
    make_failing_df,
    make_df,
    rows,
    corrupt_parquet_files,
    values,
)

SITES_SCHEMA = build_schema(id=LONG, name=STRING, seen=TIMESTAMP, level=DOUBLE)
KAFKA_RECORDS_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


def test_csv_round_trip_is_lossless(spark, folder):
    records = [
        (1, 'Väike, "old" \\ id', timestamp_at(15), 0.1 + 0.2),
        (2, " padded ", timestamp_at(0.025), 1e-7),
        (3, None, None, None),
    ]
    assert rows(write_csv(make_df(spark, SITES_SCHEMA, records), folder)) == records
    assert rows(read_csv(spark, [folder], SITES_SCHEMA)) == records


def test_csv_writes_header_utc_offsets_and_nulls_as_empty_fields(spark, folder):
    write_csv(make_df(spark, SITES_SCHEMA, [(9, "replaced", None, None)]), folder)
    write_csv(make_df(spark, SITES_SCHEMA, [(1, None, timestamp_at(15), 2.5)]), folder)
    assert read_csv_lines(folder) == [
        "id,name,seen,level",
        "1,,2025-08-01 00:15:00+00:00,2.5",
    ]


def test_csv_columns_resolve_by_name_and_malformed_values_become_null(spark, tmp_path):
    # Synthetic files with deliberately malformed values.
    (tmp_path / "first file.csv").write_text("level,extra,id\n2.5,x,1\nhigh,y,2\n")
    (tmp_path / "second.csv").write_text(
        '"id","seen"\r\n3,2025-08-01 02:00:00+02:00\r\n4,soon\r\n'
    )
    assert rows(
        read_csv(spark, [str(tmp_path)], SITES_SCHEMA), "id", "seen", "level"
    ) == [
        (1, None, 2.5),
        (2, None, None),
        (3, timestamp_at(0), None),
        (4, None, None),
    ]


def test_csv_headers_are_case_insensitive_and_missing_column_error_names_file(
    spark, tmp_path
):
    for index, header in enumerate(["ID,name", " id ,name", "\ufeffid"]):
        (tmp_path / f"{index}.csv").write_text(f"{header}\n{index}\n", "utf-8")
    assert values(read_csv(spark, [str(tmp_path)], SITES_SCHEMA), "id") == [0, 1, 2]
    with pytest.raises(SparkRuntimeException, match="2.csv lacks the column name"):
        read_csv(spark, [str(tmp_path)], SITES_SCHEMA, required=["id", "name"]).count()
    (tmp_path / "other.csv").write_text("site\n3\n")
    with pytest.raises(SparkRuntimeException, match="other.csv lacks the column id"):
        read_csv(spark, [str(tmp_path)], SITES_SCHEMA).count()


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10_000])
def test_csv_whole_file_and_split_reads_return_same_rows(
    spark, tmp_path, setting, whole_file_bytes
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    lines = [
        "",
        "level,id",
        *(f"{n}.5,{n}" for n in range(200)),
        "",
        "level,id",
        ",200",
    ]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    (tmp_path / "small.csv").write_text("id\n201\n")
    result = read_csv(
        spark, [str(tmp_path)], SITES_SCHEMA, whole_file_bytes=whole_file_bytes
    )
    assert rows(result, "id", "level") == [
        (n, n + 0.5 if n < 200 else None) for n in range(202)
    ]
    with pytest.raises(SparkRuntimeException, match="small.csv lacks the column level"):
        read_csv(
            spark, [str(tmp_path)], SITES_SCHEMA, ["level"], whole_file_bytes
        ).count()


def test_export_preserves_order_across_part_files_and_splits(
    spark, folder, as_on_a_cluster, setting
):
    setting("spark.sql.files.maxPartitionBytes", "200")
    written = write_csv(spark.range(500).orderBy("id", ascending=False), folder)
    assert len(written.inputFiles()) > 1
    assert rows(number_in_file_order(written, "place")) == [
        (n, 500 - n) for n in range(500)
    ]


def test_failed_write_preserves_previous_export(spark, folder):
    write_csv(spark.range(2), folder)
    with pytest.raises(SparkRuntimeException):
        write_csv(make_failing_df(spark.range(5)), folder)
    assert read_csv_lines(folder) == ["id", "0", "1"]


def test_publish_reads_only_last_nonempty_segment(spark, folder):
    topic = FolderTopic(spark, folder)
    for payloads in ("a", "b", ""):
        topic.publish(make_df(spark, "payload string", zip(payloads)))
    last_message_id = values(topic.read(), "message_id")[-1]
    corrupt_parquet_files(f"{folder}/segment=0")
    topic.publish(make_df(spark, "payload string", zip("c")))
    assert values(spark.read.parquet(f"{folder}/segment=3"), "message_id") > [
        last_message_id
    ]


@pytest.mark.parametrize(
    ("from_beginning", "start"), [(True, "earliest"), (False, "latest")]
)
def test_kafka_stream_uses_requested_starting_offsets(
    spark, folder, from_beginning, start
):
    # The broker address is a placeholder.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "readings", {"maxOffsetsPerTrigger": "9"}
    )
    records = make_df(spark, KAFKA_RECORDS_SCHEMA, [(1, 0, timestamp_at(0), b"{}")])
    with mock.patch.object(DataStreamReader, "load", return_value=records) as load:
        assert rows(topic.stream(folder, from_beginning)) == [
            (1, 1, timestamp_at(0), "{}")
        ]
    assert load.call_args.kwargs == {
        "subscribe": "readings",
        "startingOffsets": start,
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "9",
    }


def test_folder_topic_assigns_increasing_message_ids(spark, folder):
    topic = FolderTopic(spark, folder)
    for payloads in ("aa", "b"):
        topic.publish(make_df(spark, "payload string", zip(payloads)))
    payloads_by_id = dict(rows(topic.read(), "message_id", "payload"))
    assert list(payloads_by_id.values()) == ["a", "a", "b"]


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    records = [
        (0, 0, timestamp_at(0), b"a"),
        (1, 0, timestamp_at(0), "é".encode()),
        (0, 1, timestamp_at(1), None),
    ]
    messages = kafka_records_to_messages(make_df(spark, KAFKA_RECORDS_SCHEMA, records))
    assert list(dict(rows(messages, "message_id", "payload")).values()) == [
        "a",
        "é",
        None,
    ]


@pytest.fixture
def writer_options():
    """Capture the options passed to DataFrameWriter.options."""
    options = {}

    def capture_options(writer, **kwargs):
        options.update(kwargs)
        return writer

    with mock.patch.object(DataFrameWriter, "options", capture_options):
        yield options


def test_kafka_publish_sets_acks_all(spark, writer_options):
    # The broker address is a placeholder.
    topic = KafkaTopic(spark, "broker.invalid:9092", "readings")
    with mock.patch.object(DataFrameWriter, "save") as save:
        topic.publish(make_df(spark, "payload string", [("{}",)]))
    save.assert_called_once()
    assert writer_options == {
        "topic": "readings",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
    }


@pytest.fixture
def database_table(spark):
    # The URL and password are placeholders.
    credentials = {"password": "made-up"}
    return JdbcTable(
        spark, "jdbc:postgresql://db.invalid/air", "sites", credentials, key=("id",)
    )


def test_jdbc_replace_truncates_instead_of_dropping_table(
    spark, database_table, writer_options
):
    with mock.patch.object(DataFrameWriter, "jdbc") as jdbc:
        database_table.replace(spark.range(2))
    assert jdbc.call_args.kwargs["mode"] == "overwrite"
    assert writer_options["truncate"]
    assert "made-up" not in repr(database_table)


def test_jdbc_replace_rejects_duplicate_keys_before_writing(spark, database_table):
    duplicates_df = spark.range(1).union(spark.range(1))
    assert values(duplicates_df, "id") == [0, 0]
    with mock.patch.object(DataFrameWriter, "jdbc") as jdbc, pytest.raises(
        IntegrityError
    ):
        database_table.replace(duplicates_df)
    jdbc.assert_not_called()
