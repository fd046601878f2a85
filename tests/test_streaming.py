"""Tests for the streaming jobs. Each batch is a separate run that resumes from the checkpoint."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from hazelake.lake.compaction import compact_bronze
from hazelake.lake.gold import pm25_windows
from hazelake.lake.inputs import load_topic_bronze
from hazelake.lake.silver import filter_valid_readings
from hazelake.sources.topic import FolderTopic
from hazelake.streaming import monitoring
from hazelake.streaming.appends import BronzeIngestJob, ClosedWindowsJob
from hazelake.streaming.collector import start_page_collector
from hazelake.streaming.monitoring import FeedHealthJob, SensorSessionsJob
from hazelake.streaming.queries import stream_closed_windows
from hazelake.streaming.readings import (
    CountryMeans,
    ExceedanceAlerts,
    LiveGold,
    LiveMap,
    LiveSilver,
)
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    date_at,
    latest_pages,
    make_live_record,
    locations,
    make_messages,
    make_page,
    make_reading,
    rows,
    values,
)


@pytest.fixture
def topic(spark, folder):
    return FolderTopic(spark, f"{folder}/topic")


@pytest.fixture
def send(spark, topic):
    """Provide a helper that publishes payloads, runs a job on the backlog and returns its output."""
    first_ids = iter(range(100, 10_000, 100))

    def publish_and_process(job, *payloads, appended=0):
        topic.append(
            make_messages(spark, *payloads, first_id=next(first_ids), appended=appended)
        )
        job.catch_up()
        return job.read()

    return publish_and_process


def test_collector_publishes_each_page_file_once(spark, folder, topic):
    for value in (1.0, 2.0):
        pages_df = latest_pages(
            spark, make_page(make_live_record(value=value)), make_page(http_status=500)
        )
        pages_df.write.parquet(f"{folder}/pages", mode="append")
        start_page_collector(
            f"{folder}/pages", topic, f"{folder}/checkpoint"
        ).awaitTermination()
    assert topic.read().count() == 2


def test_ingest_from_latest_skips_existing_messages_only_on_first_run(
    spark, folder, topic, send
):
    job = BronzeIngestJob(
        topic, f"{folder}/bronze", f"{folder}/checkpoint", from_beginning=False
    )
    assert rows(send(job, make_reading())) == []
    send(job, make_reading(), make_reading(), None)
    job.catch_up()
    ingested_rows = rows(job.read(), "message_id", "event_date")
    assert ingested_rows == [(200, date_at(0)), (201, date_at(0)), (202, None)]
    with pytest.raises(ValueError, match="belongs to a stream"):
        compact_bronze(job.table)


def test_closed_window_is_appended_once_and_drops_late_readings(folder, topic, send):
    job = ClosedWindowsJob(
        topic, f"{folder}/gold", f"{folder}/checkpoint", lateness_minutes=HOUR
    )
    future_reading = make_reading(9 * DAY, location=2)
    assert (
        rows(
            send(
                job,
                make_reading(0, 1.0),
                make_reading(5, 4.0),
                future_reading,
                None,
                appended=5,
            )
        )
        == []
    )
    closed_windows = rows(
        send(
            job,
            make_reading(0, 2.0, ingested=9),
            make_reading(2 * HOUR),
            appended=2 * HOUR,
        )
    )
    assert closed_windows == [
        (date_at(0), 1, timestamp_at(0), timestamp_at(15), 3.0, 2)
    ]
    assert rows(send(job, make_reading(6, 99.0), appended=2 * HOUR)) == closed_windows


def test_open_window_accepts_out_of_order_readings(folder, topic, send):
    job = ClosedWindowsJob(
        topic, f"{folder}/gold", f"{folder}/checkpoint", lateness_minutes=HOUR
    )
    send(
        job,
        make_reading(1, 10.0),
        make_reading(70, 7.0),
        make_reading(200, 5.0),
        appended=135,
    )
    send(
        job,
        make_reading(12, 20.0),
        make_reading(5, 30.0),
        make_reading(1, 40.0, ingested=9),
        appended=135,
    )
    closed_df = send(job, make_reading(DAY), appended=DAY)
    assert rows(closed_df, "window_start", "pm25_avg", "samples") == [
        (timestamp_at(0), 30.0, 3),
        (timestamp_at(60), 7.0, 1),
        (timestamp_at(195), 5.0, 1),
    ]


def test_recorded_topic_closed_windows_are_unique_and_within_source_counts(
    spark, data_dir
):
    closed_windows = rows(
        stream_closed_windows(spark, data_dir), "location_id", "window_start", "samples"
    )
    source_windows_df = pm25_windows(
        filter_valid_readings(load_topic_bronze(spark, data_dir))
    )
    max_samples = {
        row[:2]: row[2]
        for row in rows(source_windows_df, "location_id", "window_start", "samples")
    }
    assert (
        len({row[:2] for row in closed_windows})
        == len(closed_windows)
        > len(max_samples) / 2
    )
    assert all(
        samples <= max_samples[id_, start] for id_, start, samples in closed_windows
    )


def test_live_silver_keeps_latest_ingested_record_after_compaction(folder, topic, send):
    job = LiveSilver(topic, folder, fold_every=1)
    send(job, make_reading(0, 1.0, ingested=5), make_reading(DAY, 2.0, location=None))
    silver_df = send(
        job, make_reading(0, 3.0, ingested=1), make_reading(DAY, 4.0, location=None)
    )
    assert values(silver_df, "value") == [1.0, 4.0]


def test_live_gold_updates_and_deletes_windows(folder, topic, send):
    job = LiveGold(topic, folder)
    assert values(
        send(job, make_reading(0, 1.0), make_reading(5, 3.0), make_reading(DAY)),
        "pm25_avg",
    ) == [2, 10]
    updated_df = send(job, make_reading(0, 5.0), make_reading(DAY, parameter_id=1))
    assert rows(updated_df) == [
        (date_at(0), 1, timestamp_at(0), timestamp_at(15), 4.0, 2)
    ]


def test_alert_is_raised_updated_and_cleared(folder, topic, send):
    job = ExceedanceAlerts(topic, folder, fold_every=2)
    assert rows(send(job, make_reading(0, 40.0))) == [(1, date_at(0), "EPA", 40.0, 1)]
    assert rows(send(job, make_reading(15, 5.0))) == [(1, date_at(0), "WHO", 22.5, 2)]
    assert rows(send(job, make_reading(30, 0.0))) == []


def test_live_map_ignores_late_readings_and_falls_back_on_pm25_retraction(
    folder, topic, send
):
    job = LiveMap(topic, folder)
    latest_rows = rows(send(job, make_reading(DAY, 40.0, lat=11.0)))
    assert latest_rows == [
        (1, 11.0, 20.0, timestamp_at(DAY), 40.0, timestamp_at(DAY), "USG")
    ]
    assert rows(send(job, make_reading(0, 5.0))) == latest_rows
    fallback_df = send(job, make_reading(DAY, parameter_id=1, lat=12.0))
    assert rows(fallback_df) == [
        (1, 12.0, 20.0, timestamp_at(DAY), 5.0, timestamp_at(0), "Good")
    ]


def test_correction_lowers_sliding_window_max_across_midnight(
    spark, folder, topic, send
):
    job = CountryMeans(topic, folder, locations(spark, {"id": 1, "country": "XA"}))
    send(
        job, make_reading(-1, 2.0), make_reading(30, 90.0), make_reading(0, location=2)
    )
    means_df = send(
        job, make_reading(30, 4.0), make_reading(0, location=2, parameter_id=1)
    )
    assert rows(means_df, "country", "window_start", "pm25_mean", "pm25_max") == [
        *[("XA", timestamp_at(start), 2.0, 2.0) for start in (-60, -45, -30)],
        ("XA", timestamp_at(-15), 3.0, 4.0),
        *[("XA", timestamp_at(start), 4.0, 4.0) for start in (0, 15, 30)],
    ]


def test_feed_health_counts_accumulate_across_restarts(folder, topic, send):
    job = FeedHealthJob(topic, folder)
    send(job, None, {}, make_reading(-DAY))
    health_df = send(job, make_reading(-DAY - 1), make_reading(value=-1.0))
    assert rows(health_df) == [(timestamp_at(0), 0, 5, 1, 2, 2, 1, timestamp_at(-DAY))]


def test_late_message_merges_sessions_and_replay_is_idempotent(folder, topic, send):
    job = SensorSessionsJob(topic, folder)
    assert (
        len(
            rows(
                send(
                    job,
                    make_reading(0),
                    make_reading(0),
                    make_reading(180),
                    make_reading(271),
                )
            )
        )
        == 3
    )

    def apply_then_fail(batch_df, batch_id):
        SensorSessionsJob.apply(job, batch_df, batch_id)
        raise OSError("stopped before the batch was committed")

    with mock.patch.object(job, "apply", apply_then_fail), pytest.raises(
        StreamingQueryException
    ):
        send(job, make_reading(90))
    job.catch_up()
    assert rows(job.read()) == [
        (1, timestamp_at(0), timestamp_at(180), 4),
        (1, timestamp_at(271), timestamp_at(271), 1),
    ]


def test_batch_recomputes_only_sessions_within_session_gap(folder, topic, send):
    job = SensorSessionsJob(topic, folder)
    recomputed_sessions = []
    session_changes = monitoring._session_changes
    send(job, make_reading(0), make_reading(DAY), make_reading(DAY, sensor_id=2))

    def spy_session_changes(existing_df, batch_sessions_df):
        recomputed_sessions.extend(rows(existing_df, "sensor_id", "session_start"))
        return session_changes(existing_df, batch_sessions_df)

    with mock.patch.object(monitoring, "_session_changes", spy_session_changes):
        sessions_df = send(job, make_reading(DAY + 90), make_reading(0, sensor_id=3))
    assert recomputed_sessions == [(1, timestamp_at(DAY))]
    assert values(sessions_df, "messages") == [1, 1, 1, 2]
