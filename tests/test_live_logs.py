"""Logs that a stream keeps writing: corrections of the window log and retention of the reading log."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadpulse import writes
from roadpulse.operators import analytics, congestion, ingest
from roadpulse.plans import logs, windows
from roadpulse.schemas import CONGESTION_WINDOWS_COLUMNS, RAW_TOPIC_SCHEMA
from roadpulse.streaming import jobs as streams
from tests.builders import message

TYPES = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))]
)


def topic_file(folder: str, number: int, values: list[bytes]) -> None:
    """One file of the topic; files are streamed in the order of their numbers."""
    os.makedirs(folder, exist_ok=True)
    at = dt.datetime(2026, 5, 9, 6, 31, tzinfo=dt.timezone.utc)
    rows = [{"value": v, "topic": "t", "partition": 0, "offset": number * 100 + i, "timestamp": at} for i, v in enumerate(values)]
    path = f"{folder}/{number}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, TYPES), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def forget_last_commit(checkpoint: str) -> None:
    """As after a crash between storing a batch and committing it: a restart runs the batch again."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_messages_of_one_file_are_parsed_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="window-tasks-")
    topic_file(f"{work}/topic", 0, [message(count=i) for i in range(1, 10)])
    # Without a closing batch that has no messages, the query's last plan is that of the file.
    closing = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(closing, "false")
    try:
        q = streams.start_congestion_windows(streams.file_source(spark, f"{work}/topic"), f"{work}/windows", f"{work}/chk", True, state_partitions=3)
        q.awaitTermination()
    finally:
        spark.conf.unset(closing)
    plan = q._jsq.explainInternal(False)
    assert plan.rindex("RoundRobinPartitioning(3)") > plan.rindex("from_json")
    assert sum(r.total_vehicle_count for r in windows.read_window_log(spark, f"{work}/windows").collect()) == 45


def test_late_readings_reach_the_window_log_by_a_correction(spark):
    work = tempfile.mkdtemp(prefix="window-log-")

    def reading(sensor: str, hm: str, count: int, speed: float = 30.0) -> bytes:
        return message(sensor=sensor, ts=f"2026-05-09T{hm}:00+00:00", count=count, speed=speed)

    def stream() -> None:
        source = streams.file_source(spark, f"{work}/topic", max_files_per_trigger=1)
        streams.start_congestion_windows(source, f"{work}/windows", f"{work}/chk", True, state_partitions=2).awaitTermination()

    def totals() -> dict:
        latest = congestion.latest_window_revisions(windows.read_window_log(spark, f"{work}/windows")).collect()
        return {(r.sensor_id, r.window_start.astimezone(dt.timezone.utc).strftime("%H:%M")): r.total_vehicle_count for r in latest}

    # Made up: A and B are read at noon, the clock runs on to 13:00, then readings for noon arrive.
    for i, values in enumerate([[reading("A", "12:01", 1), reading("B", "12:01", 7)], [reading("A", "13:00", 2)], [reading("A", "13:01", 4)]]):
        topic_file(f"{work}/topic", i, values)
    topic_file(f"{work}/topic", 3, [reading("A", "12:02", 8), reading("C", "12:04", 16, speed=-5.0)])
    stream()
    assert totals() == {("A", "12:00"): 1, ("B", "12:00"): 7, ("A", "13:00"): 6}
    before = windows.read_revisions(spark, f"{work}/windows").count()

    def correct() -> None:
        windows.correct_windows(spark, spark.read.schema(RAW_TOPIC_SCHEMA).parquet(f"{work}/topic"), f"{work}/windows")

    correct()
    complete = {("A", "12:00"): 9, ("B", "12:00"): 7, ("C", "12:00"): 16, ("A", "13:00"): 6}
    assert totals() == complete
    log = windows.read_revisions(spark, f"{work}/windows")
    assert log.count() == before + 2 == log.select("id").distinct().count()
    correct()
    forget_last_commit(f"{work}/chk")
    stream()
    assert windows.read_revisions(spark, f"{work}/windows").count() == before + 2 and totals() == complete
    # The stream goes on, and the next correction adds what it missed since.
    topic_file(f"{work}/topic", 4, [reading("A", "13:02", 1), reading("A", "12:03", 1)])
    stream()
    correct()
    assert totals() == complete | {("A", "12:00"): 10, ("A", "13:00"): 7}


def test_reports_read_the_streamed_window_log(spark):
    work = tempfile.mkdtemp(prefix="window-log-")
    topic_file(f"{work}/topic", 0, [message(), message(sensor="J2")])
    streams.start_congestion_windows(streams.file_source(spark, f"{work}/topic"), f"{work}/windows", f"{work}/chk", True).awaitTermination()
    log = windows.read_window_log(spark, f"{work}/windows")
    assert log.columns == CONGESTION_WINDOWS_COLUMNS
    assert congestion.daily_congestion_summary(log).count() == 2


def test_a_purged_day_stays_away_while_the_stream_goes_on(spark):
    work = tempfile.mkdtemp(prefix="live-log-")
    spark.sql(f"CREATE DATABASE live_log_test LOCATION '{work}/db'")
    table = "live_log_test.reading_log"

    def stream() -> list[int]:
        source = streams.file_source(spark, f"{work}/topic")
        streams.start_reading_log_table(source, table, f"{work}/bad", f"{work}/chk", True).awaitTermination()
        return stored()

    def stored() -> list[int]:
        return sorted(r.offset for r in logs.read_reading_log_table(spark, table).select("offset").collect())

    # Made up: with as_of 2026-05-09, the first kept day starts at 18:30 UTC on 8 April.
    old, kept, future = "2026-04-08T18:29:59.999999+00:00", "2026-04-08T18:30:00+00:00", "2027-01-01T00:00:00+00:00"
    topic_file(f"{work}/topic", 0, [message(ts=old), message(ts=kept), message(ts=kept), b"broken"])
    topic_file(f"{work}/topic", 1, [message(ts=old), message(ts=future)])
    assert stream() == [0, 1, 2, 100, 101]
    assert logs.purge_expired_days(spark, table, "2026-05-09") == [dt.date(2026, 4, 8)]
    assert stored() == [1, 2, 101]
    assert logs.purge_expired_days(spark, table, "2026-05-09") == [] and stored() == [1, 2, 101]
    forget_last_commit(f"{work}/chk")
    assert stream() == [1, 2, 101]
    topic_file(f"{work}/topic", 2, [message(ts=kept), message(ts=old), message(ts=future)])
    assert stream() == [1, 2, 101, 200, 202]
    # An earlier day does not take the mark back.
    logs.purge_expired_days(spark, table, "2026-05-01")
    assert logs.kept_from(spark, table) == dt.date(2026, 4, 9)
    assert logs.read_quarantine(spark, f"{work}/bad").count() == 1


def test_running_results_survive_restarts_and_compaction(spark):
    work = tempfile.mkdtemp(prefix="partials-")

    def step(number: int, values: list[bytes]) -> None:
        """Run both streams over one more file, the last batch twice, and compare them with the whole topic in batch."""
        topic_file(f"{work}/topic", number, values)
        for _ in range(2):
            source = streams.file_source(spark, f"{work}/topic", max_files_per_trigger=1)
            streams.start_live_status(source, f"{work}/status", f"{work}/c1", True).awaitTermination()
            streams.start_hourly_profile(source, f"{work}/hours", f"{work}/c2", True).awaitTermination()
            forget_last_commit(f"{work}/c1"), forget_last_commit(f"{work}/c2")
        rows = ingest.accepted(ingest.conform_messages(spark.read.schema(RAW_TOPIC_SCHEMA).parquet(f"{work}/topic")))
        latest = streams.latest_readings(rows).select(*streams.analytics.status_columns()).collect()
        hours = analytics.hourly_profile_all_days(rows).collect()
        assert set(streams.read_live_status(spark, f"{work}/status").collect()) == set(latest)
        assert set(streams.read_hourly_profile(spark, f"{work}/hours").collect()) == set(hours)

    # Made up: the second file is older than the first, and every file repeats a message.
    for i, hour in enumerate(["12", "06", "13", "13"]):
        step(i, [message("A", f"2026-05-09T{hour}:00:00Z", i, 30 + i), message("A", f"2026-05-09T{hour}:00:00Z", i, 30 + i), message(f"B{i}")])
        if i in (1, 3):
            streams.compact_live_status(spark, f"{work}/status")
            streams.compact_hourly_profile(spark, f"{work}/hours")
            assert os.path.exists(f"{work}/hours/snapshots/upto={i - 1}/_SUCCESS")
    step(4, [message("A", "2026-05-09T14:00:00Z", 9, 9)])


def test_late_readings_go_to_a_feed(spark):
    work = tempfile.mkdtemp(prefix="late-feed-")
    # Made up: the broker's clock says 06:31 throughout; the window of 06:15 has been over for eleven minutes, that of 06:16 is the same.
    live, late, edge, ahead = (f"2026-05-09T{t}+00:00" for t in ("06:20:00", "06:14:59.999999", "06:16:00", "09:00:00"))
    topic_file(f"{work}/topic", 0, [message("A", ahead, 1), message("A", live, 2), message("A", late, 4), b"broken"])
    topic_file(f"{work}/topic", 1, [message("A", late, 8), message("A", late, 8), message("A", edge, 16), message("B", live, 32)])
    for _ in range(2):
        source = streams.file_source(spark, f"{work}/topic", max_files_per_trigger=1)
        streams.start_late_reading_feed(source, f"{work}/late", f"{work}/windows", f"{work}/chk", True).awaitTermination()
        feed = streams.read_late_readings(spark, f"{work}/late", f"{work}/windows").orderBy("offset").collect()
        assert [(r.offset, r.vehicle_count, r.window_start.astimezone(dt.timezone.utc).minute, r.live_vehicle_count) for r in feed] == [
            (2, 4, 10, 0), (100, 8, 10, 0), (101, 8, 10, 0), (102, 16, 15, 0),
        ]
        windows_now = streams.read_live_windows(spark, f"{work}/windows").collect()
        assert sum(r.live_vehicle_count for r in windows_now) == 1 + 2 + 32 and len(windows_now) == 3
        forget_last_commit(f"{work}/chk")


STREAMS = [
    "stream_reading_log", "stream_critical_alerts", "stream_alert_publish", "stream_live_status", "stream_hourly_profile",
    "stream_congestion_windows", "late_reading_feed", "corrected_window_log", "live_log_retention",
]


@pytest.mark.parametrize("name", STREAMS)
def test_an_empty_topic_gives_an_empty_table(spark, name):
    base = tempfile.mkdtemp(prefix="empty-topic-")
    for topic in ("traffic_raw", "traffic_archive"):
        pq.write_table(TYPES.empty_table(), f"{base}/{topic}.parquet")
    assert getattr(writes, name)(spark, base).count() == 0
