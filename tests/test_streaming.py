"""Streaming jobs: restart, replay, agreement with batch, and late rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadpulse.operators import ingest
from roadpulse.plans import logs, windows
from roadpulse.schemas import ALERT_LOG_SCHEMA, RAW_TOPIC_SCHEMA
from roadpulse.streaming import jobs as streams
from tests.builders import message


def _split_topic(sf_dir: str, folder: str, partitions: list[int]) -> None:
    table = pq.read_table(f"{sf_dir}/traffic_raw.parquet")
    for p in partitions:
        part = table.filter(pa.compute.equal(table["partition"], p))
        pq.write_table(part, f"{folder}/raw-{p}.parquet")


def test_reading_log_restart_and_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/src"
    os.makedirs(src)
    log, quarantine, chk = f"{work}/log", f"{work}/quarantine", f"{work}/chk"
    _split_topic(sf001, src, [0, 1])
    streams.start_reading_log(streams.file_source(spark, src), log, quarantine, chk, available_now=True).awaitTermination()
    first = logs.read_reading_log(spark, log).count()
    _split_topic(sf001, src, [2, 3])
    streams.start_reading_log(streams.file_source(spark, src), log, quarantine, chk, available_now=True).awaitTermination()
    stored = logs.read_reading_log(spark, log)
    expected = ingest.validated_readings(spark.read.parquet(f"{sf001}/traffic_raw.parquet"))
    total = stored.count()
    assert 0 < first < total == expected.count()
    assert stored.select("partition", "offset").distinct().count() == total
    # Forget that the last batch committed: the restart replays it, and the log stays the same.
    commits = sorted(glob.glob(f"{chk}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    streams.start_reading_log(streams.file_source(spark, src), log, quarantine, chk, available_now=True).awaitTermination()
    assert logs.read_reading_log(spark, log).count() == total
    assert logs.read_quarantine(spark, quarantine).count() + total == spark.read.parquet(
        f"{sf001}/traffic_raw.parquet"
    ).count()


def test_live_status_and_profile_match_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    raw_stream = streams.file_source(spark, sf001, glob="traffic_raw.parquet")
    streams.start_live_status(raw_stream, f"{work}/status", f"{work}/chk1", available_now=True).awaitTermination()
    streams.start_hourly_profile(raw_stream, f"{work}/hourly", f"{work}/chk2", available_now=True).awaitTermination()
    topic = spark.read.parquet(f"{sf001}/traffic_raw.parquet")
    accepted = ingest.accepted(ingest.conform_messages(topic))
    batch_live = streams.latest_readings(ingest.accepted(ingest.conform_messages(topic)))
    got = streams.read_live_status(spark, f"{work}/status").select("sensor_id", "event_time", "vehicle_count", "avg_speed")
    assert got.exceptAll(batch_live.select("sensor_id", "event_time", "vehicle_count", "avg_speed")).count() == 0
    assert got.count() == accepted.select("sensor_id").distinct().count()
    profile = streams.read_hourly_profile(spark, f"{work}/hourly")
    assert profile.agg(F.sum("total_vehicles")).first()[0] == accepted.agg(F.sum("vehicle_count")).first()[0]


def _raw_file(spark, folder, name, rows, mtime):
    t0 = dt.datetime(2026, 5, 9, 12, 0, tzinfo=dt.timezone.utc)
    data = [
        (b"S", message(sensor="S", ts=f"2026-05-09T{hm}:00+00:00", count=c, speed=30.0), "traffic-raw", 0, off, t0)
        for off, (hm, c) in rows
    ]
    spark.createDataFrame(data, RAW_TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    for f in glob.glob(f"{folder}/{name}/*.parquet"):
        os.utime(f, (mtime, mtime))


def test_window_stream_drops_rows_behind_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="late-")
    src = f"{work}/src"
    # Made-up batches for one sensor: (offset, (time, count)).
    batches = [
        [(0, ("12:01", 1))],
        [(1, ("12:15", 10))],
        [(2, ("12:02", 100))],
        [(3, ("12:03", 1000)), (4, ("12:05", 10000))],
        [(5, ("12:40", 5))],
    ]
    for i, rows in enumerate(batches):
        _raw_file(spark, src, f"b{i}", rows, 1_700_000_000 + 10 * i)
    raw_stream = (
        spark.readStream.schema(RAW_TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").parquet(src)
    )
    q = streams.start_congestion_windows(raw_stream, f"{work}/windows", f"{work}/chk", available_now=True)
    q.awaitTermination()
    out = {
        r["window_start"].astimezone(dt.timezone.utc).strftime("%H:%M"): r["total_vehicle_count"]
        for r in streams.read_congestion_windows(spark, f"{work}/windows").collect()
    }
    assert out == {"12:00": 101, "12:05": 10000, "12:15": 10, "12:40": 5}


def test_fan_out_runs_every_job(spark, sf0001):
    work = tempfile.mkdtemp(prefix="fanout-")
    raw_stream = streams.file_source(spark, sf0001, glob="traffic_raw.parquet")
    queries = streams.start_traffic_jobs(spark, raw_stream, f"{work}/out", f"{work}/chk", available_now=True)
    for q in queries:
        q.awaitTermination()
    topic = spark.read.parquet(f"{sf0001}/traffic_raw.parquet")
    accepted = ingest.validated_readings(topic)
    assert logs.read_reading_log(spark, f"{work}/out/reading_log").count() == accepted.count()
    slow = ingest.accepted(ingest.conform_messages(topic)).where(F.col("speed") < 10).count()
    assert spark.read.parquet(f"{work}/out/alert_log").count() == slow
    assert spark.read.parquet(f"{work}/out/critical_topic").count() == slow
    assert streams.read_congestion_windows(spark, f"{work}/out/congestion_windows").count() > 0


def test_window_revision_log_keeps_every_revision(spark):
    work = tempfile.mkdtemp(prefix="revisions-")
    src = f"{work}/src"
    # Made-up batches for one sensor: the 12:00 window is revised by the second batch.
    _raw_file(spark, src, "b0", [(0, ("12:01", 1))], 1_700_000_000)
    _raw_file(spark, src, "b1", [(1, ("12:02", 2))], 1_700_000_010)
    raw_stream = (
        spark.readStream.schema(RAW_TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").parquet(src)
    )
    streams.start_congestion_windows(raw_stream, f"{work}/w", f"{work}/chk", available_now=True).awaitTermination()
    revisions = sorted((r["batch_id"], r["total_vehicle_count"]) for r in windows.read_revisions(spark, f"{work}/w").collect())
    assert revisions == [(0, 1), (1, 3)]
    assert [r["total_vehicle_count"] for r in streams.read_congestion_windows(spark, f"{work}/w").collect()] == [3]


def test_watermark_drop_report_counts_the_late_row(spark):
    work = tempfile.mkdtemp(prefix="drops-")
    src = f"{work}/src"
    # Made-up batches for one sensor, as in the late-row trace above.
    batches = [
        [(0, ("12:01", 1))],
        [(1, ("12:15", 10))],
        [(2, ("12:02", 100))],
        [(3, ("12:03", 1000)), (4, ("12:05", 10000))],
        [(5, ("12:40", 5))],
    ]
    for i, rows in enumerate(batches):
        _raw_file(spark, src, f"b{i}", rows, 1_700_000_000 + 10 * i)
    raw_stream = (
        spark.readStream.schema(RAW_TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").parquet(src)
    )
    report = streams.watermark_drop_report(spark, raw_stream, f"{work}/w", f"{work}/chk").orderBy("batch_id").collect()
    data = [r for r in report if r["input_rows"] > 0]
    assert [r["input_rows"] for r in data] == [1, 1, 1, 2, 1]
    assert [r["rows_dropped_by_watermark"] for r in data] == [0, 0, 0, 1, 0]


def _topic_file(path: str, values: list[bytes], first_offset: int) -> None:
    at = dt.datetime(2026, 5, 9, 6, 31, tzinfo=dt.timezone.utc)
    rows = [{"key": None, "value": v, "topic": "t", "partition": 0, "offset": first_offset + i, "timestamp": at} for i, v in enumerate(values)]
    types = [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64())]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema([*types, ("timestamp", pa.timestamp("us", "UTC"))])), path)


def test_streams_go_on_after_a_first_batch_with_nothing_to_store(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/src"
    os.makedirs(src)

    def run():
        raw = streams.file_source(spark, src)
        for query in (
            streams.start_reading_log(raw, f"{work}/log", f"{work}/bad", f"{work}/c1", available_now=True),
            streams.start_critical_alerts(raw, f"{work}/alerts", f"{work}/c2", available_now=True),
            streams.start_live_status(raw, f"{work}/status", f"{work}/c3", available_now=True),
            streams.start_hourly_profile(raw, f"{work}/hours", f"{work}/c4", available_now=True),
            streams.start_congestion_windows(raw, f"{work}/windows", f"{work}/c5", available_now=True),
        ):
            query.awaitTermination()
        return [
            logs.read_reading_log(spark, f"{work}/log").count(),
            logs.read_quarantine(spark, f"{work}/bad").count(),
            spark.read.schema(ALERT_LOG_SCHEMA).parquet(f"{work}/alerts").count(),
            streams.read_live_status(spark, f"{work}/status").count(),
            streams.read_hourly_profile(spark, f"{work}/hours").count(),
            streams.read_congestion_windows(spark, f"{work}/windows").count(),
        ]

    # Made-up messages: one that is not JSON, then a slow reading and a normal one.
    _topic_file(f"{src}/a.parquet", [b"broken"], 0)
    assert run() == [0, 1, 0, 0, 0, 0]
    _topic_file(f"{src}/b.parquet", [message(speed=4.0), message()], 1)
    assert run() == [2, 1, 1, 1, 1, 1]
