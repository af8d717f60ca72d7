"""Reading-log backfill and retention."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from roadpulse.operators import ingest
from roadpulse.plans import logs

from .builders import message, raw


def test_backfill_is_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/traffic_raw.parquet")
    out = tempfile.mkdtemp(prefix="backfill-")
    log, quarantine = f"{out}/log", f"{out}/quarantine"
    logs.backfill_reading_log(spark, raw, log, quarantine, {0: (0, 3000), 1: (0, 1000)})
    first = logs.read_reading_log(spark, log).count()
    logs.backfill_reading_log(spark, raw, log, quarantine, {0: (2000, 5000), 1: (0, 1000)})
    logs.backfill_reading_log(spark, raw, log, quarantine)
    stored = logs.read_reading_log(spark, log)
    accepted = ingest.validated_readings(raw)
    assert first < stored.count() == accepted.count()
    assert stored.select("partition", "offset").distinct().count() == stored.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.select("partition", "offset").exceptAll(accepted.select("partition", "offset")).count() == 0
    bad = logs.read_quarantine(spark, quarantine)
    assert bad.count() + stored.count() == raw.count()


def test_messages_of_one_file_are_parsed_in_several_tasks(spark, tmp_path, monkeypatch):
    tasks, conform = [], ingest.conform_messages

    def counted(messages):
        tasks.append(messages.rdd.getNumPartitions())
        return conform(messages)

    monkeypatch.setattr(ingest, "conform_messages", counted)
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "2k")
        one = raw(spark, [message(sensor=f"J{i}_TEST") for i in range(400)]).coalesce(1)
        logs.backfill_reading_log(spark, one, f"{tmp_path}/log", f"{tmp_path}/quarantine")
    finally:
        for k in keys:
            spark.conf.set(k, before[k])
    assert tasks[0] > 1 and logs.read_reading_log(spark, f"{tmp_path}/log").count() == 400


def test_log_day_follows_local_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 8, 18, 29, 59, 999999, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 5, 8, 18, 30, tzinfo=dt.timezone.utc),)],
        "event_time timestamp",
    )
    days = [r["day"] for r in logs.with_log_day(df).orderBy("event_time").collect()]
    assert days == [dt.date(2026, 5, 8), dt.date(2026, 5, 9)]


def test_retention_laws(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    db = "retention_test_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='ret-')}/wh'")
    table = f"{db}.reading_log"
    logs.create_reading_log_table(spark, table, readings)
    as_of = dt.date(2026, 4, 4)
    dropped = logs.purge_expired_days(spark, table, as_of)
    kept = spark.table(table).drop("day")
    cutoff = logs.retention_cutoff(as_of)
    assert dropped and max(dropped) < cutoff
    from roadpulse.functions.clock import local_midnight

    expired = readings.where(F.col("event_time") < F.lit(local_midnight(cutoff)))
    assert kept.count() + expired.count() == readings.count()
    assert kept.exceptAll(readings).count() == 0
    assert logs.purge_expired_days(spark, table, as_of) == []
    assert spark.table(table).count() == kept.count()


def test_retention_job_with_a_given_folder(spark, sf0001, tmp_path):
    from roadpulse import writes

    kept = writes.retention_purge(spark, sf0001, as_of="2026-04-04", out_dir=str(tmp_path / "retention"))
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    from roadpulse.functions.clock import local_midnight

    cutoff = local_midnight(logs.retention_cutoff("2026-04-04"))
    assert kept.count() == readings.where(F.col("event_time") >= F.lit(cutoff)).count()
