"""Operational reports: exact median, approximate distinct count, daily summaries."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import ordinal, reports
from tests.builders import alerts, local, readings


def test_exact_median_with_a_hot_group(spark):
    rows = [("hot", 5, i) for i in range(3000)] + [("hot", v, 3000 + v) for v in range(7)]
    rows += [("small", v, 10000 + v) for v in (4, 1, 3, 2)] + [("one", 9, 20000)]
    df = spark.createDataFrame(rows, "g string, v long, id long").repartition(6)
    got = {r["g"]: r["median"] for r in ordinal.exact_median(df, "g", "v", "id").collect()}
    assert got == {"hot": 5.0, "small": 2.5, "one": 9.0}


def test_alert_latency_median_matches_python(spark, sf001):
    path = f"{sf001}/critical_alerts.parquet"
    by_day = defaultdict(list)
    for r in pq.read_table(path).to_pylist():
        local_day = (r["event_time"] + dt.timedelta(minutes=330)).date()
        by_day[local_day].append((r["alerted_at"] - r["event_time"]) / dt.timedelta(microseconds=1))
    expected = {d: statistics.median(v) / 1e6 for d, v in by_day.items()}
    got = {r["day"]: r["median_latency_s"] for r in reports.alert_latency_report(spark.read.parquet(path)).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[d] - expected[d]) < 1e-9 for d in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimate_within_five_percent(spark, scale):
    import os

    r = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "sensor_readings.parquet"))
    est = {x["day"]: x["sensors_estimate"] for x in reports.distinct_sensors_approx(r).collect()}
    from roadpulse.functions.clock import local_day

    exact = {
        x["day"]: x["n"]
        for x in r.groupBy(local_day("event_time").alias("day")).agg(F.countDistinct("sensor_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in est)


def test_sensor_daily_summary_sides(spark):
    r = readings(spark, [("A", local(2026, 5, 9, 8), 10, "20.01"), ("A", local(2026, 5, 9, 9), 5, "20.00")])
    a = alerts(spark, [("A", local(2026, 5, 9, 8), 10, "5"), ("B", local(2026, 5, 9, 8), 90, "5")])
    out = {(x["sensor_id"], x["day"]): x for x in reports.sensor_daily_summary(r, a).collect()}
    day = dt.date(2026, 5, 9)
    assert out[("A", day)]["readings"] == 2 and out[("A", day)]["alerts"] == 1
    assert str(out[("A", day)]["avg_speed"]) == "20.01"
    assert out[("B", day)]["readings"] == 0 and out[("B", day)]["avg_speed"] is None
    assert out[("B", day)]["total_vehicles"] == 0


def test_late_readings(spark):
    t = local(2026, 5, 9, 8)
    rows = [
        (1, "S", t, t, 1, 10, t + dt.timedelta(minutes=11)),
        (2, "S", t, t, 1, 10, t - dt.timedelta(seconds=2)),
        (3, "S", t, t, 1, 10, t + dt.timedelta(minutes=10)),
    ]
    df = spark.createDataFrame(rows, "id long, sensor_id string, event_time timestamp, processing_time timestamp, "
                               "vehicle_count int, avg_speed int, ingested_at timestamp")
    out = reports.late_readings_report(df).first()
    assert (out["readings"], out["late_readings"], out["future_readings"]) == (3, 1, 1)
    assert out["max_delay_seconds"] == 660.0


def test_with_ordinal_numbers_rows_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    numbered = ordinal.with_ordinal(df, "n").collect()
    assert sorted(r["n"] for r in numbered) == list(range(1, 1001))
    assert all(r["n"] == r["v"] + 1 for r in numbered)


def test_with_ordinal_follows_the_partition_order_column(spark):
    # Partition 0 holds the "b" rows and partition 1 the "a" rows; numbering follows the key.
    df = spark.createDataFrame([("b", 1), ("b", 2), ("a", 3)], "k string, v int").repartition(2, "k")
    numbered = {r["v"]: r["n"] for r in ordinal.with_ordinal(df, "n", checkpoint=False, partition_order="k").collect()}
    assert numbered[3] == 1 and sorted(numbered.values()) == [1, 2, 3]
