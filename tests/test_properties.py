"""Results do not depend on input order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import alerts as alert_ops
from roadpulse.operators import analytics, congestion, reports

DAY = "2026-04-04"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def stored(spark, sf001):
    r = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    a = spark.read.parquet(f"{sf001}/critical_alerts.parquet")
    w = spark.read.parquet(f"{sf001}/congestion_windows.parquet")
    return r, a, w


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))


@pytest.mark.parametrize("n", [1, 7])
def test_order_and_partitioning_do_not_matter(spark, stored, n):
    r, a, w = stored
    r2, a2, w2 = _shuffled(r, n), _shuffled(a, n), _shuffled(w, n)
    assert _same(analytics.deployment_ranking(r, a, DAY), analytics.deployment_ranking(r2, a2, DAY))
    assert _same(analytics.live_status(r), analytics.live_status(r2))
    assert _same(congestion.congestion_windows_from_readings(r), congestion.congestion_windows_from_readings(r2))
    assert _same(congestion.latest_window_revisions(w), congestion.latest_window_revisions(w2))
    assert _same(alert_ops.dedup_readings(r), alert_ops.dedup_readings(r2))
    assert _same(reports.alert_latency_report(a), reports.alert_latency_report(a2))


def test_dedup_is_idempotent(spark, stored):
    r, a, _ = stored
    once = alert_ops.dedup_readings(r)
    assert _same(once, alert_ops.dedup_readings(once))
    assert once.select("id").exceptAll(r.select("id")).count() == 0
    twice = alert_ops.dedup_alerts(alert_ops.dedup_alerts(a))
    assert _same(alert_ops.dedup_alerts(a), twice)
