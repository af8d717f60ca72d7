"""A sensor holding a third of the rows and a large group of copies give exact results."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from roadpulse.operators import alerts as alert_ops
from roadpulse.operators import analytics, congestion
from tests.builders import READINGS_DDL

T0 = dt.datetime(2026, 5, 9, 0, 0, tzinfo=dt.timezone.utc)


def _rows():
    # Made-up readings: sensor HOT has a third of the rows, and one reading of
    # sensor COPY is stored 500 times (a replayed batch), all in one window.
    rows = []
    i = 0
    for k in range(3000):
        i += 1
        sensor = "HOT" if k % 3 == 0 else f"S{k % 40}"
        t = T0 + dt.timedelta(seconds=37 * k)
        rows.append((i, sensor, t, t, k % 90, Decimal(k % 6000) / 100, t))
    for _ in range(500):
        i += 1
        rows.append((i, "COPY", T0, T0, 5, Decimal("7.50"), T0))
    return rows


def test_hot_sensor_and_hot_copy_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, READINGS_DDL).repartition(8)

    latest = {}
    for r in rows:
        if r[1] not in latest or (r[2], r[0]) > (latest[r[1]][2], latest[r[1]][0]):
            latest[r[1]] = r
    got = {r["sensor_id"]: (r["event_time"].timestamp(), r["vehicle_count"]) for r in analytics.live_status(df).collect()}
    assert got == {s: (r[2].timestamp(), r[4]) for s, r in latest.items()}

    first = {}
    for r in rows:
        key = (r[1], r[2], r[4], r[5])
        first[key] = min(first.get(key, r[0]), r[0])
    kept = sorted(r["id"] for r in alert_ops.dedup_readings(df).collect())
    assert kept == sorted(first.values())

    totals = defaultdict(int)
    for r in rows:
        totals[r[1]] += r[4]
    windows = congestion.congestion_windows_from_readings(df).groupBy("sensor_id").sum("total_vehicle_count").collect()
    assert {r[0]: r[1] for r in windows} == dict(totals)
