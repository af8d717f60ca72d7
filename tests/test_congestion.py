"""Five-minute congestion windows and the window revision log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.operators import congestion, ingest
from tests.builders import UTC, WINDOWS_DDL, message, raw, readings

NOON = dt.datetime(2026, 5, 9, 12, 0, 0, tzinfo=UTC)

CASES = [
    ([(90, "0")], 90, "0.00", "0.6000", False),
    ([(91, "0")], 91, "0.00", "0.6067", True),
    ([(150, "60")], 150, "60.00", "0.0000", False),
    ([(75, "90")], 75, "90.00", "-0.2500", False),
    ([(10, "30.01"), (20, "30.02")], 30, "30.02", "0.1000", False),
    ([(100, "10"), (1, "50")], 101, "30.00", "0.3367", False),
    ([(50, "36")] * 300, 15000, "36.00", "40.0000", True),
]


@pytest.mark.parametrize("rows,total,mean,index,congested", CASES)
def test_one_window(spark, rows, total, mean, index, congested):
    df = readings(spark, [("S", NOON + dt.timedelta(seconds=i % 299), c, s) for i, (c, s) in enumerate(rows)])
    out = congestion.congestion_windows_from_readings(df).collect()
    assert len(out) == 1
    w = out[0]
    assert w["total_vehicle_count"] == total
    assert w["avg_speed_window"] == Decimal(mean)
    assert w["congestion_index"] == Decimal(index)
    assert w["is_congested"] is congested
    clamped = congestion.congestion_windows_from_readings(df, clamp=True).first()
    assert clamped["congestion_index"] == max(Decimal(index), Decimal("0.0000"))


def test_window_edges(spark):
    t1 = dt.datetime(2026, 5, 9, 12, 4, 59, 999999, tzinfo=UTC)
    t2 = dt.datetime(2026, 5, 9, 12, 5, 0, tzinfo=UTC)
    out = congestion.congestion_windows_from_readings(readings(spark, [("S", t1, 1, "1"), ("S", t2, 2, "1")]))
    starts = {r["window_start"].astimezone(UTC).strftime("%H:%M"): r["total_vehicle_count"] for r in out.collect()}
    assert starts == {"12:00": 1, "12:05": 2}


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 150), st.integers(-99999, 99999)),
        min_size=1,
        max_size=12,
    )
)
def test_index_is_exact_rational_rounding(spark, rows):
    df = readings(spark, [("S", NOON, c, Decimal(s) / 100) for c, s in rows])
    w = congestion.congestion_windows_from_readings(df).first()
    v = sum(c for c, _ in rows)
    n = len(rows)
    mean = Fraction(sum(s for _, s in rows), 100 * n)
    index = Fraction(v, 150) * (1 - mean / 60)

    def half_away(x: Fraction, places: int) -> Decimal:
        scaled = abs(x) * 10**places
        q = int(scaled + Fraction(1, 2))
        return (Decimal(q if x >= 0 else -q) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places))

    assert w["total_vehicle_count"] == v
    assert w["avg_speed_window"] == half_away(mean, 2)
    assert w["congestion_index"] == half_away(index, 4)
    assert w["is_congested"] == (index > Fraction(3, 5))


def test_totals_add_up(spark, sf001):
    r = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    w = congestion.congestion_windows_from_readings(r)
    assert w.agg(F.sum("total_vehicle_count")).first()[0] == r.agg(F.sum("vehicle_count")).first()[0]


def test_latest_revision_laws(spark):
    t = NOON
    rows = [
        (1, "S", t, t + dt.timedelta(minutes=5), 10, Decimal("30.00"), Decimal("0.0333"), False, t + dt.timedelta(minutes=1)),
        (2, "S", t, t + dt.timedelta(minutes=5), 20, Decimal("30.00"), Decimal("0.0667"), False, t + dt.timedelta(minutes=2)),
        (3, "S", t, t + dt.timedelta(minutes=5), 20, Decimal("30.00"), Decimal("0.0667"), False, t + dt.timedelta(minutes=2)),
        (4, "s", t, t + dt.timedelta(minutes=5), 5, Decimal("30.00"), Decimal("0.0167"), False, t + dt.timedelta(minutes=1)),
    ]
    log = spark.createDataFrame(rows, WINDOWS_DDL)
    latest = congestion.latest_window_revisions(log)
    got = sorted((r["id"], r["sensor_id"]) for r in latest.collect())
    assert got == [(3, "S"), (4, "s")]
    assert latest.exceptAll(log).count() == 0


def test_small_parts_of_a_speed_as_sent_count(spark):
    # Made up: 90 vehicles at a standstill are an index of exactly 0.6, which is not congested; a speed just below zero is.
    for speed, congested in ((0, False), (-1e-10, True), (-1e-17, True), (1e-10, False)):
        accepted = ingest.accepted(ingest.conform_messages(raw(spark, [message(count=90, speed=speed)])))
        [row] = congestion.congestion_windows_from_messages(accepted).collect()
        assert (row.is_congested, str(row.congestion_index)) == (congested, "0.6000")
