"""Past days' dashboard results and the forecast, against loops over small tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from roadpulse import jobs, writes
from roadpulse.functions.clock import in_local_day, local_midnight
from roadpulse.operators import analytics, forecast, history
from tests.builders import alerts, local, readings

# Made up: A falls silent, B comes late, D is dated ahead; there is no reading on the 3rd.
ROWS = [
    ("A", local(2026, 5, 1, 8), 1, 50), ("A", local(2026, 5, 1, 23, 59, 59, 999999), 2, 14.99), ("C", local(2026, 5, 1, 9), 3, 15),
    ("B", local(2026, 5, 2), 4, 40), ("C", local(2026, 5, 2, 5), 5, 9), ("C", local(2026, 5, 4, 5), 6, 30), ("D", local(2026, 6, 1), 7, 30),
]


def test_every_day_shows_what_was_known_at_its_end(spark):
    table = readings(spark, ROWS)
    out = history.live_status_history(table)
    days = sorted({r.day for r in out.collect()})
    assert days == [dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 4), dt.date(2026, 6, 1)]
    for day in days:
        then = analytics.live_status(table.where(F.col("event_time") < F.lit(local_midnight(day + dt.timedelta(days=1))))).orderBy("sensor_id").collect()
        now = out.where(F.col("day") == F.lit(day)).orderBy("position").collect()
        assert [tuple(r)[2:] for r in now] == [tuple(r) for r in then] and [r.position for r in now] == list(range(1, len(then) + 1))


def test_every_day_shows_its_newest_alerts(spark):
    rng = random.Random(2)
    # Made up: many alerts on some days, none on others; some share a time.
    raised = alerts(spark, [("A", local(2026, 5, rng.choice([1, 1, 1, 2, 5, 6, 9]), rng.randrange(4)), i, 5) for i in range(40)])
    table = readings(spark, [("A", local(2026, 4, 30), 1, 50)] + [("A", local(2026, 5, d), 1, 50) for d in (1, 2, 3, 4, 6, 12)])
    out = history.recent_alerts_history(raised, table, k=6).collect()
    for d in (1, 2, 3, 4, 6, 12):
        then = analytics.recent_alerts(raised.where(F.col("event_time") < F.lit(local_midnight(dt.date(2026, 5, d + 1)))), k=6).collect()
        assert [tuple(r)[1:] for r in sorted((r for r in out if r.day == dt.date(2026, 5, d)), key=lambda r: r.position)] == [tuple(r) for r in then]
    assert min(r.day for r in out) == dt.date(2026, 5, 1)


def test_results_are_written_in_served_order_and_replaced(spark, sf0001):
    out = tempfile.mkdtemp(prefix="history-")
    for _ in range(2):
        live = writes.dashboard_history(spark, sf0001, out)

    def served(name: str, day: str) -> list[dict]:
        return [json.loads(line) for f in sorted(glob.glob(f"{out}/{name}/day={day}/*.json")) for line in open(f)]

    day = "2026-03-20"
    sensors = [r["sensor_id"] for r in served("live_status", day)]
    assert sensors == sorted(sensors) and len(sensors) == live.where(F.col("day") == day).count() > 1
    profile = [(r["hour"], r["sensor_id"]) for r in served("hourly_profile", day)]
    assert profile == sorted(profile) and len(profile) == jobs.hourly_profile(spark, sf0001, day).count()
    ranking = [r["junction"] for r in served("deployment_ranking", day)]
    assert ranking == [r.junction for r in jobs.deployment_ranking(spark, sf0001, day).orderBy("position").collect()]
    assert len(served("recent_alerts", day)) == 10


@pytest.mark.parametrize("day", ["2026-03-20", "2026-04-04"])
def test_forecast_is_as_good_as_the_mean_of_past_days(spark, sf001, day):
    table = jobs.tables.sensor_readings(spark, sf001)
    past = table.where(F.col("event_time") < F.lit(local_midnight(day)))
    expected = {(r.sensor_id, r.hour): r.expected_vehicles for r in jobs.volume_forecast(spark, sf001, day).collect()}
    assert expected == {(r.sensor_id, r.hour): r.expected_vehicles for r in forecast.volume_forecast(past, day).collect()}
    assert len(expected) == 24 * past.select("sensor_id").distinct().count()
    volumes = lambda rows: {(r.sensor_id, r.hour): r.total_vehicles for r in analytics._profile(analytics.hourly_sums(rows, "Asia/Colombo"), ["hour"]).collect()}
    actual, before = volumes(table.where(in_local_day("event_time", day))), volumes(past)
    days = (dt.date.fromisoformat(day) - dt.date(2026, 3, 1)).days
    error = sum((v - actual.get(k, 0)) ** 2 for k, v in expected.items())
    assert error <= 1.05 * sum((before.get(k, 0) / days - actual.get(k, 0)) ** 2 for k in expected)


def test_forecast_follows_sensors_that_differ(spark):
    # Made up: A is busy at 8 and B at 20, every day alike, so each one's own hours must win.
    rows = [(s, local(2026, 5, d, h), v, 30) for d in range(1, 9) for s, h, v in (("A", 8, 100), ("A", 20, 1), ("B", 8, 1), ("B", 20, 100))]
    out = {(r.sensor_id, r.hour): r.expected_vehicles for r in forecast.volume_forecast(readings(spark, rows), "2026-05-09").collect()}
    assert out["A", 8] == out["B", 20] == 100 and out["A", 20] == out["B", 8] == 1 and out["A", 3] == 0 and len(out) == 48
    assert forecast.volume_forecast(readings(spark, rows), "2026-05-01").count() == 0
    assert forecast.volume_forecast(readings(spark, rows), "2026-05-02").where("expected_vehicles > 0").count() == 4
