"""Dashboard analytics: ranking, profile, series, live status and the alert feed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from roadpulse.operators import analytics
from tests.builders import alerts, local, readings

DAY = dt.date(2026, 5, 9)


def at(h, m=10):
    return local(2026, 5, 9, h, m)


def test_deployment_ranking_cases(spark):
    r = readings(
        spark,
        [
            ("D", at(17), 120, "0"),
            ("E", at(8), 200, "40"),
            ("E", at(22), 10, "5"),
            ("A", at(8), 60, "10"),
            ("F", at(8), 1199, "200"),
            ("B", at(8), 59, "10"),
            ("C", at(7), 100, "20"),
            ("C", at(9), 100, "50"),
        ],
    )
    a = alerts(spark, [("D", at(17), 120, "0"), ("E", at(22), 10, "5"), ("Z", at(3), 90, "5")])
    out = analytics.deployment_ranking(r, a, DAY).orderBy("position").collect()
    got = [
        (x["position"], x["junction"], x["peak_hour"], x["critical_alert_count"], x["deployment_score"], x["action"])
        for x in out
    ]
    assert got == [
        (1, "D", "17:00", 1, None, "MONITOR"),
        (2, "E", "08:00", 1, Decimal("10.00"), "DEPLOY POLICE"),
        (3, "A", "08:00", 0, Decimal("6.00"), "DEPLOY POLICE"),
        (4, "F", "08:00", 0, Decimal("6.00"), "DEPLOY POLICE"),
        (5, "B", "08:00", 0, Decimal("5.90"), "MONITOR"),
        (6, "C", "07:00", 0, Decimal("5.00"), "MONITOR"),
    ]
    assert out[1]["peak_avg_speed_kmh"] == Decimal("40.0")


def test_daily_ranking_threshold(spark):
    r = readings(spark, [("A", at(8), 60, "10"), ("B", local(2026, 5, 10, 8), 59, "10")])
    a = alerts(spark, [("A", local(2026, 5, 11, 8), 1, "1")])
    out = analytics.deployment_ranking_daily(r, a, threshold=Decimal("5.95")).orderBy("day").collect()
    assert [(x["day"], x["junction"], x["position"], x["action"]) for x in out] == [
        (dt.date(2026, 5, 9), "A", 1, "DEPLOY POLICE"),
        (dt.date(2026, 5, 10), "B", 1, "MONITOR"),
    ]


def test_local_hour_boundaries_and_open_end(spark):
    before = dt.datetime(2026, 5, 8, 18, 29, 59, 999999, tzinfo=dt.timezone.utc)
    after = dt.datetime(2026, 5, 8, 18, 30, 0, tzinfo=dt.timezone.utc)
    tomorrow = local(2026, 5, 10, 6)
    r = readings(spark, [("S", before, 1, "10"), ("S", after, 2, "20"), ("S", tomorrow, 4, "30")])
    day8 = {(x["hour"], x["total_vehicles"]) for x in analytics.hourly_profile(r, dt.date(2026, 5, 8)).collect()}
    day9 = {(x["hour"], x["total_vehicles"]) for x in analytics.hourly_profile(r, DAY).collect()}
    open9 = {(x["hour"], x["total_vehicles"]) for x in analytics.hourly_profile_open_ended(r, DAY).collect()}
    assert day8 == {(23, 1)}
    assert day9 == {(0, 2)}
    assert open9 == {(0, 2), (6, 4)}


def test_series_grid_and_selected(spark):
    r = readings(spark, [("S", at(0, 1), 3, "10"), ("S", at(0, 2), 4, "10"), ("S", at(23, 59), 5, "10")])
    series = analytics.hourly_series(r, DAY).collect()
    assert len(series) == 1 and series[0]["volumes"] == [7] + [0] * 22 + [5]
    grid = analytics.hourly_grid(r, DAY).collect()
    assert len(grid) == 24 and sum(x["total_vehicles"] for x in grid) == 12
    silent = analytics.hourly_series_selected(r, DAY, "NEVER_SEEN").collect()
    assert [(x["sensor_id"], x["volumes"]) for x in silent] == [("NEVER_SEEN", [0] * 24)]
    chosen = analytics.hourly_series_selected(r, DAY, "S").first()
    assert chosen["volumes"][0] == 7


def test_live_status_labels_and_history(spark):
    r = readings(
        spark,
        [
            ("J5_JAFFNA", local(2026, 5, 1, 8), 10, "14.99"),
            ("J5_JAFFNA", local(2026, 5, 2, 8), 10, "15.00"),
            ("j5_jaffna", local(2026, 5, 2, 8), 10, "15.00"),
            ("X_NO_K", local(2026, 4, 1, 8), 10, "30"),
            ("aJb J", local(2026, 4, 1, 8), 10, "30"),
        ],
    )
    out = {x["sensor_id"]: x for x in analytics.live_status(r).collect()}
    assert out["J5_JAFFNA"]["label"] == "Junction 5_JAFFNA"
    assert out["J5_JAFFNA"]["is_slow"] is False
    assert out["j5_jaffna"]["label"] == "j5_jaffna"
    assert out["X_NO_K"]["label"] == "X_NO_K"
    assert out["aJb J"]["label"] == "aJunction b J"
    slow = readings(spark, [("S", at(1), 1, "14.99")])
    assert analytics.live_status(slow).first()["is_slow"] is True


def test_recent_alerts_across_days(spark):
    rows = [("S", local(2026, 5, 8 + (i % 2), 10, i), 90, "5") for i in range(12)]
    out = analytics.recent_alerts(alerts(spark, rows), 10).orderBy("position").collect()
    assert [x["position"] for x in out] == list(range(1, 11))
    times = [x["event_time"] for x in out]
    assert times == sorted(times, reverse=True)


def test_session_zone_does_not_matter(spark):
    r = readings(spark, [("S", at(0, 1), 3, "10")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        a = analytics.hourly_profile(r, DAY).collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = analytics.hourly_profile(r, DAY).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b and a[0]["hour"] == 0


def test_latest_by_matches_struct_ordering(spark):
    from pyspark.sql import functions as F

    from roadpulse.operators.latest import latest_by

    # Made-up rows: equal times resolved by id, a time before 1970, negative ids.
    rows = [
        ("a", dt.datetime(2026, 5, 9, 8, 0, tzinfo=dt.timezone.utc), 5, 1),
        ("a", dt.datetime(2026, 5, 9, 8, 0, tzinfo=dt.timezone.utc), 7, 2),
        ("a", dt.datetime(2026, 5, 9, 7, 0, tzinfo=dt.timezone.utc), 9, 3),
        ("b", dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc), -4, 4),
        ("b", dt.datetime(1969, 12, 31, 22, 0, tzinfo=dt.timezone.utc), 8, 5),
        ("c", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), -9, 6),
        ("c", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), -10, 7),
    ]
    df = spark.createDataFrame(rows, "g string, t timestamp, id long, v int")
    got = latest_by(df, ["g"], "t", "id", ["v"]).select("g", "t", "id", "v")
    expected = df.groupBy("g").agg(F.max(F.struct("t", "id", "v")).alias("r")).select("g", "r.t", "r.id", "r.v")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_bias_audit_by_hand(spark):
    # Made up: A's usual speed lies between its two middle days; B is ranked once.
    days = [("A", "10.0", "DEPLOY POLICE"), ("A", "10.1", "MONITOR"), ("A", "10.2", "DEPLOY POLICE"), ("A", "30.0", "DEPLOY POLICE"), ("B", "5.0", "DEPLOY POLICE")]
    ranking = spark.createDataFrame([(j, Decimal(v), a) for j, v, a in days], "junction string, peak_avg_speed_kmh decimal(5,1), action string")
    out = sorted(map(tuple, analytics.deployment_bias_audit(ranking).collect()))
    assert out == [("A", 4, 3, Decimal("10.15"), 2), ("B", 1, 1, Decimal("5.00"), 1)]
