"""Decoding, validation and encoding of sensor messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import ingest
from tests.builders import MISSING, message, raw, readings, UTC


def conform(spark, values):
    return {r["offset"]: r for r in ingest.conform_messages(raw(spark, values)).collect()}


def test_thresholds_and_accepted_forms(spark):
    # Made-up messages on the speed thresholds and in every accepted time form.
    values = [
        message(speed=9.99),
        message(speed=10.00),
        message(speed=9.996),
        message(speed=3),
        message(fw="1.2.3"),
        message(ts="2026-05-09T06:30:00+00:00"),
        message(ts="2026-05-09T12:00:00+05:30"),
        message(ts="2026-05-09 06:30:00"),
        message(ts="2026-05-09T06:30:00Z"),
    ]
    rows = conform(spark, values)
    assert all(r["reason"] is None for r in rows.values())
    assert rows[0]["avg_speed"] == Decimal("9.99") and rows[0]["speed"] < 10
    assert rows[1]["speed"] == 10.0
    assert rows[2]["avg_speed"] == Decimal("10.00") and rows[2]["speed"] < 10
    assert rows[3]["avg_speed"] == Decimal("3.00")
    instants = {o: rows[o]["event_time"] for o in (5, 6, 7, 8)}
    assert len({t.timestamp() for t in instants.values()}) == 1


def test_rejections_with_reasons(spark):
    # Deliberately broken messages, made up for this test.
    values = [
        b'{"sensor_id": "J1", "timestamp": "2026-05-09T06:30:00+00:00", "vehicle_co',
        None,
        b"\xff\xfe not text \x00",
        b"[1, 2]",
        b"{}",
        message(count=MISSING),
        message(speed=None),
        message(count="7"),
        message(count=1.5),
        message(speed="fast"),
        message(ts="not-a-time"),
        message(ts="03/31/2026 18:32"),
        message(speed=1000),
        message(speed="NaN"),
        message(speed=999.995),
        message(sensor="J" * 51),
        message(count=2**31),
    ]
    rows = conform(spark, values)
    reasons = [rows[i]["reason"] for i in range(len(values))]
    assert reasons == [
        "not_json",
        "not_json",
        "not_json",
        "not_json",
        "missing_field",
        "missing_field",
        "missing_field",
        "bad_type",
        "bad_type",
        "bad_type",
        "bad_timestamp",
        "bad_timestamp",
        "out_of_range",
        "out_of_range",
        "out_of_range",
        "id_too_long",
        "bad_type",
    ]


def test_boundary_accepts(spark):
    rows = conform(spark, [message(sensor="J" * 50), message(speed=999.994), message(count=-1), message(speed=-3)])
    assert [r["reason"] for r in rows.values()] == [None, None, None, None]
    assert rows[1]["avg_speed"] == Decimal("999.99")


def test_same_message_twice_gives_two_readings(spark):
    v = message()
    out = ingest.validated_readings(raw(spark, [v, v])).collect()
    assert sorted(r["offset"] for r in out) == [0, 1]


def test_validated_and_rejected_partition_the_topic(spark, sf001):
    topic = spark.read.parquet(os.path.join(sf001, "traffic_raw.parquet"))
    ok = ingest.validated_readings(topic).select("partition", "offset")
    bad = ingest.rejected_readings(topic).select("partition", "offset")
    assert ok.count() + bad.count() == topic.count()
    assert ok.intersect(bad).count() == 0


# An independent decoder written with the json module, used as a brute-force check.
TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$")


def _python_time(text):
    if not isinstance(text, str) or not TS.match(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    if not re.search(r"[+-]\d{2}:?\d{2}$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t).timestamp()
    except ValueError:
        return None


def _python_decode(value):
    none = (None, None, None, None)
    if value is None:
        return none
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return none
    if not isinstance(obj, dict):
        return none
    sid = obj.get("sensor_id")
    sid = sid if isinstance(sid, str) else None
    c = obj.get("vehicle_count")
    c = c if isinstance(c, int) and not isinstance(c, bool) and -(2**31) <= c < 2**31 else None
    s = obj.get("avg_speed_kmh")
    if isinstance(s, bool):
        s = None
    elif isinstance(s, (int, float)):
        s = float(s)
    elif s in ("NaN", "Infinity", "-Infinity"):
        s = float(s)
    else:
        s = None
    return sid, c, s, _python_time(obj.get("timestamp"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_decode_matches_brute_force(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "traffic_raw.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    expected = {
        (r["partition"], r["offset"]): _python_decode(r["value"]) for r in pq.read_table(path).to_pylist()
    }
    decoded = ingest.decode_messages(spark.read.parquet(path)).select(
        "partition", "offset", "sensor_id", "vehicle_count", "avg_speed", F.unix_micros("event_time").alias("t")
    )
    got = {}
    for r in decoded.collect():
        t = None if r["t"] is None else r["t"] / 1e6
        got[(r["partition"], r["offset"])] = (r["sensor_id"], r["vehicle_count"], r["avg_speed"], t)
    assert got.keys() == expected.keys()
    bad = []
    for k, e in expected.items():
        g = got[k]
        same_speed = (g[2] is None and e[2] is None) or (
            g[2] is not None and e[2] is not None and (g[2] == e[2] or (g[2] != g[2] and e[2] != e[2]))
        )
        same_time = (g[3] is None and e[3] is None) or (g[3] is not None and e[3] is not None and abs(g[3] - e[3]) < 1e-6)
        if g[0] != e[0] or g[1] != e[1] or not same_speed or not same_time:
            bad.append((k, g, e))
    assert not bad, bad[:5]


def test_route_messages_round_trip(spark):
    t = dt.datetime(2026, 5, 9, 6, 30, 0, 250000, tzinfo=UTC)
    rows = readings(spark, [("J1_A ", t, 42, "31.50"), ("j2_b", t, 7, "9.99"), ("J3_C", t, 0, "10.00")])
    routed = ingest.route_messages(rows).collect()
    topics = sorted((r["id"], r["topic"]) for r in routed)
    assert topics == [(1, "traffic-raw"), (2, "traffic-critical"), (2, "traffic-raw"), (3, "traffic-raw")]
    for r in routed:
        body = json.loads(r["value"])
        assert set(body) == {"sensor_id", "timestamp", "vehicle_count", "avg_speed_kmh"}
        assert body["timestamp"] == "2026-05-09T06:30:00.250000+00:00"
    back = spark.createDataFrame(
        [(r["key"], bytearray(r["value"].encode()), r["topic"], 0, i, t) for i, r in enumerate(routed)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    decoded = {
        (r["sensor_id"], r["vehicle_count"], r["avg_speed"], r["event_time"].timestamp())
        for r in ingest.validated_readings(back).collect()
    }
    assert decoded == {
        ("J1_A ", 42, Decimal("31.50"), t.timestamp()),
        ("j2_b", 7, Decimal("9.99"), t.timestamp()),
        ("J3_C", 0, Decimal("10.00"), t.timestamp()),
    }


def test_alert_messages_fields(spark):
    from tests.builders import alerts

    t = dt.datetime(2026, 5, 9, 6, 30, 0, tzinfo=UTC)
    out = ingest.alert_messages(alerts(spark, [("J1", t, 90, "9.57")])).collect()
    assert out[0]["key"] is None
    body = json.loads(out[0]["value"])
    assert body == {"sensor_id": "J1", "event_time": "2026-05-09T06:30:00.000000+00:00", "vehicle_count": 90, "avg_speed": 9.57}


def test_only_one_strict_json_object_is_a_message(spark):
    """Made-up messages that a lenient parser would read."""
    good = message()
    broken = [good + b" x", good + good, good + b"," + good, good + b"] {}", good.replace(b'"', b"'"), b"\xff" + good, good[:-1] + b', "x": "\xff"}', b'{"avg_speed_kmh": NaN}', b"[]", b""]
    wrong = [message(sensor=5), message(sensor=True), message(sensor={"a": 1})]
    fine = [good, b" " + good + b"\n", message(more=[{"a": 1}]), message(ts="2026-05-09T06:30:00+05"), message(ts="2026-05-09T06:30:00.1234567891234Z")]
    table = raw(spark, broken + wrong + fine)
    reasons = [r.reason for r in ingest.conform_messages(table).orderBy("offset").collect()]
    assert reasons == [ingest.NOT_JSON] * len(broken) + [ingest.BAD_TYPE] * len(wrong) + [None] * len(fine)
    decoded = ingest.decode_messages(table).orderBy("offset").collect()
    assert all(r.sensor_id is r.vehicle_count is r.avg_speed is r.event_time is None for r in decoded[: len(broken)])


def test_an_offset_beyond_the_id_fails(spark):
    with pytest.raises(Exception, match="offset"):
        spark.range(1).select(ingest.message_id(F.lit(0), F.lit(1 << 42))).collect()


def test_only_three_strings_are_speeds(spark):
    # Made up: strings that other readers take for numbers.
    values = ["NaN", "Infinity", "-Infinity", "+INF", "INF", "-INF", "+Infinity", "31.5", "nan", "", True, [1], {"a": 1}, 31.5, 31, -1e-10, 1e30]
    out = ingest.decode_messages(raw(spark, [message(speed=v) for v in values])).orderBy("offset").collect()
    assert [str(r.avg_speed) for r in out] == ["nan", "inf", "-inf", *["None"] * 10, "31.5", "31.0", "-1e-10", "1e+30"]
    reasons = ingest.conform_messages(raw(spark, [message(speed="+INF"), message(speed="NaN"), message(speed=None)])).orderBy("offset").collect()
    assert [r.reason for r in reasons] == ["bad_type", "out_of_range", "missing_field"]
