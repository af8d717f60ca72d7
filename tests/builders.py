"""Small hand-built inputs for the tests.

All rows here are made up for the tests: sensor ids, times, counts and speeds
are chosen to sit on the boundaries the jobs must get right.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import RAW_TOPIC_SCHEMA

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=5, minutes=30))

READINGS_DDL = (
    "id bigint, sensor_id string, event_time timestamp, processing_time timestamp, "
    "vehicle_count int, avg_speed decimal(5,2), ingested_at timestamp"
)
ALERTS_DDL = (
    "id bigint, sensor_id string, event_time timestamp, vehicle_count int, avg_speed decimal(5,2), "
    "alert_type string, alerted_at timestamp"
)
WINDOWS_DDL = (
    "id bigint, sensor_id string, window_start timestamp, window_end timestamp, total_vehicle_count bigint, "
    "avg_speed_window decimal(5,2), congestion_index decimal(18,4), is_congested boolean, computed_at timestamp"
)


def local(y, mo, d, h=0, mi=0, s=0, us=0) -> dt.datetime:
    """A local (UTC+05:30) wall-clock time as an aware datetime."""
    return dt.datetime(y, mo, d, h, mi, s, us, tzinfo=LOCAL)


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (sensor_id, event_time, vehicle_count, speed); ids follow list order."""
    out = []
    for i, (sensor, t, count, speed) in enumerate(rows, start=1):
        out.append((i, sensor, t, t + dt.timedelta(seconds=5), count, Decimal(str(speed)).quantize(Decimal("0.01")), t))
    return spark.createDataFrame(out, READINGS_DDL)


def alerts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    out = []
    for i, (sensor, t, count, speed) in enumerate(rows, start=1):
        out.append(
            (i, sensor, t, count, Decimal(str(speed)).quantize(Decimal("0.01")), "SPEED_BELOW_10", t + dt.timedelta(seconds=3))
        )
    return spark.createDataFrame(out, ALERTS_DDL)


def message(sensor="J1_TEST", ts="2026-05-09T06:30:00.250000+00:00", count=42, speed=31.5, **extra) -> bytes:
    body = {"sensor_id": sensor, "timestamp": ts, "vehicle_count": count, "avg_speed_kmh": speed}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not _MISSING}).encode()


_MISSING = object()
MISSING = _MISSING


def raw(spark: SparkSession, values: list[bytes | None], partition: int = 0) -> DataFrame:
    """Raw-topic rows for the given message values, at offsets 0, 1, 2, ..."""
    t0 = dt.datetime(2026, 5, 9, 6, 30, 1, tzinfo=UTC)
    rows = [
        (b"J1_TEST", v, "traffic-raw", partition, i, t0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)
