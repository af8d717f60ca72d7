"""Schemas of the raw message topic, the wire message and the three stored tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _table(columns: str) -> T.StructType:
    """A schema from "name type" pairs; needs no session."""
    schema = T.StructType()
    for column in columns.split(", "):
        schema.add(*column.split(" "))
    return schema


# Columns a Kafka source delivers (the file stand-in has the same layout).
RAW_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The JSON message a sensor sends; field names as on the wire.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
    ]
)

# The same fields read as raw JSON text, to tell an absent or null field from a
# field of the wrong type.
MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in MESSAGE_SCHEMA.fields])

SENSOR_READINGS_COLUMNS = [
    "id",
    "sensor_id",
    "event_time",
    "processing_time",
    "vehicle_count",
    "avg_speed",
    "ingested_at",
]

CONGESTION_WINDOWS_COLUMNS = [
    "id",
    "sensor_id",
    "window_start",
    "window_end",
    "total_vehicle_count",
    "avg_speed_window",
    "congestion_index",
    "is_congested",
    "computed_at",
]

CRITICAL_ALERTS_COLUMNS = [
    "id",
    "sensor_id",
    "event_time",
    "vehicle_count",
    "avg_speed",
    "alert_type",
    "alerted_at",
]

# The reading log written by the streaming job and the batch backfill: stored
# reading columns plus the message coordinates that make every write idempotent,
# partitioned by the local day of event_time.
READING_LOG_SCHEMA = _table(
    "id long, partition integer, offset long, sensor_id string, event_time timestamp, processing_time timestamp, "
    "vehicle_count integer, avg_speed decimal(5,2), ingested_at timestamp, day date"
)
READING_LOG_COLUMNS = READING_LOG_SCHEMA.names[:-1]

ALERT_LOG_SCHEMA = _table(
    "id long, partition integer, offset long, sensor_id string, event_time timestamp, vehicle_count integer, "
    "avg_speed decimal(5,2), alert_type string, alerted_at timestamp, day date"
)
ALERT_LOG_COLUMNS = ALERT_LOG_SCHEMA.names[:-1]

QUARANTINE_SCHEMA = _table("partition integer, offset long, key binary, value binary, reason string")
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.names

# Partial results that the streams store per micro-batch.
LIVE_STATUS_SCHEMA = (
    "sensor_id string, event_time timestamp, ingested_at timestamp, partition int, offset bigint, vehicle_count int, avg_speed decimal(5,2)"
)
HOURLY_PROFILE_SCHEMA = "day date, hour int, sensor_id string, total_vehicles bigint, speed_sum decimal(25,2), n bigint"
LIVE_WINDOW_SCHEMA = "sensor_id string, window_start timestamp, live_vehicle_count bigint"

# Readings that came too late for their live window.
LATE_READING_SCHEMA = _table(
    "partition integer, offset long, sensor_id string, event_time timestamp, vehicle_count integer, avg_speed decimal(5,2), "
    "ingested_at timestamp, window_start timestamp"
)

# The window log: the columns of congestion_windows and the batch that stored the revision.
WINDOW_LOG_SCHEMA = _table(
    "id long, sensor_id string, window_start timestamp, window_end timestamp, total_vehicle_count long, "
    "avg_speed_window decimal(5,2), congestion_index decimal(18,4), is_congested boolean, computed_at timestamp, batch_id long"
)
