"""Decoding, validation and encoding of sensor messages.

A message is UTF-8 JSON ``{"sensor_id", "timestamp", "vehicle_count",
"avg_speed_kmh"}`` carried in the value of a Kafka record. Decoding follows the
streaming decoder: broken fields become null. Validation splits the topic into
readings that fit the stored columns and rejected messages with a reason, so a
bad message is quarantined instead of stopping the job. Everything here is a
projection: no shuffle, and the same functions serve batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import format_iso_utc
from roadpulse.functions.exact import half_away
from roadpulse.schemas import MESSAGE_TEXT_SCHEMA

# ISO-8601 date and time with optional seconds fraction and optional offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# Digits of a seconds fraction below the microsecond, which no stored time keeps.
BELOW_MICROSECOND = r"(\.\d{6})\d+"

# Reasons for rejecting a message, in the order the rules are checked.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
BAD_TIMESTAMP = "bad_timestamp"
OUT_OF_RANGE = "out_of_range"
ID_TOO_LONG = "id_too_long"

# Bits of a reading id taken by the offset; the partition fills the bits above.
OFFSET_BITS = 42


def parse_event_time(text: Column) -> Column:
    """Instant of an ISO-8601 timestamp; a timestamp without offset is UTC.

    Text that is not a date and time (``not-a-time``, ``03/31/2026 18:32``) gives
    null rather than an error.
    """
    with_zone = F.when(text.rlike(OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.regexp_replace(with_zone, BELOW_MICROSECOND, "$1").try_cast("timestamp"))


def message_id(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """Stable surrogate id of the message at ``(partition, offset)``.

    The same message gets the same id in every run, which is what makes stream
    replays and batch backfills idempotent. An offset of 2^42 or more has no id
    and fails the job, rather than share another message's.
    """
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    too_large = F.raise_error(F.lit(f"offset of {OFFSET_BITS} bits exceeded")).cast("long")
    return F.when(o >= F.lit(1 << OFFSET_BITS), too_large).otherwise(F.shiftleft(p.cast("long"), OFFSET_BITS) + o)


# A message is parsed as the only element of an array: text after the object, or
# a second object, then makes the array invalid or longer. Sensor id and speed are kept as
# sent, to tell strings from other values.
PARSE_SCHEMA = "array<struct<sensor_id: variant, timestamp: string, vehicle_count: int, avg_speed_kmh: variant>>"
# The only strings that stand for a speed.
SPEED_NAMES = ["NaN", "Infinity", "-Infinity"]
PARSE_OPTIONS = {"allowSingleQuotes": "false"}


def _parsed(raw: DataFrame) -> DataFrame:
    """The raw columns plus the message parsed once, as column ``_m``.

    ``_m`` is null when the value is null, not UTF-8, malformed or not one JSON
    object; otherwise its fields are null where absent, null or of the wrong type.
    It has the timestamp as sent and as ``event_time``, null if it is no date and time.

    The parse and the check are each produced by a one-row generator. A filter on a column derived
    from a projection is pushed below that projection with the expression
    copied into the condition; a filter on generator output cannot move below
    the generator, so filtering on the outcome (``reason IS NULL``) never
    parses a message twice, and neither does reading several of its fields.
    """
    text = F.col("value").cast("string")
    whole = F.concat(F.lit("["), text, F.lit("]"))
    parsed = raw.select(
        "partition",
        "offset",
        "key",
        "value",
        F.col("timestamp").alias("ingested_at"),
        F.inline(F.array(F.struct(F.from_json(whole, PARSE_SCHEMA, PARSE_OPTIONS).alias("_p")))),
    )
    p = F.col("_p")[0]
    # Two things pass the parse: a text that itself closes the array, which hides what
    # follows, and a bare NaN or Infinity. As the field of an object neither does.
    suspect = text.rlike(r"\}\s*\]|NaN|INF|Infinity")
    hidden_fault = suspect & F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNull()
    speed, kind = p["avg_speed_kmh"], F.schema_of_variant(p["avg_speed_kmh"])
    is_speed = F.when(kind == "STRING", speed.cast("string").isin(SPEED_NAMES)).otherwise(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"))
    message = F.struct(
        F.when(F.schema_of_variant(p["sensor_id"]) == "STRING", p["sensor_id"].cast("string")).alias("sensor_id"),
        p["timestamp"].alias("timestamp"),
        parse_event_time(p["timestamp"]).alias("event_time"),
        p["vehicle_count"].alias("vehicle_count"),
        F.when(is_speed, speed.cast("double")).alias("avg_speed_kmh"),
    )
    well_formed = F.is_valid_utf8(text) & (F.size("_p") == 1) & p.isNotNull() & ~hidden_fault
    checked = F.inline(F.array(F.struct(F.when(well_formed, message).alias("_m"))))
    return parsed.select("partition", "offset", "key", "value", "ingested_at", checked)


def decode_messages(raw: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Every message as a reading; broken fields are null, nothing is dropped.

    A value that is null, malformed or not a JSON object gives a reading whose
    four fields are all null.
    """
    m = F.col("_m")
    now = processing_time if processing_time is not None else F.current_timestamp()
    return _parsed(raw).select(
        "partition",
        "offset",
        m["sensor_id"].alias("sensor_id"),
        m["vehicle_count"].alias("vehicle_count"),
        m["avg_speed_kmh"].alias("avg_speed"),
        m["event_time"].alias("event_time"),
        now.alias("processing_time"),
        "ingested_at",
    )


def conform_messages(raw: DataFrame) -> DataFrame:
    """Check every message against the stored reading columns.

    Returns the message coordinates, key and value, the conformed fields and
    ``reason``: null for an accepted message, else the first rule it breaks.
    ``speed`` is the speed as sent (unrounded double), ``avg_speed`` the stored
    2-place value.
    """
    m = F.col("_m")
    text = F.col("value").cast("string")
    some_null = (
        m["sensor_id"].isNull() | m["timestamp"].isNull() | m["vehicle_count"].isNull() | m["avg_speed_kmh"].isNull()
    )
    fields = _parsed(raw).select(
        "partition",
        "offset",
        "key",
        "value",
        "ingested_at",
        m.isNull().alias("_not_json"),
        # The untyped parse only runs for the rare message with a null typed field.
        F.when(m.isNotNull() & some_null, F.from_json(text, MESSAGE_TEXT_SCHEMA)).alias("_t"),
        m["sensor_id"].alias("sensor_id"),
        m["event_time"].alias("event_time"),
        m["vehicle_count"].alias("vehicle_count"),
        m["avg_speed_kmh"].alias("speed"),
        half_away(m["avg_speed_kmh"], config.SPEED_TYPE).alias("avg_speed"),
    )
    t = F.col("_t")
    missing = t.isNotNull() & (
        t["sensor_id"].isNull() | t["timestamp"].isNull() | t["vehicle_count"].isNull() | t["avg_speed_kmh"].isNull()
    )
    speed = F.col("speed")
    reason = (
        F.when(F.col("_not_json"), F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("sensor_id").isNull() | F.col("vehicle_count").isNull() | speed.isNull(), F.lit(BAD_TYPE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.isnan(speed) | F.col("avg_speed").isNull(), F.lit(OUT_OF_RANGE))
        .when(F.char_length(F.col("sensor_id")) > config.MAX_SENSOR_ID_CHARS, F.lit(ID_TOO_LONG))
    )
    return fields.select(
        "partition",
        "offset",
        "key",
        "value",
        "sensor_id",
        "event_time",
        "vehicle_count",
        "speed",
        "avg_speed",
        "ingested_at",
        reason.alias("reason"),
    )


def accepted(conformed: DataFrame) -> DataFrame:
    """Messages that become stored readings."""
    return conformed.where(F.col("reason").isNull())


def rejected(conformed: DataFrame) -> DataFrame:
    """Quarantined messages: coordinates, bytes as read and the reason."""
    return conformed.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def validated_readings(raw: DataFrame) -> DataFrame:
    """Accepted messages conformed to the stored reading columns."""
    return accepted(conform_messages(raw)).select(
        "partition", "offset", "sensor_id", "event_time", "vehicle_count", "avg_speed", "ingested_at"
    )


def rejected_readings(raw: DataFrame) -> DataFrame:
    return rejected(conform_messages(raw))


def to_reading_log(accepted_rows: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Accepted messages as reading-log rows, with the stable message id."""
    now = processing_time if processing_time is not None else F.current_timestamp()
    return accepted_rows.select(
        message_id().alias("id"),
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        now.alias("processing_time"),
        "vehicle_count",
        "avg_speed",
        "ingested_at",
    )


def reading_message(sensor_id: Column, event_time: Column, vehicle_count: Column, speed: Column) -> Column:
    """The wire JSON of one reading: UTC timestamp with all six fraction digits."""
    return F.to_json(
        F.named_struct(
            F.lit("sensor_id"),
            sensor_id,
            F.lit("timestamp"),
            format_iso_utc(event_time),
            F.lit("vehicle_count"),
            vehicle_count,
            F.lit("avg_speed_kmh"),
            speed,
        )
    )


def route_messages(readings: DataFrame) -> DataFrame:
    """Readings as keyed messages: all to the raw topic, slow ones also to the critical topic."""
    topics = F.when(
        F.col("avg_speed") < F.lit(config.CRITICAL_BELOW_KMH),
        F.array(F.lit(config.RAW_TOPIC), F.lit(config.CRITICAL_TOPIC)),
    ).otherwise(F.array(F.lit(config.RAW_TOPIC)))
    return readings.select(
        "id",
        F.explode(topics).alias("topic"),
        F.encode(F.col("sensor_id"), "UTF-8").alias("key"),
        reading_message(F.col("sensor_id"), F.col("event_time"), F.col("vehicle_count"), F.col("avg_speed")).alias(
            "value"
        ),
    )


def alert_message(sensor_id: Column, event_time: Column, vehicle_count: Column, speed: Column) -> Column:
    """The JSON of one alert, under the decoded field names."""
    return F.to_json(
        F.named_struct(
            F.lit("sensor_id"),
            sensor_id,
            F.lit("event_time"),
            format_iso_utc(event_time),
            F.lit("vehicle_count"),
            vehicle_count,
            F.lit("avg_speed"),
            speed,
        )
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Stored alerts as unkeyed messages for the critical topic."""
    return alerts.select(
        "id",
        F.lit(None).cast("binary").alias("key"),
        alert_message(F.col("sensor_id"), F.col("event_time"), F.col("vehicle_count"), F.col("avg_speed")).alias(
            "value"
        ),
    )
