"""Critical alerts and duplicate removal in the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.exact import round_ratio, unscaled


def critical_alerts_from_messages(accepted_rows: DataFrame) -> DataFrame:
    """One alert per accepted message whose speed as sent is strictly below the limit.

    The test is on the unrounded speed, so 9.996 alerts (and is stored as 10.00)
    while 10 does not. No debouncing: a message sent twice alerts twice.
    """
    return accepted_rows.where(F.col("speed") < F.lit(float(config.CRITICAL_BELOW_KMH))).select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "vehicle_count",
        "avg_speed",
        F.lit(config.ALERT_TYPE).alias("alert_type"),
    )


def alerts_from_reading_log(readings: DataFrame) -> DataFrame:
    """Alerts rebuilt from stored readings, where only the 2-place speed is known."""
    return readings.where(F.col("avg_speed") < F.lit(config.CRITICAL_BELOW_KMH)).select(
        "id",
        "sensor_id",
        "event_time",
        "vehicle_count",
        "avg_speed",
        F.lit(config.ALERT_TYPE).alias("alert_type"),
    )


COPY_KEY = ["sensor_id", "event_time", "vehicle_count", "avg_speed"]


def _keep_first_copy(rows: DataFrame, carried: list[str]) -> DataFrame:
    """One row per copy group: the smallest id, with that row's other columns.

    ``min_by`` keeps the aggregation buffer fixed-width, so it runs as a hash
    aggregation with a map-side partial step: a group of copies is cut to one
    row per task before the shuffle, however large it is.
    """
    agg = rows.groupBy(*COPY_KEY).agg(
        F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in carried]
    )
    return agg


def dedup_readings(readings: DataFrame) -> DataFrame:
    """The reading log without replayed or resent copies of a reading."""
    kept = _keep_first_copy(readings, ["processing_time", "ingested_at"])
    return kept.select(
        "id", "sensor_id", "event_time", "processing_time", "vehicle_count", "avg_speed", "ingested_at"
    )


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """The alert log without replayed copies of an alert."""
    kept = _keep_first_copy(alerts, ["alert_type", "alerted_at"])
    return kept.select("id", "sensor_id", "event_time", "vehicle_count", "avg_speed", "alert_type", "alerted_at")


def alert_bursts(alerts: DataFrame, min_alerts: int = 2, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Five-minute windows in which a sensor raised at least ``min_alerts`` alerts.

    A burst of slow readings marks a jam forming rather than a single slow
    vehicle. Replayed copies are counted once (same sensor, time, count and
    speed). Columns: sensor, window, alerts, lowest and mean 2-place speed.
    """
    from roadpulse.operators.congestion import window_start

    distinct = dedup_alerts(alerts)
    grouped = distinct.groupBy("sensor_id", window_start(F.col("event_time"), minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("avg_speed").alias("min_speed"),
        F.sum(unscaled("avg_speed", 2)).alias("speed_units"),
    )
    return grouped.where(F.col("alerts") >= min_alerts).select(
        "sensor_id",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "alerts",
        "min_speed",
        round_ratio(F.col("speed_units"), F.col("alerts") * F.lit(100), 2, config.SPEED_TYPE).alias("mean_speed"),
    )
