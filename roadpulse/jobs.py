"""Batch jobs over the stored tables.

Each job takes a session and the folder holding the tables
(``traffic_raw``, ``sensor_readings``, ``congestion_windows``,
``critical_alerts``, each ``<name>.parquet``) and returns a lazy DataFrame.

Day-scoped jobs take ``day``, a local date. When it is not given, the day is
the session setting ``roadpulse.day`` or else the reading log's "today": the
local day of the newest broker time it holds, which is what the live dashboard
shows for a log being replayed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import as_date, local_day
from roadpulse.operators import alerts as alert_ops
from roadpulse.operators import analytics, audit, congestion, forecast, ingest, reports, sequences
from roadpulse.operators.latest import order_key
from roadpulse.sources import tables

DAY_SETTING = "roadpulse.day"
SENSOR_SETTING = "roadpulse.sensor"


def current_day(spark: SparkSession, log: DataFrame, time_col: str, tz: str = config.ZONE) -> dt.date:
    """The configured day, else the local day of the newest ``time_col`` in ``log``."""
    configured = spark.conf.get(DAY_SETTING, None)
    if configured:
        return as_date(configured)
    latest = log.agg(F.max(local_day(time_col, tz)).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("the log is empty; pass day explicitly")
    return latest


def readings_day(spark: SparkSession, base: str, day, tz: str = config.ZONE) -> dt.date:
    """``day`` as a date, or the reading log's current local day when it is None."""
    if day is not None:
        return as_date(day)
    return current_day(spark, tables.sensor_readings(spark, base), "ingested_at", tz)


def alerts_day(spark: SparkSession, base: str, day, tz: str = config.ZONE) -> dt.date:
    """``day`` as a date, or the alert log's current local day when it is None."""
    if day is not None:
        return as_date(day)
    return current_day(spark, tables.critical_alerts(spark, base), "alerted_at", tz)


# Dashboard -----------------------------------------------------------------


def live_status(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's latest stored reading, with slow flag and display label."""
    return analytics.live_status(tables.sensor_readings(spark, base))


def recent_alerts(spark: SparkSession, base: str, k: int = config.RECENT_ALERTS) -> DataFrame:
    """The alert feed: the ``k`` newest alerts over all history."""
    return analytics.recent_alerts(tables.critical_alerts(spark, base), k)


def active_sensors(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """Sensors with at least one reading on the local day (exact ids; case and spaces count)."""
    d = readings_day(spark, base, day, tz)
    return analytics.active_sensors(tables.sensor_readings(spark, base), d, tz)


def alert_counts(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """Critical alerts per sensor on the local day, replayed copies included."""
    d = alerts_day(spark, base, day, tz)
    return analytics.alert_counts(tables.critical_alerts(spark, base), d, tz)


def hourly_profile(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """Vehicle volume and unrounded mean speed per local hour and sensor for the local day."""
    d = readings_day(spark, base, day, tz)
    return analytics.hourly_profile(tables.sensor_readings(spark, base), d, tz)


def hourly_profile_open_ended(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """The hourly profile of everything from local midnight of the day on, as the live dashboard filters."""
    d = readings_day(spark, base, day, tz)
    return analytics.hourly_profile_open_ended(tables.sensor_readings(spark, base), d, tz)


def hourly_profile_all_days(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Volume and mean speed per local day, hour and sensor over the whole reading log."""
    return analytics.hourly_profile_all_days(tables.sensor_readings(spark, base), tz)


def hourly_grid(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """24 rows per sensor active on the local day, with zero volume for silent hours."""
    d = readings_day(spark, base, day, tz)
    return analytics.hourly_grid(tables.sensor_readings(spark, base), d, tz)


def hourly_series(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """One 24-value hour-ordered volume series per sensor active on the local day, for charting."""
    d = readings_day(spark, base, day, tz)
    return analytics.hourly_series(tables.sensor_readings(spark, base), d, tz)


def default_sensor(spark: SparkSession, readings: DataFrame) -> str:
    """The configured sensor, else the sensor of the newest stored reading."""
    configured = spark.conf.get(SENSOR_SETTING, None)
    if configured is not None:
        return configured
    key = order_key(F.col("ingested_at"), F.col("id"))
    sensor = readings.agg(F.max_by("sensor_id", key).alias("s")).first()["s"]
    if sensor is None:
        raise ValueError("the reading log is empty; pass sensor explicitly")
    return sensor


def hourly_series_selected(
    spark: SparkSession, base: str, day=None, sensor: str | None = None, tz: str = config.ZONE
) -> DataFrame:
    """The 24-hour series of one sensor on the local day; zeros when it has no readings."""
    readings = tables.sensor_readings(spark, base)
    d = readings_day(spark, base, day, tz)
    s = sensor if sensor is not None else default_sensor(spark, readings)
    return analytics.hourly_series_selected(readings, d, s, tz)


def peak_hours(spark: SparkSession, base: str, day=None, tz: str = config.ZONE) -> DataFrame:
    """Each sensor's busiest local hour on the day, with its volume and 1-place mean speed."""
    d = readings_day(spark, base, day, tz)
    return analytics.peak_hours(tables.sensor_readings(spark, base), d, tz)


def deployment_ranking(
    spark: SparkSession,
    base: str,
    day=None,
    tz: str = config.ZONE,
    threshold: Decimal = config.DEPLOY_AT_LEAST,
) -> DataFrame:
    """Junctions ranked for police deployment on the local day by peak-hour volume over speed, weighted by alerts."""
    d = readings_day(spark, base, day, tz)
    return analytics.deployment_ranking(
        tables.sensor_readings(spark, base), tables.critical_alerts(spark, base), d, tz, threshold
    )


def deployment_ranking_open_ended(
    spark: SparkSession,
    base: str,
    day=None,
    tz: str = config.ZONE,
    threshold: Decimal = config.DEPLOY_AT_LEAST,
) -> DataFrame:
    """The deployment ranking over everything from local midnight of the day on (the live dashboard's filter)."""
    d = readings_day(spark, base, day, tz)
    return analytics.deployment_ranking(
        tables.sensor_readings(spark, base), tables.critical_alerts(spark, base), d, tz, threshold, open_ended=True
    )


def deployment_ranking_daily(
    spark: SparkSession, base: str, threshold: Decimal = config.DEPLOY_AT_LEAST, tz: str = config.ZONE
) -> DataFrame:
    """The deployment ranking for every local day with readings, with a configurable deploy threshold."""
    return analytics.deployment_ranking_daily(
        tables.sensor_readings(spark, base), tables.critical_alerts(spark, base), tz, threshold
    )


# The day that the forecast is for by default: the last one in the stored tables.
FORECAST_DAY = "2026-04-04"


def volume_forecast(spark: SparkSession, base: str, day=FORECAST_DAY, tz: str = config.ZONE) -> DataFrame:
    """Expected vehicles per sensor and hour of a coming local day, from the readings before it."""
    return forecast.volume_forecast(tables.sensor_readings(spark, base), day, tz)


def deployment_bias_audit(spark: SparkSession, base: str, threshold: Decimal = config.DEPLOY_AT_LEAST, tz: str = config.ZONE) -> DataFrame:
    """How often each junction is flagged for police although its traffic is no slower than usual there."""
    return analytics.deployment_bias_audit(deployment_ranking_daily(spark, base, threshold, tz))


# Messages ------------------------------------------------------------------


def decode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every raw message decoded as the streaming decoder does; broken fields are null."""
    return ingest.decode_messages(tables.raw_messages(spark, base))


def validated_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages that fit the stored reading columns, conformed (speed rounded to 2 places)."""
    return ingest.validated_readings(tables.raw_messages(spark, base))


def critical_alerts_batch(spark: SparkSession, base: str) -> DataFrame:
    """Alerts recomputed from the raw topic, tested on the unrounded speed."""
    conformed = ingest.conform_messages(tables.raw_messages(spark, base))
    return alert_ops.critical_alerts_from_messages(ingest.accepted(conformed))


def alerts_from_reading_log(spark: SparkSession, base: str) -> DataFrame:
    """Alerts rebuilt from stored readings whose 2-place speed is below 10.00."""
    return alert_ops.alerts_from_reading_log(tables.sensor_readings(spark, base))


# Windows -------------------------------------------------------------------


def congestion_windows_batch(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute congestion windows recomputed from every stored reading."""
    return congestion.congestion_windows_from_readings(tables.sensor_readings(spark, base))


def congestion_windows_clamped(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute congestion windows with the index clamped at zero."""
    return congestion.congestion_windows_from_readings(tables.sensor_readings(spark, base), clamp=True)


def congestion_windows_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """Complete five-minute windows of the raw topic, from the speeds as sent, with no watermark."""
    conformed = ingest.conform_messages(tables.raw_messages(spark, base))
    return congestion.congestion_windows_from_messages(ingest.accepted(conformed))


def latest_window_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The stored window revision log reduced to each window's latest revision."""
    return congestion.latest_window_revisions(tables.congestion_windows(spark, base))


def daily_congestion_summary(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Per sensor and local day: windows, congested windows, volume and worst index, over latest revisions."""
    return congestion.daily_congestion_summary(tables.congestion_windows(spark, base), tz)


def window_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each window's latest stored revision against the window recomputed from the reading log."""
    return congestion.window_reconciliation(
        tables.congestion_windows(spark, base), tables.sensor_readings(spark, base)
    )


def congestion_hotspots(spark: SparkSession, base: str, k: int = 10, tz: str = config.ZONE) -> DataFrame:
    """Per local day, the ``k`` most congested stored windows (latest revisions)."""
    return congestion.congestion_hotspots(tables.congestion_windows(spark, base), k, tz)


def alert_bursts(spark: SparkSession, base: str, min_alerts: int = 2) -> DataFrame:
    """Five-minute windows in which a sensor raised at least ``min_alerts`` distinct alerts."""
    return alert_ops.alert_bursts(tables.critical_alerts(spark, base), min_alerts)


def congestion_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Traffic jams: each sensor's unbroken runs of congested windows, with volume and worst index."""
    return sequences.congestion_episodes(tables.congestion_windows(spark, base))


def sudden_speed_drops(spark: SparkSession, base: str) -> DataFrame:
    """Moments when a sensor's speed fell below the alert limit since its previous reading."""
    return sequences.sudden_speed_drops(tables.sensor_readings(spark, base))


# Log hygiene and reports ---------------------------------------------------


def log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Archived messages against the reading and alert logs: what was lost, stored too often or stored without a message."""
    sent = ingest.accepted(ingest.conform_messages(tables.read_table(spark, base, tables.TRAFFIC_ARCHIVE)))
    return audit.log_audit(sent, tables.sensor_readings(spark, base), tables.critical_alerts(spark, base))


def dedup_readings(spark: SparkSession, base: str) -> DataFrame:
    """The reading log without replayed or resent copies (first id of each copy group kept)."""
    return alert_ops.dedup_readings(tables.sensor_readings(spark, base))


def dedup_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alert log without replayed copies (first id of each copy group kept)."""
    return alert_ops.dedup_alerts(tables.critical_alerts(spark, base))


def sensor_daily_summary(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Per sensor and local day: readings, volume, 2-place mean speed and alerts."""
    return reports.sensor_daily_summary(tables.sensor_readings(spark, base), tables.critical_alerts(spark, base), tz)


def late_readings_report(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Per sensor and local day: readings later than the watermark or ahead of the broker clock."""
    return reports.late_readings_report(tables.sensor_readings(spark, base), tz)


def alert_latency_report(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Per local day: count and min, exact median, mean and max of alert storage latency in seconds."""
    return reports.alert_latency_report(tables.critical_alerts(spark, base), tz)


def window_write_delay_report(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Per local day: window revisions stored while open or after the watermark, and delay statistics."""
    return reports.window_write_delay_report(tables.congestion_windows(spark, base), tz)


def distinct_sensors_approx(spark: SparkSession, base: str, tz: str = config.ZONE) -> DataFrame:
    """Approximate distinct reporting sensors per local day (HyperLogLog++, within 5%)."""
    return reports.distinct_sensors_approx(tables.sensor_readings(spark, base), tz)
