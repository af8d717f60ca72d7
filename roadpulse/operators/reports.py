"""Operational reports over the stored logs: lateness, write delays, daily summaries.

All are aggregations keyed by sensor and/or local day with map-side partial
aggregation. The one order statistic, the exact median alert latency, uses the
range-sorted numbering of ``roadpulse.operators.ordinal`` instead of collecting a
day's values into one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import MICROS_PER_MINUTE, MICROS_PER_SECOND, local_day, micros_between
from roadpulse.functions.exact import round_ratio, unscaled
from roadpulse.operators.ordinal import exact_median

SECONDS = float(MICROS_PER_SECOND)


def late_readings_report(
    readings: DataFrame, tz: str = config.ZONE, watermark_minutes: int = config.WATERMARK_MINUTES
) -> DataFrame:
    """Per sensor and local day: readings later than the watermark or ahead of the broker clock."""
    delay = micros_between("ingested_at", "event_time")
    return readings.groupBy("sensor_id", local_day("event_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > F.lit(watermark_minutes * MICROS_PER_MINUTE), F.lit(1))).alias("late_readings"),
        F.count(F.when(delay < 0, F.lit(1))).alias("future_readings"),
        (F.max(delay) / F.lit(SECONDS)).alias("max_delay_seconds"),
    )


def alert_latency_report(alerts: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """Per local day: alert count and min, exact median, mean and max of storage latency (s)."""
    rows = alerts.select(
        local_day("event_time", tz).alias("day"),
        micros_between("alerted_at", "event_time").alias("latency_us"),
        "id",
    )
    stats = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("alerts"),
        (F.min("latency_us") / F.lit(SECONDS)).alias("min_latency_s"),
        (F.sum("latency_us").cast("double") / F.count(F.lit(1)) / F.lit(SECONDS)).alias("mean_latency_s"),
        (F.max("latency_us") / F.lit(SECONDS)).alias("max_latency_s"),
    )
    median = exact_median(rows, "day", "latency_us", "id").select(
        "day", (F.col("median") / F.lit(SECONDS)).alias("median_latency_s")
    )
    return stats.join(median, on="day", how="left").select(
        "day", "alerts", "min_latency_s", "median_latency_s", "mean_latency_s", "max_latency_s"
    )


def window_write_delay_report(
    windows: DataFrame, tz: str = config.ZONE, watermark_minutes: int = config.WATERMARK_MINUTES
) -> DataFrame:
    """Per local day of window_start: how long after a window closed its revisions were stored."""
    delay = micros_between("computed_at", "window_end")
    return windows.groupBy(local_day("window_start", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(delay < 0, F.lit(1))).alias("open_revisions"),
        F.count(F.when(delay > F.lit(watermark_minutes * MICROS_PER_MINUTE), F.lit(1))).alias("late_revisions"),
        (F.min(delay) / F.lit(SECONDS)).alias("min_delay_s"),
        (F.sum(delay).cast("double") / F.count(F.lit(1)) / F.lit(SECONDS)).alias("mean_delay_s"),
        (F.max(delay) / F.lit(SECONDS)).alias("max_delay_s"),
    )


def sensor_daily_summary(readings: DataFrame, alerts: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """Per sensor and local day: readings, volume, 2-place mean speed and alerts.

    Readings and alerts are stacked and aggregated once, which needs one shuffle
    and no join; each side contributes zeros to the other's measures.
    """
    r = readings.select(
        "sensor_id",
        local_day("event_time", tz).alias("day"),
        F.lit(1).alias("is_reading"),
        F.col("vehicle_count").cast("long").alias("vehicles"),
        unscaled("avg_speed", 2).alias("speed_units"),
        F.lit(0).alias("is_alert"),
    )
    a = alerts.select(
        "sensor_id",
        local_day("event_time", tz).alias("day"),
        F.lit(0).alias("is_reading"),
        F.lit(0).cast("long").alias("vehicles"),
        F.lit(None).cast("long").alias("speed_units"),
        F.lit(1).alias("is_alert"),
    )
    sums = r.unionByName(a).groupBy("sensor_id", "day").agg(
        F.sum("is_reading").cast("long").alias("readings"),
        F.sum("vehicles").cast("long").alias("total_vehicles"),
        F.sum("speed_units").alias("speed_units"),
        F.sum("is_alert").cast("long").alias("alerts"),
    )
    return sums.select(
        "sensor_id",
        "day",
        "readings",
        "total_vehicles",
        F.when(
            F.col("readings") > 0,
            round_ratio(F.col("speed_units"), F.col("readings") * F.lit(100), 2, config.SPEED_TYPE),
        ).alias("avg_speed"),
        "alerts",
    )


def distinct_sensors_approx(readings: DataFrame, tz: str = config.ZONE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per local day with HyperLogLog++ sketches.

    Sketches merge map-side, so the cost is one small state per day and task at
    any scale; ``rsd`` 0.01 keeps the estimate well within 5%.
    """
    return readings.groupBy(local_day("event_time", tz).alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors_estimate")
    )
