"""What follows what, per sensor: sudden speed drops and congestion episodes.

A ranking window per sensor would bring all rows of a busy sensor into one task.
Here each sensor's rows are cut into spans of time that are worked on separately;
what a span needs from the ones before it comes from a summary with a row or two
per sensor and span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from roadpulse.operators.alerts import dedup_readings
from roadpulse.operators.congestion import latest_window_revisions
from roadpulse.operators.latest import latest_by


def _span(ts: str, micros: int) -> Column:
    """Number of the time span of ``micros`` that ``ts`` lies in, counted from the epoch."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(micros))) / F.lit(micros)).cast("long")


def with_previous_reading(readings: DataFrame, values: list[str], span_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``readings`` with ``previous``: ``values`` of the sensor's reading before it by (event_time, id), else null.

    Inside a span of time the reading before is the row before; a span's first
    reading takes the last one of the sensor's span before, from a table with one
    row per sensor and span.
    """
    cut = readings.withColumn("span", _span("event_time", span_micros))
    inside = Window.partitionBy("sensor_id", "span").orderBy("event_time", "id")
    last = latest_by(cut, ["sensor_id", "span"], "event_time", "id", [v for v in values if v not in ("event_time", "id")])
    before = F.lag(F.struct(*values)).over(Window.partitionBy("sensor_id").orderBy("span"))
    carried = last.select("sensor_id", "span", before.alias("carried")).where("carried is not null")
    joined = cut.withColumn("row_before", F.lag(F.struct(*values)).over(inside)).join(carried, ["sensor_id", "span"], "left")
    return joined.withColumn("previous", F.coalesce("row_before", "carried")).drop("span", "row_before", "carried")


def sudden_speed_drops(readings: DataFrame) -> DataFrame:
    """Readings below the alert limit whose sensor's previous reading was not: one row per beginning jam.

    Copies of a reading count once. A sensor's first reading is no drop.
    """
    limit = F.lit(config.CRITICAL_BELOW_KMH)
    rows = with_previous_reading(dedup_readings(readings), ["event_time", "avg_speed"])
    drops = rows.where((F.col("avg_speed") < limit) & (F.col("previous.avg_speed") >= limit))
    return drops.select(
        "id", "sensor_id", "event_time", "vehicle_count", "avg_speed",
        F.col("previous.event_time").alias("previous_event_time"), F.col("previous.avg_speed").alias("previous_speed"),
    )


def _joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Runs of which one starts when the one before it ends become one run."""
    order = Window.partitionBy(*within).orderBy("episode_start")
    goes_on = F.col("episode_start").eqNullSafe(F.lag("episode_end").over(order))
    numbered = runs.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(order))
    joined = numbered.groupBy(*within, "run").agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"),
        F.sum("total_vehicles").alias("total_vehicles"),
        F.max("max_congestion_index").alias("max_congestion_index"),
    )
    return joined.drop("run")


def congestion_episodes(windows: DataFrame, window_minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Each sensor's unbroken runs of congested windows (latest revisions), with their volume and worst index.

    Runs are first joined within each day. Only those at a day's edges can go on in
    the next, so joining across days sees at most two runs per sensor and day.
    """
    congested = latest_window_revisions(windows).where("is_congested").select(
        "sensor_id",
        _span("window_start", MICROS_PER_DAY).alias("span"),
        F.col("window_start").alias("episode_start"),
        F.col("window_end").alias("episode_end"),
        F.lit(1).cast("long").alias("windows"),
        F.col("total_vehicle_count").alias("total_vehicles"),
        F.col("congestion_index").alias("max_congestion_index"),
    )
    daily = _joined_runs(congested, ["sensor_id", "span"])
    starts = F.unix_micros("episode_start") - F.col("span") * MICROS_PER_DAY < window_minutes * MICROS_PER_MINUTE
    at_edge = starts | (F.unix_micros("episode_end") >= (F.col("span") + 1) * MICROS_PER_DAY)
    across = _joined_runs(daily.where(at_edge).drop("span"), ["sensor_id"])
    return across.unionByName(daily.where(~at_edge).drop("span"))
