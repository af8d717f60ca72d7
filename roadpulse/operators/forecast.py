"""Forecasts of hourly traffic volume, for planning police deployment a day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import as_date, local_day, local_hour, local_midnight
from roadpulse.operators.analytics import HOURS

# How much of a forecast may come from the hourly profile that all sensors share.
SHARED_WEIGHTS = [i / 10 for i in range(11)]


def _forecast(weight: float) -> Column:
    return F.lit(1 - weight) * F.col("own") + F.lit(weight) * F.col("shared")


def _squared_error(weight: float, days: int) -> Column:
    """Error over all past days if each is forecast from the others, from the sums over these days."""
    rest = (1 - weight) / (days - 1)
    scale, offset = F.lit(1 + rest), F.lit(rest) * F.col("total") + F.lit(weight) * F.col("shared")
    return scale * scale * F.col("squares") - 2 * scale * offset * F.col("total") + days * offset * offset


def volume_forecast(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """Expected vehicles per sensor and local hour of ``day``, from readings before its midnight only.

    Two means over all past days (silent ones count as zero) are mixed: the
    sensor's own volume in that hour, which is noisy, and its daily volume spread
    like that of all sensors together, which is steady but ignores what is special
    about the place. The mix is the one that would have forecast the past days best.
    Every sensor with a past reading gets 24 rows. Only sums per sensor and hour are
    kept, so a busy sensor is reduced before the shuffle.
    """
    past = readings.where(F.col("event_time") < F.lit(local_midnight(day, tz)))
    daily = past.groupBy("sensor_id", local_hour("event_time", tz).alias("hour"), local_day("event_time", tz).alias("day")).agg(
        F.sum("vehicle_count").cast("double").alias("v")
    )
    first = past.agg(F.min("event_time").alias("t")).select(local_day("t", tz)).first()[0]
    days = (as_date(day) - first).days if first else 1
    sums = daily.groupBy("sensor_id", "hour").agg(F.sum("v").alias("total"), F.sum(F.col("v") * F.col("v")).alias("squares"))
    by_hour = sums.groupBy("hour").agg(F.sum("total").alias("volume"))
    # 24 rows at most.
    shares = by_hour.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("hour", "volume"))).alias("volumes"), F.sum("volume").alias("all"))
    volumes, everything = shares.first() or ({}, 0)
    share = F.create_map(*[F.lit(x) for h in range(HOURS) for x in (h, (volumes or {}).get(h, 0.0) / (everything or 1.0))])
    hours = sums.groupBy("sensor_id").agg(
        F.sum("total").alias("volume"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("total", "squares")))).alias("sums")
    )
    grid = hours.select("sensor_id", "volume", "sums", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    known = F.try_element_at("sums", F.col("hour"))
    rows = grid.select(
        "sensor_id", "hour",
        F.coalesce(known["total"], F.lit(0.0)).alias("total"), F.coalesce(known["squares"], F.lit(0.0)).alias("squares"),
        (F.col("volume") / days * share[F.col("hour")]).alias("shared"),
    ).withColumn("own", F.col("total") / days)
    weight = 0.0
    if days > 1:
        errors = rows.agg(*[F.sum(_squared_error(w, days)) for w in SHARED_WEIGHTS]).first()
        weight = min(zip(errors, SHARED_WEIGHTS))[1] if errors[0] is not None else 0.0
    return rows.select("sensor_id", "hour", F.greatest(_forecast(weight), F.lit(0.0)).alias("expected_vehicles"))
