"""Dashboard analytics over the stored reading and alert logs.

Live status, the hourly profile and its 24-hour series, peak hours and the
deployment ranking. Design points, all for scale:

* Day filters are constant ranges on ``event_time`` and reach the Parquet scan.
* Every per-sensor result is a hash aggregation with map-side partial
  aggregation, so a sensor that carries a third of the rows is reduced to one
  row per task before the shuffle; nothing groups raw rows into one task.
* The 24-hour series is built with 24 conditional sums in one aggregation, not
  a sensor x hour grid join.
* Means, scores and indexes are exact integer ratios rounded once (see
  ``roadpulse.functions.exact``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import local_day, local_hour, rows_of_day
from roadpulse.functions.exact import round_ratio, unscaled
from roadpulse.operators.latest import latest_by

HOURS = 24
SPEED_SCALE = 2  # stored speeds are decimal(5,2)


def junction_label(sensor_id: Column) -> Column:
    """The live view's label: the first uppercase ``J`` becomes ``Junction ``."""
    return F.regexp_replace(sensor_id, r"^([^J]*)J", "$1Junction ")


def mean_of_speeds(total_units: Column, n: Column) -> Column:
    """Unrounded mean speed as a double from the exact sum in hundredths."""
    return total_units.cast("double") / (n.cast("double") * F.lit(float(10**SPEED_SCALE)))


def status_columns() -> list[Column]:
    """The live view's columns from a sensor's latest reading."""
    return [
        F.col("sensor_id"),
        F.col("event_time"),
        F.col("vehicle_count"),
        F.col("avg_speed"),
        (F.col("avg_speed") < F.lit(config.SLOW_BELOW_KMH)).alias("is_slow"),
        junction_label(F.col("sensor_id")).alias("label"),
    ]


def live_status(readings: DataFrame) -> DataFrame:
    """Each sensor's latest reading over all history: greatest event_time, then greatest id."""
    latest = latest_by(readings, ["sensor_id"], "event_time", "id", ["vehicle_count", "avg_speed"])
    return latest.select(*status_columns())


def hourly_sums(readings: DataFrame, tz: str, by_day: bool = False) -> DataFrame:
    """Per (local day,) local hour and sensor: total vehicles, speed sum in hundredths, rows."""
    keys = [local_hour("event_time", tz).alias("hour"), F.col("sensor_id")]
    if by_day:
        keys.insert(0, local_day("event_time", tz).alias("day"))
    return readings.groupBy(*keys).agg(
        F.sum("vehicle_count").alias("total_vehicles"),
        F.sum(unscaled("avg_speed", SPEED_SCALE)).alias("speed_units"),
        F.count(F.lit(1)).alias("n"),
    )


def _profile(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys,
        "sensor_id",
        F.col("total_vehicles").cast("long").alias("total_vehicles"),
        mean_of_speeds(F.col("speed_units"), F.col("n")).alias("avg_hourly_speed"),
    )


def hourly_profile(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """Volume and unrounded mean speed per local hour and sensor for one local day."""
    return _profile(hourly_sums(rows_of_day(readings, "event_time", day, tz), tz), ["hour"])


def hourly_profile_open_ended(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """As ``hourly_profile`` but keeping everything from local midnight on, folded into hours."""
    return _profile(hourly_sums(rows_of_day(readings, "event_time", day, tz, open_ended=True), tz), ["hour"])


def hourly_profile_all_days(readings: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """Volume and mean speed per local day, hour and sensor over the whole log."""
    return _profile(hourly_sums(readings, tz, by_day=True), ["day", "hour"])


def _hour_volumes(readings: DataFrame, tz: str, keys: list) -> DataFrame:
    hour = local_hour("event_time", tz)
    sums = [F.sum(F.when(hour == h, F.col("vehicle_count"))).alias(f"h{h}") for h in range(HOURS)]
    return readings.groupBy(*keys).agg(*sums)


def _volumes_array() -> Column:
    return F.array(*[F.coalesce(F.col(f"h{h}").cast("long"), F.lit(0).cast("long")) for h in range(HOURS)])


def hourly_series(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """One 24-value, hour-ordered volume series per sensor active on the local day."""
    day_rows = rows_of_day(readings, "event_time", day, tz)
    return _hour_volumes(day_rows, tz, ["sensor_id"]).select("sensor_id", _volumes_array().alias("volumes"))


def hourly_grid(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """24 rows per sensor active on the local day, zero for silent hours."""
    series = hourly_series(readings, day, tz)
    return series.select("sensor_id", F.posexplode("volumes").alias("hour", "total_vehicles")).select(
        "sensor_id", F.col("hour").cast("int").alias("hour"), "total_vehicles"
    )


def hourly_series_selected(
    readings: DataFrame, day: dt.date | str, sensor: str, tz: str = config.ZONE
) -> DataFrame:
    """Exactly one row: the chosen sensor's 24-hour series, zeros when it has no data.

    A global aggregation always yields one row, even over no input, so a silent
    or unknown sensor still gets its 24 zeros without any join.
    """
    rows = rows_of_day(readings, "event_time", day, tz).where(F.col("sensor_id") == F.lit(sensor))
    return _hour_volumes(rows, tz, []).select(F.lit(sensor).alias("sensor_id"), _volumes_array().alias("volumes"))


def active_sensors(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """Distinct sensors with a reading on the local day."""
    return rows_of_day(readings, "event_time", day, tz).select("sensor_id").distinct()


def _peaks(sums: DataFrame, group: list[str]) -> DataFrame:
    """Busiest hour per group from hourly sums: greatest total, earliest hour on ties.

    The input has at most 24 rows per sensor and day, so this window runs over
    aggregates, never over raw readings.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("total_vehicles"), F.asc("hour"))
    return sums.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn")


def peak_label(hour: Column) -> Column:
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def peak_hours(readings: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """Each sensor's busiest local hour on the day, with its volume and 1-place mean speed."""
    sums = hourly_sums(rows_of_day(readings, "event_time", day, tz), tz)
    peaks = _peaks(sums, ["sensor_id"])
    return peaks.select(
        "sensor_id",
        F.col("hour").alias("peak_hour"),
        peak_label(F.col("hour")).alias("peak_label"),
        F.col("total_vehicles").cast("long").alias("peak_vehicle_count"),
        round_ratio(F.col("speed_units"), F.col("n") * F.lit(10**SPEED_SCALE), 1, "decimal(5,1)").alias(
            "peak_avg_speed_kmh"
        ),
    )


def alert_counts(alerts: DataFrame, day: dt.date | str, tz: str = config.ZONE) -> DataFrame:
    """Critical alerts per sensor on the local day, replayed copies included."""
    return (
        rows_of_day(alerts, "event_time", day, tz)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("critical_alert_count"))
    )


def _score_columns(threshold: Decimal) -> list[Column]:
    """Score and action from peak sums V, S (hundredths), n and the alert count A.

    score = V x (1 + A) / mean, mean = S / (100 n), so score = 100·V·(1+A)·n / S,
    rounded half away from zero to 2 places and null when the mean is 0.
    """
    a = F.coalesce(F.col("critical_alert_count"), F.lit(0)).cast("long")
    score = round_ratio(
        F.col("total_vehicles").cast("decimal(38,0)")
        * (a + F.lit(1)).cast("decimal(38,0)")
        * F.col("n").cast("decimal(38,0)")
        * F.lit(10**SPEED_SCALE),
        F.col("speed_units"),
        2,
        "decimal(38,2)",
    )
    action = F.when(score >= F.lit(threshold), F.lit(config.ACTION_DEPLOY)).otherwise(F.lit(config.ACTION_MONITOR))
    return [
        a.alias("critical_alert_count"),
        score.alias("deployment_score"),
        action.alias("action"),
    ]


def _ranking(readings: DataFrame, alerts: DataFrame, tz: str, threshold: Decimal, by_day: bool) -> DataFrame:
    group = ["day", "sensor_id"] if by_day else ["sensor_id"]
    peaks = _peaks(hourly_sums(readings, tz, by_day=by_day), group)
    alert_keys = [local_day("event_time", tz).alias("day"), F.col("sensor_id")] if by_day else [F.col("sensor_id")]
    counts = alerts.groupBy(*alert_keys).agg(F.count(F.lit(1)).alias("critical_alert_count"))
    # Both sides are aggregates (one row per sensor and day); adaptive execution
    # broadcasts the alert side only when its measured size is small.
    joined = peaks.join(counts, on=group, how="left")
    scored = joined.select(
        *([F.col("day")] if by_day else []),
        F.col("sensor_id").alias("junction"),
        peak_label(F.col("hour")).alias("peak_hour"),
        F.col("total_vehicles").cast("long").alias("peak_vehicle_count"),
        round_ratio(F.col("speed_units"), F.col("n") * F.lit(10**SPEED_SCALE), 1, "decimal(5,1)").alias(
            "peak_avg_speed_kmh"
        ),
        *_score_columns(threshold),
    )
    order = [F.col("deployment_score").desc_nulls_first(), F.col("junction").asc()]
    w = Window.partitionBy("day").orderBy(*order) if by_day else Window.orderBy(*order)
    ranked = scored.withColumn("position", F.row_number().over(w))
    cols = ["position", "junction", "peak_hour", "peak_vehicle_count", "peak_avg_speed_kmh"]
    cols += ["critical_alert_count", "deployment_score", "action"]
    return ranked.select(*(["day"] if by_day else []), *cols)


def deployment_ranking(
    readings: DataFrame,
    alerts: DataFrame,
    day: dt.date | str,
    tz: str = config.ZONE,
    threshold: Decimal = config.DEPLOY_AT_LEAST,
    open_ended: bool = False,
) -> DataFrame:
    """Rank junctions for police deployment on one local day.

    The position window runs over one row per junction of a single day.
    ``open_ended=True`` keeps everything from local midnight on, as the live
    dashboard does, folding later days into the day's hours.
    """
    r = rows_of_day(readings, "event_time", day, tz, open_ended)
    a = rows_of_day(alerts, "event_time", day, tz, open_ended)
    return _ranking(r, a, tz, Decimal(threshold), by_day=False)


def deployment_ranking_daily(
    readings: DataFrame,
    alerts: DataFrame,
    tz: str = config.ZONE,
    threshold: Decimal = config.DEPLOY_AT_LEAST,
) -> DataFrame:
    """The deployment ranking for every local day with readings; positions restart per day."""
    return _ranking(readings, alerts, tz, Decimal(threshold), by_day=True)


def deployment_bias_audit(ranking: DataFrame) -> DataFrame:
    """Per junction of the daily ranking: how often it is flagged although its traffic is no slower than usual there.

    ``usual_speed_kmh`` is the median of the junction's ranked peak-hour speeds. The
    window sees one row per junction and day.
    """
    usual = F.median("peak_avg_speed_kmh").over(Window.partitionBy("junction")).cast("decimal(6,2)")
    flagged = F.col("action") == config.ACTION_DEPLOY
    rows = ranking.withColumn("usual_speed_kmh", usual)
    return rows.groupBy("junction", "usual_speed_kmh").agg(
        F.count("*").alias("ranked_days"),
        F.count_if(flagged).alias("deploy_days"),
        F.count_if(flagged & (F.col("peak_avg_speed_kmh") >= F.col("usual_speed_kmh"))).alias("ordinary_deploy_days"),
    ).select("junction", "ranked_days", "deploy_days", "usual_speed_kmh", "ordinary_deploy_days")


def recent_alerts(alerts: DataFrame, k: int = config.RECENT_ALERTS) -> DataFrame:
    """The ``k`` newest alerts (event_time, then id, descending), numbered from 1.

    Sort-and-limit plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task; the numbering window then sees only ``k`` rows.
    """
    top = alerts.orderBy(F.desc("event_time"), F.desc("id")).limit(k)
    w = Window.orderBy(F.desc("event_time"), F.desc("id"))
    return top.select(
        F.row_number().over(w).alias("position"),
        "sensor_id",
        "event_time",
        "vehicle_count",
        "avg_speed",
    )
