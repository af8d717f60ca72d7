"""The dashboard's results as they stood at the end of every past local day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import local_day
from roadpulse.operators.analytics import status_columns
from roadpulse.operators.latest import latest_by

ALERT_COLUMNS = ["sensor_id", "event_time", "vehicle_count", "avg_speed"]


def reading_days(readings: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """(day, number) for every local day with a reading, numbered from 1. The numbering sees one row per day."""
    days = readings.select(local_day("event_time", tz).alias("day")).distinct()
    return days.withColumn("number", F.row_number().over(Window.orderBy("day")))


def live_status_history(readings: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """The live status at the end of every day with a reading: one row per day and sensor seen until then.

    Readings are first reduced to each sensor's last one of a day. That row holds for
    all days until the sensor's next one, so silent sensors stay. ``position`` numbers
    a day's sensors in the order of their ids.
    """
    days = reading_days(readings, tz)
    newest = days.count()
    last = latest_by(readings.withColumn("day", local_day("event_time", tz)), ["day", "sensor_id"], "event_time", "id", ["vehicle_count", "avg_speed"])
    following = F.lead("number").over(Window.partitionBy("sensor_id").orderBy("number"))
    held = last.join(days, "day").withColumn("until", F.coalesce(following - 1, F.lit(newest)))
    daily = held.withColumn("number", F.explode(F.sequence("number", "until"))).drop("day").join(days, "number")
    position = F.row_number().over(Window.partitionBy("day").orderBy("sensor_id"))
    return daily.select("day", position.alias("position"), *status_columns())


def recent_alerts_history(alerts: DataFrame, readings: DataFrame, k: int = config.RECENT_ALERTS, tz: str = config.ZONE) -> DataFrame:
    """The ``k`` newest alerts at the end of every day with a reading, numbered from 1 within the day.

    Each day's own newest ``k`` alerts are found first. A feed never reaches back
    further than ``k`` days with alerts, so it is put together from that many lists.
    """
    newest = Window.partitionBy("day").orderBy(F.desc("event_time"), F.desc("id"))
    top = alerts.withColumn("day", local_day("event_time", tz)).withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k)
    lists = top.groupBy("day").agg(F.collect_list(F.struct("event_time", "id", "sensor_id", "vehicle_count", "avg_speed")).alias("own"))
    # From here on there is one row per day.
    feeds = lists.withColumn("feed", F.flatten(F.collect_list("own").over(Window.orderBy("day").rowsBetween(1 - k, 0))))
    feeds = feeds.select("day", F.slice(F.sort_array("feed", asc=False), 1, k).alias("feed"))
    days = reading_days(readings, tz).select("day", F.lit(True).alias("read"))
    standing = F.last("feed", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    daily = days.join(feeds, "day", "full_outer").withColumn("feed", standing).where("read")
    return daily.select("day", F.posexplode("feed").alias("at", "alert")).select("day", (F.col("at") + 1).alias("position"), *[F.col(f"alert.{c}").alias(c) for c in ALERT_COLUMNS])
