"""Stored logs against the archived messages they should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.operators.alerts import COPY_KEY

READINGS, ALERTS = "sensor_readings", "critical_alerts"


def log_counts(accepted_rows: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per log and reading values: how many messages the log should hold (``sent``) and its rows (``stored``).

    Every accepted message belongs in the reading log, and in the alert log too if
    its speed as sent is below the alert limit. Messages and rows are counted in one
    aggregation, so a group of copies is reduced in each task before the shuffle
    and nothing is joined.
    """
    slow = F.col("speed") < F.lit(float(config.CRITICAL_BELOW_KMH))
    logs = F.when(slow, F.array(F.lit(READINGS), F.lit(ALERTS))).otherwise(F.array(F.lit(READINGS)))
    sent = accepted_rows.select(F.explode(logs).alias("log"), *COPY_KEY, F.lit(1).alias("sent"), F.lit(0).alias("stored"))
    for name, table in ((READINGS, readings), (ALERTS, alerts)):
        sent = sent.unionByName(table.select(F.lit(name).alias("log"), *COPY_KEY, F.lit(0).alias("sent"), F.lit(1).alias("stored")))
    return sent.groupBy("log", *COPY_KEY).agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"))


def log_audit(accepted_rows: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """What the logs lost, stored too often or stored without a message: the counts that differ."""
    return log_counts(accepted_rows, readings, alerts).where("sent != stored")
