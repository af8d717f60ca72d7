"""Stored tables and the raw topic, read in batch.

Tables are Parquet datasets named ``<table>.parquet`` under a base folder. The
readers only name the path: column pruning and filters are left to Catalyst,
which pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_RAW = "traffic_raw"
TRAFFIC_ARCHIVE = "traffic_archive"
SENSOR_READINGS = "sensor_readings"
CONGESTION_WINDOWS = "congestion_windows"
CRITICAL_ALERTS = "critical_alerts"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TRAFFIC_RAW)


def sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SENSOR_READINGS)


def congestion_windows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONGESTION_WINDOWS)


def critical_alerts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CRITICAL_ALERTS)
