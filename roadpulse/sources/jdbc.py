"""Relational tables through Spark's JDBC data source.

``append_table`` writes a batch with plain inserts, as the streaming sinks of a
relational deployment do. Plain append is at-least-once: a micro-batch that is
replayed after a failure inserts its rows again, since no natural key of the
stored tables is unique. Use the Parquet reading log (which merges on message
coordinates) where exactly-once storage matters.

``read_table`` reads in parallel when given a numeric partition column and its
bounds; otherwise one task reads the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import SENSOR_READINGS_COLUMNS

# Column types for a table Spark creates on first append.
READINGS_TABLE_TYPES = (
    "id BIGINT, sensor_id VARCHAR(50), event_time TIMESTAMP, processing_time TIMESTAMP, "
    "vehicle_count INTEGER, avg_speed DECIMAL(5,2), ingested_at TIMESTAMP"
)


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, create_types: str | None = None) -> None:
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    if create_types:
        writer = writer.option("createTableColumnTypes", create_types)
    writer.options(**(properties or {})).save()


def append_readings(readings: DataFrame, url: str, table: str = "sensor_readings", properties: dict | None = None) -> None:
    """Append reading-log rows (stored reading columns) to a relational table."""
    append_table(readings.select(*SENSOR_READINGS_COLUMNS), url, table, properties, READINGS_TABLE_TYPES)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.options(**(properties or {})).load()
