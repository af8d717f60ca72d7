"""Daily CSV reports and the dashboard's JSON export.

A report selects one local day of a stored table with a constant time range
(so Parquet skips other row groups), orders it newest first and writes it with
a header. Values are formatted before writing: local times with their offset,
fixed-scale decimals, ``True``/``False``. The writer quotes per RFC 4180
(doubled quotes) and keeps leading and trailing spaces, which are part of a
sensor id.

``single_file=True`` (the default) writes the day as one CSV file: the global
sort runs in all tasks and is kept, then one task streams the sorted
partitions into the file in order. It lies in a folder of the same name, which Spark
reads as one table. ``single_file=False`` writes ordered part files in parallel instead
(each with its own header), for days too large for one writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import config
from roadpulse.functions.clock import as_date, format_instant, rows_of_day
from roadpulse.plans.logs import list_folder, rename

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Time column each stored table is reported by.
REPORT_TIME_COLUMN = {
    "sensor_readings": "event_time",
    "congestion_windows": "window_start",
    "critical_alerts": "event_time",
}


def _text(c: str, tz: str) -> Column:
    return format_instant(c, tz).alias(c)


def _fixed(c: str, places: int) -> Column:
    return F.col(c).cast(f"decimal(38,{places})").cast("string").alias(c)


def format_readings(df: DataFrame, tz: str) -> DataFrame:
    return df.select(
        F.col("id").cast("string").alias("id"),
        "sensor_id",
        _text("event_time", tz),
        _text("processing_time", tz),
        F.col("vehicle_count").cast("string").alias("vehicle_count"),
        _fixed("avg_speed", 2),
        _text("ingested_at", tz),
    )


def format_windows(df: DataFrame, tz: str) -> DataFrame:
    return df.select(
        F.col("id").cast("string").alias("id"),
        "sensor_id",
        _text("window_start", tz),
        _text("window_end", tz),
        F.col("total_vehicle_count").cast("string").alias("total_vehicle_count"),
        _fixed("avg_speed_window", 2),
        _fixed("congestion_index", 4),
        F.when(F.col("is_congested"), F.lit("True")).otherwise(F.lit("False")).alias("is_congested"),
        _text("computed_at", tz),
    )


def format_alerts(df: DataFrame, tz: str) -> DataFrame:
    return df.select(
        F.col("id").cast("string").alias("id"),
        "sensor_id",
        _text("event_time", tz),
        F.col("vehicle_count").cast("string").alias("vehicle_count"),
        _fixed("avg_speed", 2),
        "alert_type",
        _text("alerted_at", tz),
    )


FORMATTERS = {
    "sensor_readings": format_readings,
    "congestion_windows": format_windows,
    "critical_alerts": format_alerts,
}


QUOTED_EMPTY = "\u0001empty"


def report_path(out_dir: str, name: str, day: dt.date | str) -> str:
    return f"{out_dir.rstrip('/')}/{name}_{as_date(day).isoformat()}.csv"


def write_csv(ordered: DataFrame, path: str, single_file: bool = True) -> str:
    """Write an ordered DataFrame as CSV with a header, replacing earlier output at ``path``.

    For a single file, the range-partitioned sort is first run by all tasks
    and kept (memory, spilling to disk); the one writing task then only reads
    the sorted partitions in order. Coalescing the sort itself would run the
    whole sort inside that one task.
    """
    if not single_file:
        ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return path
    sorted_rows = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sorted_rows.count()
        sorted_rows.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    finally:
        sorted_rows.unpersist()
    _name_single_file(ordered.sparkSession, path)
    return path


def _name_single_file(spark: SparkSession, path: str) -> None:
    """Give the one part file just written to the folder ``path`` the folder's own name."""
    [part] = [name for name in list_folder(spark, path) if name.startswith("part-")]
    rename(spark, f"{path}/{part}", f"{path}/{path.rstrip('/').rsplit('/', 1)[-1]}")


def read_csv_lines(spark: SparkSession, path: str, columns: list[str], line_col: str = "line") -> DataFrame:
    """A written report back as text fields, numbered 1, 2, ... in file order.

    Multi-line reading keeps each file whole in one task (a quoted field may hold a
    line break), so its rows come in file order; one task may read several files, in
    any order. Rows are therefore numbered within their file, after all lines of the
    part files before it by name. A quoted empty field is an empty string, one without
    quotes is null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # The reader makes null of both, unless quoted empty fields get a mark of their own.
    read = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", QUOTED_EMPTY)
    df = read.csv(path).select(*[F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c) for c in columns])
    df = df.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    # One row per file.
    files = df.groupBy("_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", (F.coalesce(before, F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    numbered = df.join(F.broadcast(starts), "_file")
    return numbered.select((F.col("_row") + F.col("_shift")).cast("int").alias(line_col), *columns)


def daily_table_report(
    spark: SparkSession,
    table: DataFrame,
    table_name: str,
    day: dt.date | str,
    out_dir: str,
    tz: str = config.ZONE,
    single_file: bool = True,
) -> str:
    """Write one local day of a stored table as ``<table>_<day>.csv``, newest first."""
    time_col = REPORT_TIME_COLUMN[table_name]
    rows = rows_of_day(table, time_col, day, tz).orderBy(F.col(time_col).desc())
    formatted = FORMATTERS[table_name](rows, tz)
    return write_csv(formatted, report_path(out_dir, table_name, day), single_file)


def report_columns(table_name: str) -> list[str]:
    from roadpulse import schemas

    return {
        "sensor_readings": schemas.SENSOR_READINGS_COLUMNS,
        "congestion_windows": schemas.CONGESTION_WINDOWS_COLUMNS,
        "critical_alerts": schemas.CRITICAL_ALERTS_COLUMNS,
    }[table_name]


def daily_report_bundle(
    spark: SparkSession,
    tables_by_name: dict[str, DataFrame],
    day: dt.date | str,
    out_dir: str,
    tz: str = config.ZONE,
) -> DataFrame:
    """The nightly job: the day's report for each stored table, and the data lines each holds."""
    counts = []
    for name in ("sensor_readings", "congestion_windows", "critical_alerts"):
        path = daily_table_report(spark, tables_by_name[name], name, day, out_dir, tz)
        lines = spark.read.schema(
            T.StructType([T.StructField(c, T.StringType()) for c in report_columns(name)])
        ).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
        counts.append(
            lines.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(as_date(day)).alias("report_day"), "rows"
            )
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def hourly_profile_csv(profile: DataFrame, path: str) -> str:
    """The hourly profile ordered by hour and sensor; the mean keeps 17 significant digits."""
    ordered = profile.orderBy("hour", "sensor_id").select(
        F.col("hour").cast("string").alias("hour"),
        "sensor_id",
        F.col("total_vehicles").cast("string").alias("total_vehicles"),
        F.col("avg_hourly_speed").cast("string").alias("avg_hourly_speed"),
    )
    return write_csv(ordered, path)


HOURLY_PROFILE_COLUMNS = ["hour", "sensor_id", "total_vehicles", "avg_hourly_speed"]


def read_hourly_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    lines = read_csv_lines(spark, path, HOURLY_PROFILE_COLUMNS)
    return lines.select(
        "line",
        F.col("hour").cast("int").alias("hour"),
        "sensor_id",
        F.col("total_vehicles").cast("long").alias("total_vehicles"),
        F.col("avg_hourly_speed").cast("double").alias("avg_hourly_speed"),
    )


RANKING_COLUMNS = [
    "position",
    "junction",
    "peak_hour",
    "peak_vehicle_count",
    "peak_avg_speed_kmh",
    "critical_alert_count",
    "deployment_score",
    "action",
]


def deployment_ranking_csv(ranking: DataFrame, path: str) -> str:
    """The ranking in position order; a null score is an empty field."""
    ordered = ranking.orderBy("position").select(*[F.col(c).cast("string").alias(c) for c in RANKING_COLUMNS])
    return write_csv(ordered, path)


def read_deployment_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    lines = read_csv_lines(spark, path, RANKING_COLUMNS)
    return lines.select(
        F.col("position").cast("int").alias("position"),
        "junction",
        "peak_hour",
        F.col("peak_vehicle_count").cast("long").alias("peak_vehicle_count"),
        F.col("peak_avg_speed_kmh").cast("decimal(5,1)").alias("peak_avg_speed_kmh"),
        F.col("critical_alert_count").cast("long").alias("critical_alert_count"),
        F.col("deployment_score").cast("decimal(38,2)").alias("deployment_score"),
        "action",
    )


JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def write_json_rows(df: DataFrame, path: str) -> str:
    """One JSON object per result row, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def write_daily_json_rows(df: DataFrame, path: str, order: list[str], served: list[str]) -> str:
    """``served`` columns as JSON objects in a folder per ``day``, in the given order; earlier output of these days is replaced.

    All days are written at once. A large day may take several files, which follow
    each other by name.
    """
    rows = df.repartitionByRange("day", *order).sortWithinPartitions("day", *order).select("day", *served)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**JSON_OPTIONS).partitionBy("day").json(path)
    return path


def count_json_rows(spark: SparkSession, name: str, path: str) -> DataFrame:
    objects = spark.read.text(path)
    return objects.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
