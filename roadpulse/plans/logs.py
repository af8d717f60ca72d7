"""Writing the stored logs: the day-partitioned reading log, quarantine, retention.

The reading log is Parquet partitioned by the local day of ``event_time``. Every
row carries the coordinates ``(partition, offset)`` of the message it came
from, and a write only adds rows whose coordinates are not yet stored. That
makes a replayed micro-batch, a rerun backfill and a backfill over messages the
stream already stored leave the log unchanged. The check reads only the day
partitions the new rows fall into.

Plain appends are at-least-once when two writers run at the same time over
the same messages; run one writer per message range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import as_date, local_day
from roadpulse.operators import ingest
from roadpulse.schemas import QUARANTINE_SCHEMA, READING_LOG_COLUMNS, READING_LOG_SCHEMA

MESSAGE_KEY = ["partition", "offset"]


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hpath = _file_system(spark, path)
    if not fs.rename(hpath, _file_system(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a job keeps at ``path``; one that nothing was written to yet is empty."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def with_log_day(rows: DataFrame, tz: str = config.ZONE) -> DataFrame:
    return rows.withColumn("day", local_day("event_time", tz))


def new_rows(rows: DataFrame, stored: DataFrame | None, key: list[str], partition_col: str | None = None) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``stored``, once each.

    Copies of one message within the batch (same key) are kept once; the
    de-duplication is an aggregation on the same key the anti-join shuffles
    on, so it reuses that shuffle. The last key column, a message offset, only
    grows: the stored side is read within the range of the new rows' offsets, so
    Parquet statistics skip older files. With ``partition_col``, it is also read
    only for the partition values among the new rows (for the log, the local
    days a batch spans).
    """
    group = [partition_col] if partition_col else []
    fresh = rows.dropDuplicates([*group, *key])
    if stored is None:
        return fresh
    spans = rows.groupBy(*group).agg(F.min(key[-1]).alias("first"), F.max(key[-1]).alias("last")).collect()
    spans = [r for r in spans if r["first"] is not None]
    if not spans:
        return fresh
    stored = stored.where(F.col(key[-1]).between(min(r["first"] for r in spans), max(r["last"] for r in spans)))
    if partition_col:
        stored = stored.where(F.col(partition_col).isin([r[partition_col] for r in spans]))
    join_key = [*group, *key]
    return fresh.join(stored.select(*join_key), on=join_key, how="left_anti")


def append_new_rows(
    spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_col: str | None = None
) -> None:
    """Append the rows whose ``key`` is not yet stored at ``path``, once each.

    A path that holds no rows yet is an empty log.
    """
    stored = spark.read.schema(rows.schema).parquet(path) if path_exists(spark, path) else None
    writer = new_rows(rows, stored, key, partition_col).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def store_readings(
    spark: SparkSession, conformed: DataFrame, log_path: str, tz: str = config.ZONE, processing_time=None
) -> None:
    """Append accepted messages to the day-partitioned reading log, idempotently."""
    rows = with_log_day(ingest.to_reading_log(ingest.accepted(conformed), processing_time), tz)
    append_new_rows(spark, rows, log_path, MESSAGE_KEY, partition_col="day")


def store_rejected(spark: SparkSession, conformed: DataFrame, quarantine_path: str) -> None:
    """Append rejected messages with their reason to the quarantine table, idempotently."""
    append_new_rows(spark, ingest.rejected(conformed), quarantine_path, MESSAGE_KEY)


def read_reading_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_stored(spark, log_path, READING_LOG_SCHEMA).select(*READING_LOG_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_stored(spark, quarantine_path, QUARANTINE_SCHEMA)


def evenly(messages: DataFrame) -> DataFrame:
    """The messages in partitions of bounded size, which adaptive execution chooses.

    A source may give one task a whole file. Its parsed messages take several times
    the file's size, so they are spread before they are parsed and kept.
    """
    return messages.hint("rebalance")


def offset_range(raw: DataFrame, ranges: dict[int, tuple[int, int]] | None) -> DataFrame:
    """Messages in half-open ``[start, end)`` offset ranges per partition; all when None."""
    if not ranges:
        return raw
    cond = None
    for p, (start, end) in ranges.items():
        c = (F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end)
        cond = c if cond is None else (cond | c)
    return raw.where(cond)


def backfill_reading_log(
    spark: SparkSession,
    raw: DataFrame,
    log_path: str,
    quarantine_path: str,
    ranges: dict[int, tuple[int, int]] | None = None,
    tz: str = config.ZONE,
) -> None:
    """Load raw messages in batch into the reading log and the quarantine.

    Safe to rerun over the same or overlapping ranges, or over messages the
    stream already stored: only messages whose ``(partition, offset)`` is new
    are added. The decoded batch is cached since both outputs read it.
    """
    conformed = ingest.conform_messages(evenly(offset_range(raw, ranges))).persist()
    try:
        store_readings(spark, conformed, log_path, tz)
        store_rejected(spark, conformed, quarantine_path)
    finally:
        conformed.unpersist()


# Retention -------------------------------------------------------------------

# Table property that names the first local day a log keeps.
KEPT_FROM = "roadpulse.kept_from"


def create_reading_log_table(spark: SparkSession, table: str, readings: DataFrame, tz: str = config.ZONE) -> None:
    """Store readings as a managed catalog table partitioned by local day."""
    with_log_day(readings, tz).write.mode("errorifexists").partitionBy("day").saveAsTable(table)


def kept_from(spark: SparkSession, table: str) -> dt.date | None:
    """The first local day that the last purge of ``table`` kept; None before any purge."""
    marks = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == KEPT_FROM).collect()
    return as_date(marks[0]["value"]) if marks else None


def read_reading_log_table(spark: SparkSession, table: str) -> DataFrame:
    """A reading log kept as a catalog table, with the files that it has now.

    Each session remembers a table's files; a stream runs in a session of its own.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def store_readings_in_table(spark: SparkSession, conformed: DataFrame, table: str, tz: str = config.ZONE) -> None:
    """Append accepted messages to a reading log kept as a managed catalog table, idempotently.

    The first call creates the table. Readings of days that a purge has removed are
    left out, so that a replayed batch brings none of them back.
    """
    rows = with_log_day(ingest.to_reading_log(ingest.accepted(conformed)), tz)
    if not spark.catalog.tableExists(table):
        create_reading_log_table(spark, table, spark.createDataFrame([], READING_LOG_SCHEMA).drop("day"), tz)
    first = kept_from(spark, table)
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    new_rows(rows, read_reading_log_table(spark, table), MESSAGE_KEY, "day").select(*READING_LOG_SCHEMA.names).write.insertInto(table)


def retention_cutoff(as_of: dt.date | str, days: int = config.RETENTION_DAYS) -> dt.date:
    """First local day that is kept: ``as_of`` minus ``days``."""
    return as_date(as_of) - dt.timedelta(days=days)


def purge_expired_days(
    spark: SparkSession, table: str, as_of: dt.date | str, days: int = config.RETENTION_DAYS
) -> list[dt.date]:
    """Drop whole day partitions before the cutoff from a managed, day-partitioned table.

    Readings before local midnight of ``as_of - days`` are exactly the
    partitions of earlier days, so the purge drops partitions through the
    catalog and never rewrites kept data. The partition list comes from the
    catalog (one entry per stored day). The cutoff is first noted in the table's
    properties, where a stream that writes the table finds it; a purge that was
    interrupted is completed by the next one. Returns the days dropped.
    """
    cutoff = retention_cutoff(as_of, days)
    before = kept_from(spark, table)
    if before is None or cutoff > before:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{KEPT_FROM}' = '{cutoff.isoformat()}')")
    stored = [as_date(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = sorted(d for d in stored if d < cutoff)
    if expired:
        specs = ", ".join(f"PARTITION (day = DATE'{d.isoformat()}')" for d in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return expired
