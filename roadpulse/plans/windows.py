"""The stored window log: one row per revision of a five-minute window.

The window stream appends the running totals of every window that a micro-batch
changed. Readings that arrive behind the watermark leave its state, so their windows
stay incomplete; ``correct_windows`` compares the log with the messages themselves
and appends one complete revision for each such window. Earlier revisions stay, and
readers take the latest one of each window.

The log is Parquet, partitioned by the batch that stored a revision: the stream's
micro-batches count up from 0, corrections down from -1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import congestion, ingest
from roadpulse.plans.logs import read_stored
from roadpulse.schemas import CONGESTION_WINDOWS_COLUMNS, WINDOW_LOG_SCHEMA

MEASURES = ["window_end", "total_vehicle_count", "avg_speed_window", "congestion_index", "is_congested"]

# Bits of a revision's id taken by its place in the batch: 13 for the task, 27 for the row.
TASK_BITS, ROW_BITS = 13, 27


def revision_id(batch_id: int) -> Column:
    """An id that no other revision has; it rises with the stream's batches.

    A batch written by more tasks, or a task with more rows, than the id has room
    for fails rather than share ids.
    """
    place = F.monotonically_increasing_id()  # the task above bit 33, the row below
    task, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    too_large = F.raise_error(F.lit("too many tasks or rows for the ids of one batch")).cast("long")
    local = F.shiftleft(task, ROW_BITS) + row
    return F.when((task >= 1 << TASK_BITS) | (row >= 1 << ROW_BITS), too_large).otherwise(F.lit(batch_id << (TASK_BITS + ROW_BITS)) + local)


def store_revisions(windows: DataFrame, path: str, batch_id: int) -> None:
    """Store one revision of each of ``windows``; storing the same batch again replaces it."""
    revisions = windows.select(
        revision_id(batch_id).alias("id"), "sensor_id", "window_start", *MEASURES,
        F.current_timestamp().alias("computed_at"), F.lit(batch_id).cast("long").alias("batch_id"),
    )
    revisions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored revision with the columns of the window table and its ``batch_id``; none if nothing was stored yet."""
    return read_stored(spark, path, WINDOW_LOG_SCHEMA)


def read_window_log(spark: SparkSession, path: str) -> DataFrame:
    """The log with the columns of the window table, for all jobs that read that table."""
    return read_revisions(spark, path).select(*CONGESTION_WINDOWS_COLUMNS)


def missed_windows(stored: DataFrame, complete: DataFrame) -> DataFrame:
    """The ``complete`` windows that the latest revisions in ``stored`` lack or show otherwise.

    Both sides hold one row per window, so no key of the join is hot.
    """
    latest = congestion.latest_window_revisions(stored).select("sensor_id", "window_start", F.struct(*MEASURES).alias("_stored"))
    both = complete.join(latest, ["sensor_id", "window_start"], "left")
    return both.where(~F.struct(*MEASURES).eqNullSafe(F.col("_stored"))).drop("_stored")


def correct_windows(spark: SparkSession, raw: DataFrame, path: str, since: dt.datetime | None = None) -> None:
    """Append a complete revision for each window that missed readings of the raw topic.

    ``raw`` is the topic read in batch. With ``since``, only windows that start at or
    after it are corrected; ``raw`` must hold all their messages. Running it again
    adds nothing, and an interrupted run leaves nothing behind. A window that is still
    open may get a correction too; the stream's next revision follows it.
    """
    complete = congestion.congestion_windows_from_messages(ingest.accepted(ingest.conform_messages(raw)))
    stored = read_revisions(spark, path)
    if since is not None:
        complete, stored = (df.where(F.col("window_start") >= F.lit(since)) for df in (complete, stored))
    last = read_revisions(spark, path).agg(F.min("batch_id")).first()[0]
    # A new batch has a folder of its own, so the log is read while it is written.
    store_revisions(missed_windows(stored, complete), path, min(last or 0, 0) - 1)
