"""Five-minute congestion windows and the stored window revision log.

A window's measures come from three sums per (sensor, window): total vehicles
``V``, rows ``n`` and speed sum ``S`` in units of ``10^-scale`` km/h. With the
capacity ``c`` and the speed limit ``L``:

    mean  = S / (n·10^scale)
    index = V / c x (1 - mean / L) = V·(L·n·10^scale - S) / (c·L·n·10^scale)

Both are rounded once from these integers, and the congested flag compares the
unrounded ratio exactly. The sums aggregate map-side, so a hot sensor never
lands in one task with its raw rows; the same aggregation runs in batch and in
Structured Streaming.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import local_day
from roadpulse.functions.exact import ratio_above, round_ratio
from roadpulse.operators.latest import latest_by

STORED_SPEED_SCALE = 2
# Speeds as sent are taken at the exact value of their decimal text, to 18 places. The
# exact ratios then have room for windows whose vehicles times readings stay below 8e13.
MESSAGE_SPEED_SCALE = 18
MESSAGE_SPEED_TYPE = "decimal(21,18)"


def window_duration(minutes: int = config.WINDOW_MINUTES) -> str:
    return f"{minutes} minutes"


SUM_COLUMNS = ["total_vehicle_count", "n", "speed_sum"]


def window_start(ts: Column, minutes: int = config.WINDOW_MINUTES) -> Column:
    """Start of the epoch-aligned, half-open window holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(minutes * 60 * 1_000_000)))


def window_sums(
    readings: DataFrame,
    speed: Column,
    scale: int,
    minutes: int = config.WINDOW_MINUTES,
    time_col: str = "event_time",
) -> DataFrame:
    """V, n and S per sensor and epoch-aligned tumbling window of ``time_col``.

    ``speed`` is a decimal column with at most ``scale`` places; its exact
    decimal sum becomes ``S``, a whole number of ``10^-scale`` units. A batch
    input groups by ``(sensor_id, window_start)``, so a later join on those
    columns reuses this shuffle; a stream groups by Spark's window column,
    which carries the watermark that lets closed windows leave the state.
    """
    sums = [
        F.sum("vehicle_count").cast("long").alias("total_vehicle_count"),
        F.count(F.lit(1)).alias("n"),
        F.sum(speed).alias("speed_sum"),
    ]
    if readings.isStreaming:
        grouped = readings.groupBy(F.col("sensor_id"), F.window(time_col, window_duration(minutes)).alias("w")).agg(*sums)
        grouped = grouped.select(
            "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *SUM_COLUMNS
        )
    else:
        start = window_start(F.col(time_col), minutes)
        grouped = readings.groupBy(F.col("sensor_id"), start.alias("window_start")).agg(*sums)
        grouped = grouped.select(
            "sensor_id",
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
            *SUM_COLUMNS,
        )
    return grouped.withColumn("speed_units", (F.col("speed_sum") * F.lit(10**scale)).cast("decimal(38,0)"))


def congestion_measures(
    sums: DataFrame,
    scale: int,
    capacity: int = config.VEHICLE_CAPACITY,
    speed_limit: int = config.SPEED_LIMIT_KMH,
    congested_above: Decimal = config.CONGESTED_ABOVE,
    clamp: bool = False,
    keep: list[str] | tuple = (),
) -> DataFrame:
    """Window rows with the rounded mean, the index and the congested flag.

    Columns named in ``keep`` are carried through unchanged.
    """
    v = F.col("total_vehicle_count").cast("decimal(38,0)")
    n = F.col("n").cast("decimal(38,0)")
    s = F.col("speed_units").cast("decimal(38,0)")
    units = F.lit(10**scale)
    p = v * (F.lit(speed_limit) * n * units - s)
    q = F.lit(capacity * speed_limit) * n * units
    index = round_ratio(p, q, 4, config.INDEX_TYPE)
    if clamp:
        index = F.greatest(index, F.lit(Decimal("0.0000")).cast(config.INDEX_TYPE))
    return sums.select(
        "sensor_id",
        "window_start",
        "window_end",
        "total_vehicle_count",
        round_ratio(s, n * units, 2, config.SPEED_TYPE).alias("avg_speed_window"),
        index.alias("congestion_index"),
        ratio_above(p, q, congested_above).alias("is_congested"),
        *keep,
    )


def congestion_windows_from_readings(readings: DataFrame, clamp: bool = False, **params) -> DataFrame:
    """Windows recomputed from stored readings (2-place speeds), every row counted."""
    sums = window_sums(readings, F.col("avg_speed"), STORED_SPEED_SCALE)
    return congestion_measures(sums, STORED_SPEED_SCALE, clamp=clamp, **params)


def exact_message_speed(speed: Column) -> Column:
    """A speed as sent, at the exact value of the decimal text of the double."""
    return speed.try_cast(MESSAGE_SPEED_TYPE)


def congestion_windows_from_messages(accepted_rows: DataFrame, **params) -> DataFrame:
    """Complete windows of accepted messages, from the unrounded speeds as sent."""
    sums = window_sums(accepted_rows, exact_message_speed(F.col("speed")), MESSAGE_SPEED_SCALE)
    return congestion_measures(sums, MESSAGE_SPEED_SCALE, **params)


def latest_window_revisions(windows: DataFrame) -> DataFrame:
    """The latest stored revision of each window: greatest computed_at, then greatest id.

    An aggregation rather than a ranking window: partial aggregation keeps at
    most one revision per window and task before the shuffle, however many
    copies a window has, and every column comes from that one revision.
    """
    rest = ["window_end", "total_vehicle_count", "avg_speed_window", "congestion_index", "is_congested"]
    latest = latest_by(windows, ["sensor_id", "window_start"], "computed_at", "id", rest)
    return latest.select("id", "sensor_id", "window_start", *rest, "computed_at")


def daily_congestion_summary(windows: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """Per sensor and local day of window_start, over latest revisions only."""
    latest = latest_window_revisions(windows)
    return latest.groupBy("sensor_id", local_day("window_start", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("is_congested"), F.lit(1))).alias("congested_windows"),
        F.sum("total_vehicle_count").cast("long").alias("total_vehicles"),
        F.max("congestion_index").alias("max_congestion_index"),
    )


def window_reconciliation(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Latest stored revisions against windows recomputed from the reading log.

    Both sides hold at most one row per (sensor, window), so the full outer
    join has no hot key.
    """
    stored = latest_window_revisions(windows).select(
        "sensor_id",
        "window_start",
        F.col("total_vehicle_count").alias("stored_total"),
        F.col("congestion_index").alias("stored_index"),
        F.lit(True).alias("in_stored"),
    )
    recomputed = congestion_windows_from_readings(readings).select(
        "sensor_id",
        "window_start",
        F.col("total_vehicle_count").alias("recomputed_total"),
        F.col("congestion_index").alias("recomputed_index"),
        F.lit(True).alias("in_recomputed"),
    )
    j = stored.join(recomputed, on=["sensor_id", "window_start"], how="full_outer")
    status = (
        F.when(F.col("in_stored").isNull(), F.lit("recomputed_only"))
        .when(F.col("in_recomputed").isNull(), F.lit("stored_only"))
        .when(
            (F.col("stored_total") == F.col("recomputed_total"))
            & (F.col("stored_index") == F.col("recomputed_index")),
            F.lit("match"),
        )
        .otherwise(F.lit("differs"))
    )
    return j.select(
        "sensor_id",
        "window_start",
        "stored_total",
        "recomputed_total",
        "stored_index",
        "recomputed_index",
        status.alias("status"),
    )


def congestion_hotspots(windows: DataFrame, k: int = 10, tz: str = config.ZONE) -> DataFrame:
    """Per local day of window_start, the ``k`` most congested windows (latest revisions).

    Ordered by index descending, then sensor and window start; ``rank`` numbers
    them from 1 within the day. The per-day top-k keeps at most ``k`` rows per
    day and task before the shuffle.
    """
    latest = latest_window_revisions(windows).withColumn("day", local_day("window_start", tz))
    w = Window.partitionBy("day").orderBy(F.desc("congestion_index"), F.asc("sensor_id"), F.asc("window_start"))
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "day", "rank", "sensor_id", "window_start", "total_vehicle_count", "avg_speed_window", "congestion_index"
    )
