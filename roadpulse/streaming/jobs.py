"""Structured Streaming jobs over the raw topic.

Each job is a separate streaming query with its own checkpoint, as the jobs
recover and trigger independently:

* reading log: decode, validate and append every micro-batch to the
  day-partitioned reading log, quarantining rejected messages;
* critical alerts: append one alert per accepted reading below 10 km/h;
* alert publish: send each alert as an unkeyed JSON message;
* live status and hourly profile: partial results per micro-batch, merged by readers;
* late readings: those that miss their live window go to a feed of their own;
* congestion windows: the watermarked five-minute window aggregation.

Sinks are replay-safe. Append sinks add only messages whose
``(partition, offset)`` is not yet stored; the others store each micro-batch's
rows under its batch id, overwriting that batch's partition on a replay.

The source is Kafka (``kafka_source``) or, where no broker is at hand, a folder
of Parquet files with Kafka's columns (``file_source``).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import config
from roadpulse.functions.clock import MICROS_PER_MINUTE, local_day, local_hour
from roadpulse.operators import alerts as alert_ops
from roadpulse.operators import analytics, congestion, ingest
from roadpulse.plans import logs, partials, windows
from roadpulse.schemas import HOURLY_PROFILE_SCHEMA, LATE_READING_SCHEMA, LIVE_STATUS_SCHEMA, LIVE_WINDOW_SCHEMA, RAW_TOPIC_SCHEMA

# Sources ---------------------------------------------------------------------


def kafka_source(
    spark: SparkSession,
    brokers: str,
    topic: str = config.RAW_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """The raw topic as a stream, from the latest offsets, tolerating lost offsets.

    ``min_partitions`` splits each topic partition's offset range over several
    tasks, so parsing is not limited to one task per topic partition.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def file_source(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Parquet files with Kafka's columns, streamed as they appear in ``folder``.

    A micro-batch reads in as many tasks as its files have splits. When a
    batch holds few large splits (one file with one row group, say),
    ``partitions`` spreads its rows round-robin first so that parsing uses
    every core; a batch of many files needs no such shuffle.
    """
    reader = spark.readStream.schema(RAW_TOPIC_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    return stream.repartition(partitions) if partitions else stream


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions.

    A streaming query takes its shuffle and state partition count from the
    session when it first starts and keeps it in its checkpoint; the setting is
    changed only while the query starts. None leaves the session's value.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


# Append jobs -------------------------------------------------------------------


def start_reading_log(
    raw: DataFrame,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    tz: str = config.ZONE,
) -> StreamingQuery:
    """Decode the raw stream into the reading log and the quarantine, every 10 seconds."""
    return _start_readings(raw, lambda spark, rows: logs.store_readings(spark, rows, log_path, tz), quarantine_path, checkpoint, available_now)


def start_reading_log_table(
    raw: DataFrame, table: str, quarantine_path: str, checkpoint: str, available_now: bool = False, tz: str = config.ZONE
) -> StreamingQuery:
    """As ``start_reading_log``, into a managed catalog table.

    ``logs.purge_expired_days`` removes expired days from the same table, between runs
    or while the stream goes on; a reading of a purged day is not stored again.
    """
    return _start_readings(raw, lambda spark, rows: logs.store_readings_in_table(spark, rows, table, tz), quarantine_path, checkpoint, available_now)


def _start_readings(raw: DataFrame, store_accepted, quarantine_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        conformed = ingest.conform_messages(logs.evenly(batch)).persist()
        try:
            store_accepted(spark, conformed)
            logs.store_rejected(spark, conformed, quarantine_path)
        finally:
            conformed.unpersist()

    writer = raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, config.READING_TRIGGER).start()


def alert_rows(conformed: DataFrame, alerted_at: Column | None = None) -> DataFrame:
    """Alert-log rows for accepted readings below the critical speed."""
    now = alerted_at if alerted_at is not None else F.current_timestamp()
    alerts = alert_ops.critical_alerts_from_messages(ingest.accepted(conformed))
    return alerts.select(
        ingest.message_id().alias("id"),
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        "vehicle_count",
        "avg_speed",
        "alert_type",
        now.alias("alerted_at"),
    )


def start_critical_alerts(
    raw: DataFrame, alert_log_path: str, checkpoint: str, available_now: bool = False, tz: str = config.ZONE
) -> StreamingQuery:
    """Append one alert per accepted reading below 10 km/h to the alert log, every 10 seconds."""

    def store(batch: DataFrame, batch_id: int) -> None:
        # The alerts are read twice (the days they span, then the rows), so the
        # batch is parsed once and kept.
        rows = logs.with_log_day(alert_rows(ingest.conform_messages(batch)), tz).persist()
        try:
            logs.append_new_rows(batch.sparkSession, rows, alert_log_path, logs.MESSAGE_KEY, partition_col="day")
        finally:
            rows.unpersist()

    writer = raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, config.READING_TRIGGER).start()


def alert_publications(raw: DataFrame) -> DataFrame:
    """Critical-topic messages: unkeyed JSON of the alert with the speed as sent."""
    conformed = ingest.conform_messages(raw)
    alerts = ingest.accepted(conformed).where(F.col("speed") < F.lit(float(config.CRITICAL_BELOW_KMH)))
    return alerts.select(
        F.lit(config.CRITICAL_TOPIC).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        ingest.alert_message(F.col("sensor_id"), F.col("event_time"), F.col("vehicle_count"), F.col("speed")).alias(
            "value"
        ),
    )


def start_alert_publish(
    raw: DataFrame,
    checkpoint: str,
    brokers: str | None = None,
    topic_path: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish alerts to the critical topic (Kafka), or to a Parquet file sink with Kafka's columns.

    Both sinks commit with the checkpoint, so a stop and restart neither loses
    nor repeats a batch's messages.
    """
    messages = alert_publications(raw)
    if brokers:
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = messages.writeStream.format("parquet").option("path", topic_path).option(
            "checkpointLocation", checkpoint
        )
    return _trigger(writer, available_now, config.READING_TRIGGER).start()


# Running results ---------------------------------------------------------------


def _start_partials(raw: DataFrame, partial: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Store ``partial`` of every micro-batch's accepted messages, every 10 seconds."""

    def store(batch: DataFrame, batch_id: int) -> None:
        partials.store_partial(partial(ingest.accepted(ingest.conform_messages(batch))), path, batch_id)

    writer = raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, config.READING_TRIGGER).start()


LIVE_VALUES = ["event_time", "ingested_at", "partition", "offset", "vehicle_count", "avg_speed"]


def latest_readings(rows: DataFrame) -> DataFrame:
    """Per sensor, the reading with the greatest event_time (then ingested_at, partition, offset)."""
    latest = rows.groupBy("sensor_id").agg(F.max(F.struct(*LIVE_VALUES)).alias("r"))
    return latest.select("sensor_id", *[F.col(f"r.{c}").alias(c) for c in LIVE_VALUES])


def start_live_status(raw: DataFrame, status_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep each sensor's latest reading current: every batch stores its latest reading per sensor."""
    return _start_partials(raw, latest_readings, status_path, checkpoint, available_now)


def compact_live_status(spark: SparkSession, status_path: str) -> None:
    """Merge the stored batches, so that readers open fewer files."""
    partials.compact(spark, status_path, LIVE_STATUS_SCHEMA, latest_readings)


def read_live_status(spark: SparkSession, status_path: str) -> DataFrame:
    return latest_readings(partials.read_partials(spark, status_path, LIVE_STATUS_SCHEMA)).select(*analytics.status_columns())


def hourly_partials(rows: DataFrame, tz: str = config.ZONE) -> DataFrame:
    """Volume, speed sum and count per local day, hour and sensor."""
    keys = local_day("event_time", tz).alias("day"), local_hour("event_time", tz).alias("hour"), "sensor_id"
    return _add_up_hours(rows.select(*keys, F.col("vehicle_count").alias("total_vehicles"), F.col("avg_speed").alias("speed_sum"), F.lit(1).alias("n")))


def _add_up_hours(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "hour", "sensor_id").agg(
        F.sum("total_vehicles").cast("long").alias("total_vehicles"),
        F.sum("speed_sum").cast("decimal(25,2)").alias("speed_sum"),
        F.sum("n").cast("long").alias("n"),
    )


def start_hourly_profile(
    raw: DataFrame, profile_path: str, checkpoint: str, available_now: bool = False, tz: str = config.ZONE
) -> StreamingQuery:
    """Keep hourly volume and mean speed current; every reading counts however late it arrives."""
    return _start_partials(raw, lambda rows: hourly_partials(rows, tz), profile_path, checkpoint, available_now)


def compact_hourly_profile(spark: SparkSession, profile_path: str) -> None:
    """Merge the stored batches, so that readers open fewer files."""
    partials.compact(spark, profile_path, HOURLY_PROFILE_SCHEMA, _add_up_hours)


def read_hourly_profile(spark: SparkSession, profile_path: str) -> DataFrame:
    sums = _add_up_hours(partials.read_partials(spark, profile_path, HOURLY_PROFILE_SCHEMA))
    mean = F.col("speed_sum").cast("double") / F.col("n")
    return sums.select("day", "hour", "sensor_id", "total_vehicles", mean.alias("avg_hourly_speed"))


# Live windows and late readings ---------------------------------------------------


def is_late(window_minutes: int = config.WINDOW_MINUTES, lateness_minutes: int = config.WATERMARK_MINUTES) -> Column:
    """The message reached the broker too long after its window's end; sensor clocks play no part."""
    end = F.unix_micros(congestion.window_start(F.col("event_time"), window_minutes)) + window_minutes * MICROS_PER_MINUTE
    return F.unix_micros("ingested_at") > end + lateness_minutes * MICROS_PER_MINUTE


def _add_up_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sensor_id", "window_start").agg(F.sum("live_vehicle_count").cast("long").alias("live_vehicle_count"))


def start_late_reading_feed(
    raw: DataFrame, feed_path: str, windows_path: str, checkpoint: str, available_now: bool = False, lateness_minutes: int = config.WATERMARK_MINUTES
) -> StreamingQuery:
    """Add every accepted message to its live five-minute window or, if it comes too late for that, to a feed.

    What is late depends on the message alone, so micro-batches, stops and restarts
    change nothing, and a fast sensor clock closes no window early.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.accepted(ingest.conform_messages(logs.evenly(batch))).select(*LATE_READING_SCHEMA.names[:-1])
        rows = rows.withColumn("window_start", congestion.window_start(F.col("event_time"))).withColumn("late", is_late(lateness_minutes=lateness_minutes)).persist()
        try:
            logs.append_new_rows(batch.sparkSession, rows.where("late").drop("late"), feed_path, logs.MESSAGE_KEY)
            live = rows.where("not late").withColumnRenamed("vehicle_count", "live_vehicle_count")
            partials.store_partial(_add_up_windows(live), windows_path, batch_id)
        finally:
            rows.unpersist()

    writer = raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, config.READING_TRIGGER).start()


def read_live_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """(sensor_id, window_start, live_vehicle_count) of every live window."""
    return _add_up_windows(partials.read_partials(spark, windows_path, LIVE_WINDOW_SCHEMA))


def read_late_readings(spark: SparkSession, feed_path: str, windows_path: str) -> DataFrame:
    """The feed, each late reading with the vehicles that its live window had counted without it."""
    feed = logs.read_stored(spark, feed_path, LATE_READING_SCHEMA)
    counted = feed.join(read_live_windows(spark, windows_path), ["sensor_id", "window_start"], "left")
    return counted.select(*LATE_READING_SCHEMA.names, F.coalesce("live_vehicle_count", F.lit(0)).alias("live_vehicle_count"))


# Congestion windows ----------------------------------------------------------------


def congestion_window_updates(
    raw: DataFrame,
    watermark_minutes: int = config.WATERMARK_MINUTES,
    window_minutes: int = config.WINDOW_MINUTES,
) -> DataFrame:
    """Running window sums; windows closed by the watermark drop late rows and leave state."""
    rows = ingest.accepted(ingest.conform_messages(raw)).withWatermark("event_time", f"{watermark_minutes} minutes")
    sums = congestion.window_sums(
        rows, congestion.exact_message_speed(F.col("speed")), congestion.MESSAGE_SPEED_SCALE, window_minutes
    )
    return sums.select("sensor_id", "window_start", "window_end", "total_vehicle_count", "n", "speed_units")


def start_congestion_windows(
    raw: DataFrame,
    windows_path: str,
    checkpoint: str,
    available_now: bool = False,
    state_partitions: int | None = None,
    **params,
) -> StreamingQuery:
    """The five-minute window job: update mode, 10-minute watermark, a revision per trigger.

    Revisions have the columns of ``congestion_windows``; ``windows.correct_windows``
    completes the windows that missed late readings. With ``state_partitions``, each
    micro-batch is dealt out to as many tasks before it is parsed, which takes most of
    the time: a source may give one task a whole file.
    """
    if state_partitions:
        raw = raw.repartition(state_partitions)

    def store(batch: DataFrame, batch_id: int) -> None:
        windows.store_revisions(congestion.congestion_measures(batch, congestion.MESSAGE_SPEED_SCALE), windows_path, batch_id)

    writer = (
        congestion_window_updates(raw, **params)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    with _state_partitions(raw.sparkSession, state_partitions):
        return _trigger(writer, available_now, config.WINDOW_TRIGGER).start()


def read_congestion_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """Latest revision of every window, with its measures."""
    return congestion.latest_window_revisions(windows.read_window_log(spark, windows_path)).drop("id", "computed_at")


def start_traffic_jobs(
    spark: SparkSession,
    raw: DataFrame,
    folder: str,
    checkpoints: str,
    brokers: str | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the reading-log, window and alert queries over one source definition.

    Each query reads the source itself and keeps its own checkpoint and
    trigger; ``await_any`` ends the job when any of them stops or fails.
    """
    return [
        start_reading_log(raw, f"{folder}/reading_log", f"{folder}/quarantine", f"{checkpoints}/readings", available_now),
        start_congestion_windows(raw, f"{folder}/congestion_windows", f"{checkpoints}/windows", available_now),
        start_critical_alerts(raw, f"{folder}/alert_log", f"{checkpoints}/alerts", available_now),
        start_alert_publish(
            raw, f"{checkpoints}/publish", brokers=brokers, topic_path=f"{folder}/critical_topic", available_now=available_now
        ),
    ]


def await_any(spark: SparkSession) -> None:
    spark.streams.awaitAnyTermination()


def watermark_drop_report(
    spark: SparkSession,
    raw: DataFrame,
    windows_path: str,
    checkpoint: str,
    watermark_minutes: int = config.WATERMARK_MINUTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the window job to completion and report, per micro-batch, the rows its watermark dropped.

    ``raw`` should deliver the topic in fixed batches (for example one file per
    span of broker time with ``max_files_per_trigger=1``), since which rows are
    late depends on how the stream is cut into batches. Rows for a window whose
    end is at or before the watermark leave the aggregate (they still reach
    the reading and alert logs). The report comes from the query's progress
    records, one per batch.
    """
    conf_key = "spark.sql.streaming.numRecentProgressUpdates"
    previous = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, "1000000")
    try:
        q = start_congestion_windows(
            raw, windows_path, checkpoint, True, state_partitions=state_partitions, watermark_minutes=watermark_minutes
        )
        q.awaitTermination()
        progress = q.recentProgress
    finally:
        if previous is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous)
    rows = []
    for p in progress:
        ops = p.stateOperators
        dropped = sum(op.numRowsDroppedByWatermark for op in ops)
        updated = sum(op.numRowsUpdated for op in ops)
        mark = p.eventTime.get("watermark") if p.eventTime else None
        rows.append((p.batchId, p.numInputRows, dropped, mark, updated))
    report = spark.createDataFrame(rows, "batch_id long, input_rows long, rows_dropped_by_watermark long, watermark string, window_updates long")
    return report.select(
        "batch_id",
        "input_rows",
        "rows_dropped_by_watermark",
        F.to_timestamp("watermark").alias("watermark"),
        "window_updates",
    )
