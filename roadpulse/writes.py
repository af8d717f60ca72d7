"""Jobs that write to storage and return what they wrote, read back.

Like ``roadpulse.jobs``, each takes a session and the folder holding the stored
tables. Output goes to ``out_dir``; when it is not given, each run takes a
fresh folder under the shared work folder (``spark.checkpoint.dir``). Streaming
jobs here run over the raw-topic table as a file source until every message is
processed (``availableNow``), then return the table they maintain.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import config
from roadpulse.functions.clock import as_date
from roadpulse.jobs import readings_day, current_day
from roadpulse.operators import analytics, congestion, history, ingest
from roadpulse.plans import exports, logs, windows
from roadpulse.schemas import ALERT_LOG_COLUMNS, ALERT_LOG_SCHEMA, READING_LOG_COLUMNS, READING_LOG_SCHEMA
from roadpulse.session import new_run_dir
from roadpulse.sources import tables
from roadpulse.streaming import jobs as streams


# The last local day of the archived topic, which retention counts back from.
LAST_ARCHIVED_DAY = "2026-04-04"


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """The given output folder, or a fresh one under the shared work folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, label)


# Messages and quarantine -------------------------------------------------------


def rejected_readings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the raw messages that cannot become stored readings, with a reason."""
    out = _out(spark, out_dir, "quarantine")
    conformed = ingest.conform_messages(tables.raw_messages(spark, base))
    logs.store_rejected(spark, conformed, f"{out}/quarantine")
    return logs.read_quarantine(spark, f"{out}/quarantine")


def _publish(messages: DataFrame, path: str, brokers: str | None) -> None:
    """Send messages to Kafka, or write them as Parquet partitioned by topic."""
    if brokers:
        messages.select("topic", "key", F.col("value").cast("binary").alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        ).save()
    else:
        messages.write.mode("overwrite").partitionBy("topic").parquet(path)


def route_messages(
    spark: SparkSession, base: str, out_dir: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Encode stored readings as keyed messages and write them to their topics.

    With ``brokers`` the messages go to Kafka; otherwise to a Parquet folder per
    topic with Kafka's columns, which is read back.
    """
    out = _out(spark, out_dir, "route")
    messages = ingest.route_messages(tables.sensor_readings(spark, base))
    _publish(messages, f"{out}/topics", brokers)
    if brokers:
        return messages
    return spark.read.parquet(f"{out}/topics").select("id", "topic", "key", "value")


def alert_messages(
    spark: SparkSession, base: str, out_dir: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Encode stored alerts as unkeyed messages and write them to the critical topic."""
    out = _out(spark, out_dir, "alert-messages")
    messages = ingest.alert_messages(tables.critical_alerts(spark, base)).withColumn(
        "topic", F.lit(config.CRITICAL_TOPIC)
    )
    _publish(messages, f"{out}/topics", brokers)
    if brokers:
        return messages.select("id", "key", "value")
    return spark.read.parquet(f"{out}/topics").select("id", "key", "value")


# Reading log -------------------------------------------------------------------


def reading_log_backfill(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    ranges: dict[int, tuple[int, int]] | None = None,
    runs: int = 1,
) -> DataFrame:
    """Backfill the day-partitioned reading log from the raw topic and read it back.

    Writes merge on ``(partition, offset)``, so running the load again
    (``runs`` > 1, or a later call with the same ``out_dir``) adds nothing.
    """
    out = _out(spark, out_dir, "backfill")
    raw = tables.raw_messages(spark, base)
    for _ in range(runs):
        logs.backfill_reading_log(spark, raw, f"{out}/reading_log", f"{out}/quarantine", ranges)
    return logs.offset_range(logs.read_reading_log(spark, f"{out}/reading_log"), ranges)


def retention_purge(
    spark: SparkSession, base: str, as_of=None, out_dir: str | None = None, days: int = config.RETENTION_DAYS
) -> DataFrame:
    """Purge readings older than ``days`` days before ``as_of`` from the reading log; return the kept rows.

    The stored readings are loaded into a managed table partitioned by local
    day (a database created for this run), whole expired days are dropped
    through the catalog, and the table is read back. Windows and alerts are
    not touched.
    """
    readings = tables.sensor_readings(spark, base)
    day = as_date(as_of) if as_of is not None else current_day(spark, readings, "ingested_at")
    out = _out(spark, out_dir, "retention")
    database = "roadpulse_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/warehouse'")
    table = f"{database}.reading_log"
    logs.create_reading_log_table(spark, table, readings)
    logs.purge_expired_days(spark, table, day, days)
    return spark.table(table).select(
        "id", "sensor_id", "event_time", "processing_time", "vehicle_count", "avg_speed", "ingested_at"
    )


# Reports -----------------------------------------------------------------------


def _daily_report(spark: SparkSession, base: str, table_name: str, day, out_dir, tz: str) -> DataFrame:
    """Write one stored table's daily CSV and read the file back line by line."""
    d = readings_day(spark, base, day, tz)
    out = _out(spark, out_dir, "reports")
    table = tables.read_table(spark, base, table_name)
    path = exports.daily_table_report(spark, table, table_name, d, out, tz)
    return exports.read_csv_lines(spark, path, exports.report_columns(table_name))


def daily_report_readings(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """Export one local day of the reading log as CSV, newest reading first; read the file back."""
    return _daily_report(spark, base, "sensor_readings", day, out_dir, tz)


def daily_report_windows(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """Export one local day of the window revision log as CSV, newest window first."""
    return _daily_report(spark, base, "congestion_windows", day, out_dir, tz)


def daily_report_alerts(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """Export one local day of the alert log as CSV, newest alert first."""
    return _daily_report(spark, base, "critical_alerts", day, out_dir, tz)


def daily_report_bundle(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """The nightly job: all three daily reports for one local day, with their data line counts."""
    d = readings_day(spark, base, day, tz)
    out = _out(spark, out_dir, "reports")
    stored = {n: tables.read_table(spark, base, n) for n in exports.REPORT_TIME_COLUMN}
    return exports.daily_report_bundle(spark, stored, d, out, tz)


def hourly_profile_export(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """Export the day's hourly profile as CSV and read it back with its types."""
    d = readings_day(spark, base, day, tz)
    out = _out(spark, out_dir, "reports")
    profile = analytics.hourly_profile(tables.sensor_readings(spark, base), d, tz)
    path = exports.hourly_profile_csv(profile, exports.report_path(out, "hourly_profile", d))
    return exports.read_hourly_profile_csv(spark, path)


def deployment_ranking_export(
    spark: SparkSession,
    base: str,
    day=None,
    out_dir=None,
    tz=config.ZONE,
    threshold: Decimal = config.DEPLOY_AT_LEAST,
) -> DataFrame:
    """Export the day's deployment ranking as CSV and read it back with its types."""
    d = readings_day(spark, base, day, tz)
    out = _out(spark, out_dir, "reports")
    ranking = analytics.deployment_ranking(
        tables.sensor_readings(spark, base), tables.critical_alerts(spark, base), d, tz, threshold
    )
    path = exports.deployment_ranking_csv(ranking, exports.report_path(out, "deployment_ranking", d))
    return exports.read_deployment_ranking_csv(spark, path)


def api_json_export(spark: SparkSession, base: str, day=None, out_dir=None, tz=config.ZONE) -> DataFrame:
    """Write the four dashboard results for the day as JSON rows in the order they are served; count the objects written."""
    d = readings_day(spark, base, day, tz)
    out = _out(spark, out_dir, "api")
    readings = tables.sensor_readings(spark, base)
    alerts = tables.critical_alerts(spark, base)
    results = {
        "live_status": analytics.live_status(readings).orderBy("sensor_id"),
        "recent_alerts": analytics.recent_alerts(alerts).orderBy("position"),
        "hourly_profile": analytics.hourly_profile(readings, d, tz).orderBy("hour", "sensor_id"),
        "deployment_ranking": analytics.deployment_ranking(readings, alerts, d, tz).orderBy("position"),
    }
    counted = []
    for name, df in results.items():
        path = exports.write_json_rows(df, f"{out}/{as_date(d).isoformat()}/{name}")
        counted.append(exports.count_json_rows(spark, name, path))
    result = counted[0]
    for c in counted[1:]:
        result = result.unionByName(c)
    return result


def dashboard_history(spark: SparkSession, base: str, out_dir: str | None = None, tz: str = config.ZONE) -> DataFrame:
    """Write the four dashboard results as they stood at the end of every local day; return the live status of all days."""
    out = _out(spark, out_dir, "history")
    readings, alerts = tables.sensor_readings(spark, base), tables.critical_alerts(spark, base)
    live = history.live_status_history(readings, tz)
    results = {
        "live_status": (live, ["position"]),
        "recent_alerts": (history.recent_alerts_history(alerts, readings, tz=tz), ["position"]),
        "hourly_profile": (analytics.hourly_profile_all_days(readings, tz), ["hour", "sensor_id"]),
        "deployment_ranking": (analytics.deployment_ranking_daily(readings, alerts, tz), ["position"]),
    }
    for name, (df, order) in results.items():
        served = [c for c in df.columns if c != "day" and not (name == "live_status" and c == "position")]
        exports.write_daily_json_rows(df, f"{out}/{name}", order, served)
    return live


# Streaming -------------------------------------------------------------------


def _cores(spark: SparkSession) -> int:
    """State partitions for a replay of the table folder: one per core."""
    return spark.sparkContext.defaultParallelism


def _topic_stream(spark: SparkSession, base: str, topic: str = tables.TRAFFIC_RAW) -> DataFrame:
    """A stored topic streamed as a file source: a folder of files, or one file among the tables."""
    path = tables.table_path(base, topic)
    return streams.file_source(spark, path) if logs.is_folder(spark, path) else streams.file_source(spark, base, glob=f"{topic}.parquet")


def stream_reading_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the reading-log stream over the whole raw topic; return the log."""
    out = _out(spark, out_dir, "stream-readings")
    q = streams.start_reading_log(
        _topic_stream(spark, base), f"{out}/reading_log", f"{out}/quarantine", f"{out}/checkpoint", available_now=True
    )
    q.awaitTermination()
    return logs.read_reading_log(spark, f"{out}/reading_log")


def stream_critical_alerts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert stream over the whole raw topic; return the alert log."""
    out = _out(spark, out_dir, "stream-alerts")
    q = streams.start_critical_alerts(_topic_stream(spark, base), f"{out}/alert_log", f"{out}/checkpoint", True)
    q.awaitTermination()
    return logs.read_stored(spark, f"{out}/alert_log", ALERT_LOG_SCHEMA).select(*ALERT_LOG_COLUMNS)


def stream_alert_publish(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Publish alerts from the raw stream to the critical-topic folder; return the messages."""
    out = _out(spark, out_dir, "stream-publish")
    q = streams.start_alert_publish(
        _topic_stream(spark, base), f"{out}/checkpoint", topic_path=f"{out}/critical_topic", available_now=True
    )
    q.awaitTermination()
    return logs.read_stored(spark, f"{out}/critical_topic", "topic string, key binary, value string")


def stream_live_status(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keep live status from the raw stream; return the current status table."""
    out = _out(spark, out_dir, "stream-live")
    q = streams.start_live_status(_topic_stream(spark, base), f"{out}/status", f"{out}/checkpoint", True)
    q.awaitTermination()
    return streams.read_live_status(spark, f"{out}/status")


def stream_hourly_profile(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keep the hourly profile from the raw stream; return the current table."""
    out = _out(spark, out_dir, "stream-hourly")
    q = streams.start_hourly_profile(_topic_stream(spark, base), f"{out}/hourly", f"{out}/checkpoint", True)
    q.awaitTermination()
    return streams.read_hourly_profile(spark, f"{out}/hourly")


def stream_congestion_windows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the watermarked window stream over the raw topic; return each window's latest revision."""
    out = _out(spark, out_dir, "stream-windows")
    q = streams.start_congestion_windows(
        _topic_stream(spark, base), f"{out}/windows", f"{out}/checkpoint", True, state_partitions=_cores(spark)
    )
    q.awaitTermination()
    return streams.read_congestion_windows(spark, f"{out}/windows")


def late_reading_feed(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw topic into live windows, readings that come too late for them into a feed; return the feed."""
    out = _out(spark, out_dir, "late-readings")
    q = streams.start_late_reading_feed(_topic_stream(spark, base), f"{out}/late", f"{out}/windows", f"{out}/checkpoint", True)
    q.awaitTermination()
    return streams.read_late_readings(spark, f"{out}/late", f"{out}/windows")


def corrected_window_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw topic into the window log, correct the windows that missed late readings; return the latest revisions."""
    out = _out(spark, out_dir, "window-log")
    q = streams.start_congestion_windows(
        _topic_stream(spark, base), f"{out}/windows", f"{out}/checkpoint", True, state_partitions=_cores(spark)
    )
    q.awaitTermination()
    windows.correct_windows(spark, tables.raw_messages(spark, base), f"{out}/windows")
    return congestion.latest_window_revisions(windows.read_window_log(spark, f"{out}/windows"))


def live_log_retention(
    spark: SparkSession, base: str, as_of=LAST_ARCHIVED_DAY, out_dir: str | None = None, days: int = config.RETENTION_DAYS
) -> DataFrame:
    """Stream the archived topic into the reading log, purge its expired days in place and let the stream go on; return the log."""
    out = _out(spark, out_dir, "live-log")
    database = "roadpulse_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{out}/warehouse'")
    table = f"{database}.reading_log"

    def run() -> None:
        topic = _topic_stream(spark, base, tables.TRAFFIC_ARCHIVE)
        streams.start_reading_log_table(topic, table, f"{out}/quarantine", f"{out}/checkpoint", True).awaitTermination()

    run()
    if spark.catalog.tableExists(table):
        logs.purge_expired_days(spark, table, as_of, days)
    run()
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], READING_LOG_SCHEMA).select(*READING_LOG_COLUMNS)  # the topic held nothing
    return logs.read_reading_log_table(spark, table).select(*READING_LOG_COLUMNS)


def jdbc_append_readings(
    spark: SparkSession, base: str, url: str, table: str = "sensor_readings", properties: dict | None = None
) -> DataFrame:
    """Append the accepted raw messages to a relational table and read the table back.

    Needs a database the job can reach. Ids are the stable message ids; plain
    inserts are at-least-once, so a replayed batch may add copies.
    """
    from roadpulse.sources import jdbc

    rows = ingest.to_reading_log(ingest.accepted(ingest.conform_messages(tables.raw_messages(spark, base))))
    jdbc.append_readings(rows, url, table, properties)
    return jdbc.read_table(spark, url, table, properties)
