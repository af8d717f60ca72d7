"""Daily CSV reports and the JSON export: file contents, order, overwrite, empty days."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from roadpulse.plans import exports
from tests.builders import UTC, WINDOWS_DDL, local, readings

DAY = dt.date(2026, 5, 9)


def _file_text(path):
    parts = sorted(glob.glob(f"{path}/*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="") as f:
        return f.read()


def test_readings_report_file(spark):
    out = tempfile.mkdtemp(prefix="report-")
    # Made-up sensor ids with a comma, a quote and a trailing space, to test quoting.
    r = readings(
        spark,
        [
            ("J1, A", local(2026, 5, 9, 0, 0), 1, "10"),
            ('J2 "B"', local(2026, 5, 9, 23, 59, 59, 999999), 2, "9.5"),
            ("J3 ", local(2026, 5, 9, 12, 0, 0, 500000), 3, "100"),
            ("J4", local(2026, 5, 10, 0, 0), 4, "10"),
            ("J5", local(2026, 5, 8, 23, 59, 59), 5, "10"),
        ],
    )
    path = exports.daily_table_report(spark, r, "sensor_readings", DAY, out)
    assert [os.path.basename(f) for f in glob.glob(f"{path}/*.csv")] == [f"sensor_readings_{DAY}.csv"]
    rows = list(csv.reader(io.StringIO(_file_text(path))))
    assert rows[0] == ["id", "sensor_id", "event_time", "processing_time", "vehicle_count", "avg_speed", "ingested_at"]
    assert [x[1] for x in rows[1:]] == ['J2 "B"', "J3 ", "J1, A"]
    assert rows[1][2] == "2026-05-09 23:59:59.999999+05:30"
    assert rows[3][2] == "2026-05-09 00:00:00+05:30"
    assert rows[2][5] == "100.00" and rows[1][5] == "9.50"
    back = exports.read_csv_lines(spark, path, exports.report_columns("sensor_readings")).orderBy("line").collect()
    assert [(x["line"], x["sensor_id"]) for x in back] == [(1, 'J2 "B"'), (2, "J3 "), (3, "J1, A")]
    # A rerun replaces the file.
    exports.daily_table_report(spark, r.limit(0), "sensor_readings", DAY, out)
    assert _file_text(path).strip().splitlines() == [",".join(rows[0])]


def test_windows_report_day_of_start_and_booleans(spark):
    out = tempfile.mkdtemp(prefix="report-")
    start = local(2026, 5, 9, 23, 55)
    rows = [
        (1, "S", start, start + dt.timedelta(minutes=5), 10, Decimal("30.00"), Decimal("-0.2500"), False,
         start + dt.timedelta(minutes=6)),
        (2, "S", local(2026, 5, 9, 0, 0), local(2026, 5, 9, 0, 5), 100, Decimal("1.50"), Decimal("0.6500"), True,
         local(2026, 5, 9, 0, 5, 2)),
    ]
    w = spark.createDataFrame(rows, WINDOWS_DDL)
    path = exports.daily_table_report(spark, w, "congestion_windows", DAY, out)
    lines = list(csv.reader(io.StringIO(_file_text(path))))
    assert [x[0] for x in lines[1:]] == ["1", "2"]
    assert lines[1][3] == "2026-05-10 00:00:00+05:30"
    assert lines[1][6] == "-0.2500" and lines[1][7] == "False" and lines[2][7] == "True"


def test_empty_day_has_header_only(spark):
    out = tempfile.mkdtemp(prefix="report-")
    r = readings(spark, [("S", dt.datetime(2026, 1, 1, tzinfo=UTC), 1, "1")])
    path = exports.daily_table_report(spark, r, "sensor_readings", DAY, out)
    assert _file_text(path).strip() == "id,sensor_id,event_time,processing_time,vehicle_count,avg_speed,ingested_at"
    assert exports.read_csv_lines(spark, path, exports.report_columns("sensor_readings")).count() == 0


def test_json_rows_keep_nulls_and_micros(spark):
    out = tempfile.mkdtemp(prefix="json-")
    df = spark.createDataFrame([(None, dt.datetime(2026, 5, 9, 6, 30, 0, 123456, tzinfo=UTC))], "a string, t timestamp")
    exports.write_json_rows(df, f"{out}/x")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/x/part-*.json")))
    assert '"a":null' in text and ".123456" in text
    assert exports.count_json_rows(spark, "x", f"{out}/x").first()["rows"] == 1


def _tables_folder(spark, tmp_path, readings_df, alerts_df):
    """Write built rows as a table folder, so the writing jobs can read them."""
    from tests.builders import WINDOWS_DDL

    base = str(tmp_path / "tables")
    readings_df.write.parquet(f"{base}/sensor_readings.parquet")
    alerts_df.write.parquet(f"{base}/critical_alerts.parquet")
    spark.createDataFrame([], WINDOWS_DDL).write.parquet(f"{base}/congestion_windows.parquet")
    return base


def _built_tables(spark):
    from tests.builders import alerts

    # Made-up readings: a null-score junction (speed 0), an id with a comma, and a
    # junction with alerts on the day.
    r = readings(
        spark,
        [
            ("J1, A", local(2026, 5, 9, 8, 1), 60, "10"),
            ("J2", local(2026, 5, 9, 17, 1), 120, "0"),
            ("J3", local(2026, 5, 9, 8, 2), 200, "40"),
            ("J3", local(2026, 5, 9, 22, 2), 10, "5"),
        ],
    )
    a = alerts(spark, [("J3", local(2026, 5, 9, 22, 2), 10, "5"), ("J2", local(2026, 5, 9, 17, 1), 120, "0")])
    return r, a


def test_profile_and_ranking_exports_round_trip(spark, tmp_path):
    from roadpulse import writes
    from roadpulse.operators import analytics

    r, a = _built_tables(spark)
    base = _tables_folder(spark, tmp_path, r, a)
    out = str(tmp_path / "out")
    profile = writes.hourly_profile_export(spark, base, day=DAY, out_dir=out)
    expected = analytics.hourly_profile(r, DAY)
    assert profile.drop("line").exceptAll(expected).count() == 0 and profile.count() == expected.count()
    lines = [(x["line"], x["hour"], x["sensor_id"]) for x in profile.orderBy("line").collect()]
    assert [x[1:] for x in lines] == sorted(x[1:] for x in lines)
    ranking = writes.deployment_ranking_export(spark, base, day=DAY, out_dir=out)
    assert ranking.exceptAll(analytics.deployment_ranking(r, a, DAY)).count() == 0
    first = ranking.orderBy("position").first()
    assert first["junction"] == "J2" and first["deployment_score"] is None and first["action"] == "MONITOR"
    assert ",,MONITOR" in _file_text(f"{out}/deployment_ranking_{DAY.isoformat()}.csv")


def test_bundle_and_json_export_counts(spark, tmp_path):
    from roadpulse import writes

    r, a = _built_tables(spark)
    base = _tables_folder(spark, tmp_path, r, a)
    bundle = {x["table_name"]: (x["report_day"], x["rows"]) for x in writes.daily_report_bundle(spark, base, day=DAY, out_dir=str(tmp_path / "b")).collect()}
    assert bundle == {"sensor_readings": (DAY, 4), "congestion_windows": (DAY, 0), "critical_alerts": (DAY, 2)}
    empty = {x["table_name"]: x["rows"] for x in writes.daily_report_bundle(spark, base, day=dt.date(2026, 1, 1), out_dir=str(tmp_path / "e")).collect()}
    assert empty == {"sensor_readings": 0, "congestion_windows": 0, "critical_alerts": 0}
    api = {x["name"]: x["rows"] for x in writes.api_json_export(spark, base, day=DAY, out_dir=str(tmp_path / "j")).collect()}
    assert api == {"live_status": 3, "recent_alerts": 2, "hourly_profile": 4, "deployment_ranking": 3}


def test_an_empty_text_is_not_read_back_as_null(spark, tmp_path):
    rows = spark.createDataFrame([("", "x"), (None, "y"), (" ", "")], "a string, b string")
    path = exports.write_csv(rows.orderBy("b"), f"{tmp_path}/r.csv")
    assert {(r.a, r.b) for r in exports.read_csv_lines(spark, path, ["a", "b"]).collect()} == {("", "x"), (None, "y"), (" ", "")}


def test_lines_are_numbered_over_many_part_files(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/report.csv"
    # Made up: part files of very different sizes, which a task then reads in another order than they are named.
    rows = spark.range(4000, numPartitions=1).selectExpr("cast(id as string) id", "repeat('x', cast(if(id < 50, 1, id % 97) as int)) text")
    exports.write_csv(rows.repartitionByRange(13, F.col("id").cast("int")).sortWithinPartitions(F.col("id").cast("int")), path, single_file=False)
    back = exports.read_csv_lines(spark, path, ["id", "text"])
    assert sorted((r.line, int(r.id)) for r in back.collect()) == [(i + 1, i) for i in range(4000)]
