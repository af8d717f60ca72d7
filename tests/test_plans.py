"""Physical plans: filters reach the scan, columns are pruned, no Python in the plan,
and per-key results aggregate instead of ranking raw rows."""

from __future__ import annotations

import pytest

from roadpulse import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["hourly_profile", "hourly_series", "peak_hours", "deployment_ranking", "alert_counts"])
def test_day_filter_reaches_the_scan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001, day="2026-04-04"))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time," in text


def test_columns_are_pruned(spark, sf001):
    text = plan(jobs.hourly_series(spark, sf001, day="2026-04-04"))
    assert "ReadSchema: struct<sensor_id:string,event_time:timestamp,vehicle_count:int>" in text


JOBS = [n for n in dir(jobs) if callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
SKIP = {"current_day", "default_sensor", "readings_day", "alerts_day"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP - {n for n in JOBS if n.startswith("_")}))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["live_status", "dedup_readings", "dedup_alerts", "latest_window_revisions"])
def test_per_key_results_aggregate_raw_rows(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "Window" not in text
    assert "partial_" in text
    if name != "dedup_alerts":  # carries a string column, whose buffer is not fixed-width
        assert "SortAggregate" not in text


def test_day_partitions_are_pruned_on_the_reading_log(spark, sf001, tmp_path):
    from roadpulse.operators import analytics
    from roadpulse.plans import logs
    from roadpulse.sources import tables

    log = str(tmp_path / "log")
    logs.backfill_reading_log(spark, tables.raw_messages(spark, sf001), log, str(tmp_path / "q"))
    stored = spark.read.parquet(log)
    text = plan(analytics.hourly_profile(stored, "2026-04-02"))
    assert "PartitionFilters: [isnotnull(day" in text and "2026-04-01" in text and "2026-04-03" in text
    direct = analytics.hourly_profile(stored.drop("day"), "2026-04-02")
    assert analytics.hourly_profile(stored, "2026-04-02").exceptAll(direct).count() == 0
