"""The log audit: hand-computed counts, and the stored tables against SQL."""

from __future__ import annotations
from roadpulse.operators import audit, ingest
from tests.builders import alerts, local, message, raw, readings


def test_lost_repeated_and_unsent_rows(spark):
    noon, ts = local(2026, 5, 9, 12), "2026-05-09T06:30:00+00:00"
    # Made up: A was lost, B came twice and was stored once, C is right, D was never sent; 9.996 alerts but is stored as 10.00.
    sent = raw(spark, [message("A", ts, 1, 50), message("B", ts, 1, 50), message("B", ts, 1, 50), message("C", ts, 1, 9.996), message("A ", ts, 1, 9), b"broken"])
    stored = readings(spark, [("B", noon, 1, 50), ("C", noon, 1, 10), ("D", noon, 1, 50), ("A ", noon, 1, 9)])
    raised = alerts(spark, [("C", noon, 1, 10), ("C", noon, 1, 10)])
    out = audit.log_audit(ingest.accepted(ingest.conform_messages(sent)), stored, raised).collect()
    assert sorted((r.log, r.sensor_id, str(r.avg_speed), r.sent, r.stored) for r in out) == [
        ("critical_alerts", "A ", "9.00", 1, 0), ("critical_alerts", "C", "10.00", 1, 2),
        ("sensor_readings", "A", "50.00", 1, 0), ("sensor_readings", "B", "50.00", 2, 1), ("sensor_readings", "D", "50.00", 0, 1),
    ]
