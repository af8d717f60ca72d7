"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from roadpulse.session import new_run_dir, work_dir


def test_work_dir_uses_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_dirs_are_fresh(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark) + "/x-")
