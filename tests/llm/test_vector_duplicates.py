"""Linked vectors against all cosines in double precision."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import vector_duplicates as vector_module
from roadpulse.llm.tables import stored
from roadpulse.llm.vector_duplicates import vector_duplicates


def test_equals_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 32))
    near = centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 32)) * rng.uniform(0, 0.45, (200, 1))
    vectors = np.vstack([near, near[:5], near[:5] * 3, rng.normal(size=(60, 32))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    part = np.arange(len(vectors))
    for _ in vectors:
        part = np.minimum(part, np.where(linked, part, len(part)).min(axis=1))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(frame).collect()}
    want = {i: (int(linked[i].sum()), int(part[i]), part[i] == i) for i in range(len(vectors))}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert vector_duplicates(frame.limit(0)).count() == 0


def test_passes_and_units_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + rng.normal(size=(300, 16)) * 0.1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    written = []
    monkeypatch.setattr(vector_module, "stored", lambda df, label: written.append((label, stored(df, label))) or written[-1][1])
    monkeypatch.setattr(vector_module, "UNIT", 100)
    monkeypatch.setattr(vector_module, "PASS_ROWS", 2_000)
    assert {r.vec_id: r.n_links for r in vector_duplicates(frame).collect()} == dict(enumerate(linked.tolist()))
    assert sum(label == "vector-links" for label, _ in written) > 1


def test_a_stored_table_leaves_no_shuffle_files(spark):
    shuffles = lambda: {f for base in Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("blockmgr-*") for f in base.rglob("shuffle_*.data")}
    before = shuffles()
    stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "freed")
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before
