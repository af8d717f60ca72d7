"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.hard_negatives import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, rank int"


def expected(rows: list[tuple]) -> set[tuple]:
    rows = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, q in (r for r in rows if r[0] % 10 == 0):
        scores = sorted(((-int(v @ q), j, other) for j, other, v in rows if j != i and len(v) == len(q)))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, j) for s, j, other in scores if other != label and -30 * p <= -100 * s <= -90 * p][:10]
            out |= {(i, positive, k, j, -p, -s) for k, (s, j) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_negatives_equal_a_full_comparison(spark, block_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 6))[rng.integers(0, 12, 300)] + rng.normal(size=(300, 6)) * 0.3
    vectors[100:180] = vectors[100]  # a large group of copies
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v], 7) for i, v in enumerate(vectors)]
    rows += [(1000, None, [1.0] * 6, 7), (1010, 1, None, 7), (1020, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], 7), (1030, 1, [math.nan] * 6, 7)]
    rows += [(1040, 1, [math.inf] * 6, 7), (1050, 2, [0.0] * 6, 7), (1060, 1, [1.0, 1.0], 7), (1061, 1, [1.0, 0.5], 7), (1062, 2, [0.5, 0.5], 7)]
    table = spark.createDataFrame(rows + rows[:30], COLUMNS)
    out = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
    assert {tuple(r) for r in out} == expected(rows) and len(out) == len({tuple(r) for r in out}) > 500


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0)], COLUMNS)
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
