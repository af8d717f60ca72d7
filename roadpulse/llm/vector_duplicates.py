"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c. After one random
rotation, which spreads the distance evenly, the vectors are cut into blocks. If
two vectors are within the whole distance, then in at least one block they are
within that block's share of it. So a range join per block, over a grid on the
block's first two coordinates, finds every pair; the pairs it finds are confirmed
by their full cosine, and counted in the first block that finds them.

Equal vectors are one before the join. A crowded grid cell is split by hash, so
no task holds more than two units of about UNIT vectors; each task reports link
counts and a spanning forest of its links, never the pairs themselves.

The more vectors, the more tasks each is sent to. So the tasks run in passes, and
in one pass only about COPIES times as many vectors as there are wait on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import stored

BLOCKS, UNIT, TILE = 4, 32_768, 1_024
# Vectors sent in one pass: so many times the table, but at least PASS_ROWS.
COPIES, PASS_ROWS = 3, 500_000


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _cuts(size: int) -> np.ndarray:
    """Bounds of the blocks."""
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (row, column or row as negative) that join what ``linked`` joins: each node with its smallest reachable row."""
    rows, columns = linked.shape
    up, none = np.arange(rows), rows
    while True:
        down = np.where(linked, up[:, None], none).min(0)
        new = np.minimum(up, np.where(linked, down[None, :], none).min(1))
        if (new == up).all():
            return up, down
        up = new


def _unit(x: np.ndarray) -> np.ndarray:
    """The vectors in double precision at length one, rotated."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)) @ _rotation(x.shape[1])


def _compare(a: np.ndarray, b: np.ndarray, block: int, budget: float, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some rows of ``a``, some of ``b``, and which of them link and are first found in ``block``."""
    cuts = _cuts(a.shape[1])

    def near(k: int) -> np.ndarray:
        x, y = a[:, cuts[k] : cuts[k + 1]], b[:, cuts[k] : cuts[k + 1]]
        share = budget * (cuts[k + 1] - cuts[k]) / a.shape[1]
        # The squared distance as one product.
        left = np.column_stack([-2 * x, (x * x).sum(1), np.ones(len(x))])
        return left @ np.column_stack([y, np.ones(len(y)), (y * y).sum(1)]).T <= share + 1e-9

    found = near(block)
    rows, columns = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
    found, a, b = found[np.ix_(rows, columns)], a[rows], b[columns]
    if len(rows):
        found &= a @ b.T >= cosine
    for k in range(block if found.any() else 0):
        found &= ~near(k)
    return rows, columns, found


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``cosine`` (above 0).

    Returns one row per input row: ``id_col``, n_links (other rows linked
    directly), component_id (smallest id reachable, itself included), kept (id =
    component_id). Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, nor do vectors of different length.
    A null id takes part, but is never a component's id unless all are null.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    budget = 2 - 2 * cosine
    # Single precision is kept as it is; every comparison is in double precision.
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind = np.float32 if single else np.float64
    v = F.col(vector_col).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce((F.size("v") > 0) & F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    # The key stands for the exact components (minus zero is zero).
    keyed = rows.withColumn("key", F.when(usable, F.unhex(F.sha2(F.array_join(F.transform("v", lambda x: F.hex((x + F.lit(0).cast("float")).cast("string").cast("binary"))), " "), 256))))
    distinct = keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    distinct = stored(distinct.withColumn("k", F.monotonically_increasing_id()), "vectors")

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector with its grid cell in each block."""
        for part in parts:
            lengths = part.column("v").value_lengths().to_numpy()
            for size in np.unique(lengths):
                some = part.filter(pa.array(lengths == size))
                given = some.column("v").flatten().to_numpy().reshape(-1, size)
                x = _unit(given)
                data = pa.array([r.tobytes() for r in given], pa.binary())
                cuts = _cuts(int(size))
                for block in range(len(cuts) - 1):
                    width = np.sqrt(budget * (cuts[block + 1] - cuts[block]) / size) * 1.000001 + 1e-6
                    first = np.floor(x[:, cuts[block]] / width).astype(np.int64)
                    second = np.floor(x[:, min(cuts[block] + 1, cuts[block + 1] - 1)] / width).astype(np.int64)
                    fill = lambda value: pa.array(np.full(len(x), value, np.int64))
                    yield pa.RecordBatch.from_arrays([some.column("k"), some.column("copies"), data, fill(size), fill(block), pa.array(first), pa.array(second)], ["k", "copies", "x", "size", "block", "p", "q"])

    placed = distinct.select("k", "copies", "v").mapInArrow(place, "k long, copies long, x binary, size long, block long, p long, q long")
    cell = ["size", "block", "p", "q"]
    # A cell's units: one table row for each cell that holds a vector.
    units = stored(placed.groupBy(*cell).agg(F.count("*").alias("held"), F.ceil(F.count("*") / UNIT).alias("units")), "vector-cells")
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("d")
    near = units.select(*cell, "units", around).select("size", "block", (F.col("p") + F.col("d.i")).alias("p"), (F.col("q") + F.col("d.j")).alias("q"), F.col("p").alias("p2"), F.col("q").alias("q2"), F.col("units").alias("units2"))
    tasks = stored(near.join(units, cell).groupBy(*cell, "units", "held").agg(F.collect_list(F.struct("p2", "q2", "units2")).alias("near"), F.sum("units2").alias("sent")), "vector-tasks")
    copies = tasks.agg(F.sum(F.col("held") * F.col("sent"))).first()[0] or 0
    passes = max(1, -(-copies // max(PASS_ROWS, COPIES * distinct.count())))
    own = F.struct(F.col("p"), F.col("q"), F.pmod(F.xxhash64("k"), F.col("units")).alias("u"))
    others = F.flatten(F.transform("near", lambda n: F.transform(F.sequence(F.lit(0), n["units2"] - 1), lambda u: F.struct(n["p2"].alias("p"), n["q2"].alias("q"), u.cast("long").alias("u")))))
    sent = placed.join(tasks, cell).select("k", "copies", "x", "size", "block", own.alias("own"), F.explode(others).alias("other"))
    pairs = sent.select("k", "copies", "x", "size", "block", (F.col("own") > F.col("other")).alias("side"), F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        """Within one pair of units: each vector's links, and edges that join what is linked."""
        size, block = int(group["size"].iloc[0]), int(group.block.iloc[0])
        same = group.one.iloc[0] == group.two.iloc[0]
        x = _unit(np.frombuffer(b"".join(group.x), kind).reshape(-1, size))
        key, copies, side = group.k.to_numpy(), group.copies.to_numpy(), group.side.to_numpy(bool)
        left = np.flatnonzero(~side)
        right = left if same else np.flatnonzero(side)
        n, edges = np.zeros(len(x), np.int64), []
        for i in range(0, len(left), TILE):
            for j in range(i if same else 0, len(right), TILE):
                a, b = left[i : i + TILE], right[j : j + TILE]
                rows, columns, found = _compare(x[a], x[b], block, budget, cosine)
                if same and i == j:
                    found &= rows[:, None] < columns
                if not found.any():
                    continue
                a, b = a[rows], b[columns]
                n[a] += found @ copies[b]
                n[b] += copies[a] @ found
                up, down = _forest(found)
                edges += [(key[a[r]], key[a[m]]) for r, m in enumerate(up) if m != r]
                edges += [(key[b[c]], key[a[m]]) for c, m in enumerate(down) if m < len(a)]
        some = np.flatnonzero(n)
        e = pd.DataFrame(edges, columns=["k", "to"], dtype="Int64").drop_duplicates()
        counted = pd.DataFrame({"k": key[some], "to": None, "n": n[some]}).astype({"k": "Int64", "to": "Int64"})
        return pd.concat([counted, e.assign(n=0)], ignore_index=True)

    group = ["size", "block", "one", "two"]
    turn = F.pmod(F.xxhash64(*group), F.lit(passes))
    parts = [stored(pairs.where(turn == i).groupBy(*group).applyInPandas(link, "k long, to long, n long"), "vector-links") for i in range(passes)]
    linked = reduce(DataFrame.unionAll, parts)
    counts = linked.where("to is null").groupBy("k").agg(F.sum("n").alias("n"))
    parts = connected_components(linked.where("to is not null").select(F.col("k").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "k")
    named = distinct.select("key", "k", "id", "copies").join(parts, "k", "left").withColumn("component", F.coalesce("component", "k"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = named.join(least, "component").join(counts, "k", "left").select("key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return keyed.select("id", "key").join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), component.isNull()).alias("kept")
    )
