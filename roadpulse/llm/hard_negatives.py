"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of integer vectors. In every block of candidates a cover
tree is built over the vectors with one more component, which gives all of them the
same norm; the distance to an anchor then falls as the score rises, and the radius
that a node covers bounds the scores below it. A search descends into the node with
the highest bound first, leaves out nodes whose scores all lie outside the wanted
range or behind the rows found, and takes the exact score of every row it keeps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

# Candidates in a tree, and anchors that search it in one task.
BLOCK_ROWS, GROUP_ANCHORS = 4096, 16_384
# Nodes that a search opens at a time.
STEP_NODES = 32

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Components are rounded down to whole numbers of this part of one, which makes scores exact.
PARTS = 256


class CoverTree:
    """A cover tree over the rows of ``x``; every row is one node.

    The rows below a node lie within its radius, and the radii at least halve from
    each level to the next. Copies of a node's row are its direct children. Nodes are
    numbered level by level, so that a node's children follow each other; ``rows``
    gives their places in ``x``.
    """

    def __init__(self, x: np.ndarray) -> None:
        norms = np.einsum("ij,ij->i", x, x)
        self.norm = norms.max()
        added = np.sqrt(self.norm - norms)

        def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            square = norms[a][:, None] + norms[b] - 2 * (x[a] @ x[b].T)
            return np.sqrt(np.maximum(square, 0) + (added[a][:, None] - added[b]) ** 2)

        radius, children = np.zeros(len(x)), [[] for _ in range(len(x))]
        below = [(0, np.arange(1, len(x)), distances(np.zeros(1, int), np.arange(1, len(x)))[0])]
        while below:
            node, rows, far = below.pop()
            radius[node] = far.max(initial=0)
            if not radius[node]:
                children[node] = rows.tolist()
                continue
            free = np.arange(len(rows))
            while len(free):
                # The first free row becomes a child and takes all free rows near it, then the next.
                heads, left = free[:64], np.ones(len(free), bool)
                for k, near in enumerate(distances(rows[heads], rows[free])):
                    if left[k]:
                        taken = left & (near <= radius[node] / 2)
                        taken[k] = left[k] = False
                        left &= ~taken
                        children[node].append(int(rows[heads[k]]))
                        if taken.any():
                            below.append((children[node][-1], rows[free[taken]], near[taken]))
                free = free[left]

        order, first = [0], np.empty(len(x), np.int64)
        for node in range(len(x)):
            first[node] = len(order)
            order += children[order[node]]
        self.rows = np.array(order)
        self.x, self.radius = x[self.rows], radius[self.rows]
        self.first, self.last = first, np.append(first[1:], len(x))

    def best(self, q: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int, ranges: list[tuple[float, float]]) -> list[list[tuple[int, int]]]:
        """For each range of scores the first ``k`` wanted rows in it, as (score, id): high scores first, then small ids.

        ``ids`` and ``wanted`` follow the numbers of the nodes.
        """
        both = q @ q + self.norm
        slack = 1e-9 * both + 0.5  # scores are whole; bounds are not exact
        found, need, most = [[] for _ in ranges], np.array([r[0] for r in ranges], float), max(r[1] for r in ranges)
        nodes, highest, step = np.empty(0, np.int64), np.empty(0), [slice(0, 1)]
        while step:
            rows = step[0] if len(step) == 1 else np.concatenate([np.arange(s.start, s.stop) for s in step])
            score = self.x[rows] @ q
            usable = np.where(wanted[rows], score, np.nan)
            for i, (_, top) in enumerate(ranges):
                fits = np.flatnonzero((usable >= need[i]) & (usable <= top))
                if len(fits):
                    if len(fits) > k:  # all that tie with the k-th stay
                        fits = fits[score[fits] >= np.partition(score[fits], -k)[-k]]
                    found[i] = sorted([*found[i], *zip(score[fits].astype(int).tolist(), ids[rows][fits].tolist())], key=lambda r: (-r[0], r[1]))[:k]
                    if len(found[i]) == k:
                        need[i] = found[i][-1][0]
            inner = np.flatnonzero(self.last[rows] > self.first[rows])
            if len(inner):
                radius, far = self.radius[rows][inner], np.sqrt(np.maximum(both - 2 * score[inner], 0))
                some = (both - (far + radius) ** 2) / 2 - slack <= most
                nodes = np.concatenate([nodes, np.arange(len(self.x))[rows][inner[some]]])
                highest = np.concatenate([highest, ((both - np.maximum(far - radius, 0) ** 2) / 2 + slack)[some]])
            ahead = np.flatnonzero(highest >= need.min())
            ahead = ahead[np.argsort(-highest[ahead])]
            step = [slice(self.first[n], self.last[n]) for n in nodes[ahead[:STEP_NODES]]]
            nodes, highest = nodes[ahead[STEP_NODES:]], highest[ahead[STEP_NODES:]]
        return found


def _matrix(vectors: pa.ChunkedArray, exact: type) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1).astype(exact)


def _searched(search: Callable, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of one block's candidates and one group of anchors; ``search`` gives the rows of one anchor."""

    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(candidates) or not len(anchors):
            return schema.empty_table()
        x, q = (_matrix(t["vector"], np.float64) for t in (candidates, anchors))
        if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] >= 2**53:
            raise ValueError("scores of 2^53 or more are not exact; use fewer parts")
        tree = CoverTree(x)
        ids, labels = candidates["id"].to_numpy()[tree.rows], np.array(candidates["label"].to_pylist(), object)[tree.rows]
        rows = [row for vector, anchor in zip(q, anchors.drop_columns("vector").to_pylist()) for row in search(tree, vector, anchor, ids, labels == anchor["label"])]
        return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return run


def _in_blocks(candidates: DataFrame, anchors: DataFrame, blocks: int, groups: int, search: Callable, names: list[str]) -> DataFrame:
    """``search`` over every block of candidates and group of anchors with vectors of one size."""
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    all_of = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    key = [F.size("vector").alias("size"), "block", "anchors"]
    left = candidates.withColumn("block", dealt(blocks)).withColumn("anchors", all_of(groups))
    right = anchors.withColumn("anchors", dealt(groups)).withColumn("block", all_of(blocks))
    pairs = left.withColumn("size", key[0]).groupBy("size", "block", "anchors").cogroup(right.withColumn("size", key[0]).groupBy("size", "block", "anchors"))
    run = _searched(search, pa.schema([(n, pa.int64()) for n in names]))
    # Neither table has columns besides its own; the group's keys are dropped with them.
    keep = lambda t: t.drop_columns(["size", "block", "anchors"])
    return pairs.applyInArrow(lambda c, a: run(keep(c), keep(a)), ", ".join(f"{n} long" for n in names))


def _first(found: DataFrame, per: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
    parts: int = PARTS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels within a range below the positive.

    ``is_anchor`` is a condition on the columns of ``vectors``. An anchor's positives
    are its first ``positives`` other rows of the same label. Returned are anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; a
    positive without such negatives gives no row. High scores come first, ties by
    small id. Rows with a null id, label, vector or component, or one that is not
    finite, take no part; of rows with one id one takes part, the greatest by label and
    components. Vectors of different sizes are not compared.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * parts).cast("long"))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "candidates")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, groups = -(-n // block_rows) or 1, -(-n_anchors // GROUP_ANCHORS) or 1
    candidates, anchors = rows.select("id", "label", "vector"), rows.where("is_anchor").select("id", "label", "vector")

    def same_label(tree: CoverTree, q: np.ndarray, anchor: dict, ids: np.ndarray, same: np.ndarray) -> list[tuple]:
        [found] = tree.best(q, ids, same & (ids != anchor["id"]), positives, [(-np.inf, np.inf)])
        return [(anchor["id"], i, s) for s, i in found]

    def other_labels(tree: CoverTree, q: np.ndarray, anchor: dict, ids: np.ndarray, same: np.ndarray) -> list[tuple]:
        ranges = [(-(-p["score"] * least_percent // 100), p["score"] * most_percent // 100) for p in anchor["positives"]]
        return [(anchor["id"], p["id"], i, p["score"], s) for p, found in zip(anchor["positives"], tree.best(q, ids, ~same, negatives, ranges)) for s, i in found]

    near = _first(_in_blocks(candidates, anchors, blocks, groups, same_label, ["anchor_id", "id", "score"]), ["anchor_id"], "score", "id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = stored(anchors.join(near, "id"), "positives")
    found = _in_blocks(candidates, known, blocks, groups, other_labels, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
