"""Text scoring by context-tree weighting over binary-decomposed bytes.

A byte is eight binary decisions, each named by the bits before it. For each
decision, every context of zero to eight preceding bytes has a
Krichevsky-Trofimov estimate, and the tree of contexts mixes all depths by how
well each has coded the training texts. A context that they lack predicts as the
longest part of it that they have.

All contexts of all texts are counted, so the tree grows with the corpus. What
moves between tasks is packed: a chunk of texts sends each of its distinct
contexts once, sorted and compressed, to the part of the tree that has its latest
bytes. The tree is weighted in three steps, from eight bytes to five, to two and
to none, and the probabilities come back the same way. Only contexts of two bytes,
whose number has a fixed bound, pass through the driver. Chunks then ask for the
probabilities of their contexts, a share of all chunks at a time, so that the
answers take little disk.

The unigram baseline counts and looks up words in the same manner. Equal texts are
worked on once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import bytetext as bt
from roadpulse.llm.tables import stored

DEPTH = 8
# Depths between which the tree is weighted in separate groups.
MIDDLE, TOP = 5, 2
# Text whose contexts are counted together, and text per part of the tree.
CHUNK_BYTES, PART_BYTES = 6 << 20, 8 << 20
# Shares of the chunks that are scored one after the other.
SHARES = 4
# Contexts sorted at a time, about.
SORTED = 1 << 20
# Contexts weighted at a time within a part.
PIECE = 1 << 16
# Scores travel as whole numbers of this size: 2^-32, about 2e-10.
STEP = 2.0**-32

# White space of every kind counts as a space, as it does between words.
_PLAIN = np.where(bt.SPACE, 0x20, bt.LOWER).astype(np.uint8)
_HALF = np.log(2)

# Decision nodes sorted by (node, code): node, code, zeros, ones, below. A code holds a
# context's bytes, the latest in the highest bits; below is the log probability that the
# longer contexts give to what was seen.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
NODES = "node short, code long, zeros double, ones double, below double"
NODE_TYPES = (np.int16, np.uint64, np.float64, np.float64, np.float64)
# Packed columns of n rows. kind: CONTEXTS, WORDS, or for nodes the group of their latest two bytes.
PACKED = "chunk int, part int, kind int, n int, data binary"
CONTEXTS, WORDS = -1, -2


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))


_LOG_GAMMA_HALF, _LOG_GAMMA_ONE = (_log_gamma(np.arange(1 << 12) + x) for x in (0.5, 1.0))


def _log_gamma_of(counts: np.ndarray, more: float, known: np.ndarray) -> np.ndarray:
    """The log gamma function of whole ``counts`` plus ``more``; ``known`` has it for small ones."""
    out = known[np.minimum(counts, len(known) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(known))
    out[large] = _log_gamma(counts[large] + more)
    return out


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of what each node has seen, mixed with the longer contexts, and the weight of its own estimate."""
    own = _log_gamma_of(zeros, 0.5, _LOG_GAMMA_HALF) + _log_gamma_of(ones, 0.5, _LOG_GAMMA_HALF) - _log_gamma_of(zeros + ones, 1.0, _LOG_GAMMA_ONE) - np.log(np.pi)
    if depth == DEPTH:
        return own, np.ones(len(own))
    mixed = np.logaddexp(own, below) - _HALF
    return mixed, np.exp(own - _HALF - mixed)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _gather(nodes: Nodes, depth: int, top: int) -> tuple[list[tuple], Nodes]:
    """Weights nodes of ``depth`` and all shorter contexts longer than ``top``: the steps for ``_spread``, and the nodes of depth ``top``."""
    node, code, zeros, ones, below = nodes
    steps = []
    for d in range(depth, top, -1):
        mixed, weight = _weigh(zeros, ones, below, d)
        head = code & np.uint64((1 << 64) - (1 << 72 - 8 * d))
        first = _starts(node, head)
        steps.append((zeros, ones, weight, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(node))))))
        node, code = node[first], head[first]
        zeros, ones, below = (np.add.reduceat(x, first) for x in (zeros, ones, mixed))
    return steps, (node, code, zeros, ones, below)


def _spread(steps: list[tuple], sure: np.ndarray, rest: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The state of the longest contexts, from that of the shortest ones."""
    for zeros, ones, weight, up in reversed(steps):
        seen = zeros + ones > 0
        last = np.where(seen, (ones + 0.5) / (zeros + ones + 1), last[up])
        weight = np.where(seen, weight, 1.0)
        sure, rest = sure[up] + rest[up] * weight * last, rest[up] * (1 - weight)
    return sure, rest, last


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of one length, compressed; bytes of the same place in a number stand together, and places that are zero in every number are left out."""
    used, places = [], []
    for c in map(np.ascontiguousarray, columns):
        whole = np.bitwise_or.reduce(c.view(f"u{c.itemsize}"), keepdims=True).view(np.uint8) != 0
        of_place = c.view(np.uint8).reshape(len(c), -1)
        used.append(whole)
        places += [of_place[:, k] for k in np.flatnonzero(whole).tolist()]
    raw = np.empty((len(places), len(columns[0])), np.uint8)
    for row, place in zip(raw, places):
        row[:] = place
    return np.packbits(np.concatenate(used)).tobytes() + pa.compress(raw.ravel(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int, *types) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in types]
    head = -(-sum(sizes) // 8)
    used = np.unpackbits(np.frombuffer(data, np.uint8, head), count=sum(sizes))
    places = iter(np.frombuffer(pa.decompress(memoryview(data)[head:], int(used.sum()) * n, "zstd"), np.uint8).reshape(-1, n))
    out = []
    for t, of_column in zip(types, np.split(used, np.cumsum(sizes)[:-1])):
        out.append(np.zeros(n, t))
        for k in np.flatnonzero(of_column).tolist():
            out[-1].view(np.uint8).reshape(n, -1)[:, k] = next(places)
    return out


def _packed(rows: list[tuple]) -> pa.Table:
    types = [pa.int32()] * 4 + [pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], [f.split()[0] for f in PACKED.split(", ")])


def _rows(table: pa.Table) -> Iterator[tuple]:
    """The rows of a packed table in an order that depends on nothing else."""
    chunk, part, kind, n = (table.column(c).to_numpy() for c in ("chunk", "part", "kind", "n"))
    for i in np.lexsort((part, chunk, kind)).tolist():
        yield int(chunk[i]), int(part[i]), int(kind[i]), int(n[i]), table.column("data")[i].as_py()


def _decisions(code: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The nodes of counted bytes sorted by code; for each of a byte's eight decisions (first axis), its node's place and whether it is a one."""
    level = np.arange(8)[:, None]
    node = ((1 << level) | (symbol.astype(np.int64) >> (8 - level))).astype(np.int16).ravel()
    one = (symbol.astype(np.int64) >> (7 - level) & 1).astype(bool)
    order = np.argsort(node, kind="stable")
    node, codes, bits, counts = node[order], np.tile(code, 8)[order], one.ravel()[order], np.tile(n, 8)[order].astype(np.float64)
    first = _starts(node, codes)
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    zeros, ones = np.add.reduceat(np.where(bits, 0, counts), first), np.add.reduceat(np.where(bits, counts, 0), first)
    return (node[first], codes[first], zeros, ones, np.zeros(len(first))), place.reshape(8, -1), one


def _pieces(code: np.ndarray) -> Iterator[slice]:
    """Cuts sorted contexts into pieces; those that share the latest MIDDLE bytes stay together."""
    heads = code >> np.uint64(64 - 8 * MIDDLE)
    cuts = np.unique(np.searchsorted(heads, heads[::PIECE]))
    return map(slice, cuts.tolist(), [*cuts[1:].tolist(), len(code)])


def _by_latest(data: np.ndarray, bounds: np.ndarray) -> tuple[Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
    """Every byte and end of some texts by the byte before it, some of these latest bytes at a time, and how many each text has.

    Gives their places, the contexts before them and the bytes themselves. Sorting
    takes several times the memory of what is sorted, so contexts are made for one
    group at a time.
    """
    # ENDs between the texts keep contexts from reaching into the text before.
    ends = np.full(DEPTH, bt.END, np.uint8)
    padded = np.concatenate([ends, np.insert(_PLAIN[data], np.repeat(bounds[1:], DEPTH), bt.END)])
    sizes = np.diff(bounds) + 1
    small = np.min_scalar_type(len(padded))
    at = np.repeat(np.arange(len(sizes), dtype=small) * small.type(DEPTH - 1), sizes)
    at += np.arange(len(at), dtype=small)
    latest = padded[DEPTH - 1 :][at]
    order = np.argsort(latest, kind="stable").astype(small)
    contexts = np.ndarray(len(padded) - DEPTH + 1, "<u8", padded, strides=(1,))

    def groups() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        up_to = np.cumsum(np.bincount(latest, minlength=256))
        cuts = up_to[np.append(np.diff(up_to // SORTED) > 0, True)].tolist()
        for i, j in zip([0, *cuts], cuts):
            if i < j:
                start = at[order[i:j]].astype(np.intp)
                yield order[i:j], contexts[start], padded[DEPTH:][start]

    return groups(), sizes


def _keys(code: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of bytes in the order of the latest byte before them, and where each latest byte ends.

    A key is a context without its latest byte, and the byte after it. It names a
    pair of both among those with the same latest byte.
    """
    return code << np.uint64(8) | symbol, np.cumsum(np.bincount((code >> np.uint64(56)).astype(np.uint8), minlength=256))


def _in_order(code: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorts bytes, given by latest byte, by (context, byte): the order, where each new pair begins, and the contexts and keys of these pairs."""
    keys, ends = _keys(code, symbol)
    order, new = np.empty(len(keys), np.int64), np.ones(len(keys), bool)
    for i, j in zip([0, *ends.tolist()], ends.tolist()):
        if i < j:
            by_key = np.argsort(keys[i:j])
            order[i:j], keys[i:j] = by_key + i, keys[i:j][by_key]
            new[i + 1 : j] = keys[i + 1 : j] != keys[i : j - 1]
    first = np.flatnonzero(new)
    return order, first, code[order[first]], keys[first]


def _distinct(code: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts, keys and counts of the pairs that ``_in_order`` finds, without the order, which takes most of its time."""
    keys, ends = _keys(code, symbol)
    new = np.ones(len(keys), bool)
    for i, j in zip([0, *ends.tolist()], ends.tolist()):
        if i < j:
            keys[i:j].sort()
            new[i + 1 : j] = keys[i + 1 : j] != keys[i : j - 1]
    first = np.flatnonzero(new)
    keys = keys[first]
    latest = np.repeat(np.arange(256, dtype=np.uint64) << np.uint64(56), np.diff(np.searchsorted(first, ends), prepend=0))
    return latest | keys >> np.uint64(8), keys, np.diff(np.append(first, len(new)))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and how many words each text has."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j in bt.slices(bounds):
        some = data[bounds[i] : bounds[j]]
        starts, ends, before = bt.word_spans(some, bounds[i : j + 1] - bounds[i])
        hashes.append(bt.span_hashes(some, starts, ends))
        sizes.append(np.diff(before))
    return np.concatenate(hashes), np.concatenate(sizes)


def _part_limits(texts: DataFrame, parts: int) -> np.ndarray:
    """The first context of each part of the tree, so that parts are about equal for ``texts``.

    Parts keep contexts together that share the latest MIDDLE bytes, and each has one latest byte.
    """

    def limits(table: pa.Table) -> pa.Table:
        code = np.concatenate([_distinct(code, symbol)[0] for _, code, symbol in _by_latest(*bt.utf8(table.column("text")))[0]])
        return pa.table({"code": code[:: max(1, len(code) // parts)].view(np.int64)})

    found = texts.groupBy("chunk").applyInArrow(limits, "code long").toArrow().column("code").to_numpy().view(np.uint64)
    return np.unique(np.concatenate([np.arange(256, dtype=np.uint64) << np.uint64(56), found & np.uint64((1 << 64) - (1 << 64 - 8 * MIDDLE))]))


def _by_part(limits: np.ndarray, code: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts of sorted contexts."""
    cuts = np.append(np.searchsorted(code, limits), len(code))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        yield part, slice(int(cuts[part]), int(cuts[part + 1]))


def _by_rest(words: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The parts of words, and which words each has."""
    part = (words % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        yield p, order[cuts[p] : cuts[p + 1]]


def _count(limits: np.ndarray):
    """Packs what each slice of texts has of every part's contexts and words, with how many training rows have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = bt.utf8(batch.column("text"))
            learnt = batch.column("learnt").to_numpy()
            for i, j in bt.slices(bounds, CHUNK_BYTES):
                data, inside = raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                groups, sizes = _by_latest(data, inside)
                more = learnt[i:j] - 1
                more = np.repeat(more.astype(np.result_type(*map(np.min_scalar_type, (more.min(), more.max())))), sizes)
                rows = []
                for at, code, symbol in groups:
                    found = [_distinct(code, symbol)]
                    # That counts every text once; what others count more or less is added.
                    n = more[at]
                    if len(other := np.flatnonzero(n)):
                        order, first, heads, keys = _in_order(code[other], symbol[other])
                        found.append((heads, keys, np.add.reduceat(n[other][order], first, dtype=np.int64)))
                    rows += [(0, p, CONTEXTS, s.stop - s.start, _pack(keys[s], n[s])) for heads, keys, n in found for p, s in _by_part(limits, heads)]
                del groups, more
                words, n_words = _words(data, inside)
                words, which = np.unique(words, return_inverse=True)
                n = np.bincount(which, np.repeat(learnt[i:j], n_words), len(words)).astype(np.int64)
                rows += [(0, p, WORDS, len(at), _pack(words[at], n[at])) for p, at in _by_rest(words, len(limits))]
                yield from _packed(rows).to_batches()

    return count


def _add_up(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of packed rows, sorted, and their counts."""
    keys, n = (np.concatenate(c) for c in zip(*(_unpack(data, n, np.uint64, np.int64) for *_, n, data in rows)))
    order = np.argsort(keys)
    keys = keys[order]
    first = _starts(keys)
    return keys[first], np.add.reduceat(n[order], first)


def _codes(limits: np.ndarray, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts and bytes that a part's keys stand for."""
    return limits[part] >> np.uint64(56) << np.uint64(56) | keys >> np.uint64(8), (keys & np.uint64(255)).astype(np.uint8)


def _group(code: np.ndarray, groups: int) -> np.ndarray:
    """The group of a context: the same for all that share the latest TOP bytes."""
    return (bt.mix(code >> np.uint64(64 - 8 * TOP)) % np.uint64(groups)).astype(np.int64)


def _merge(limits: np.ndarray, groups: int):
    """Adds up a part's counts, and weighs its contexts down to MIDDLE bytes."""

    def merge(table: pa.Table) -> pa.Table:
        rows, out = list(_rows(table)), []
        part = rows[0][1]
        for kind in (CONTEXTS, WORDS):
            if some := [r for r in rows if r[2] == kind]:
                keys, n = _add_up(some)
                out.append((0, part, kind, len(keys), _pack(keys, n)))
                if kind == CONTEXTS:
                    code, symbol = _codes(limits, part, keys)
                    found = [_gather(_decisions(code[s], symbol[s], n[s])[0], DEPTH, MIDDLE)[1] for s in _pieces(code)]
                    nodes = [np.concatenate(c) for c in zip(*found)]
                    group = _group(nodes[1], groups)
                    out += [(0, part, g, int((group == g).sum()), _pack(*(c[group == g] for c in nodes))) for g in np.unique(group).tolist()]
        return _packed(out)

    return merge


def _nodes(rows: list[tuple]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The nodes of packed rows by (node, code), after that order."""
    nodes = [np.concatenate(c) for c in zip(*(_unpack(data, n, *NODE_TYPES) for *_, n, data in rows))]
    order = np.lexsort((nodes[1], nodes[0]))
    return order, [c[order] for c in nodes]


def _short(table: pa.Table) -> pa.Table:
    columns = _gather(_nodes(list(_rows(table)))[1], MIDDLE, TOP)[1]
    return pa.table({f.split()[0]: c.view(np.int64) if c.dtype == np.uint64 else c for f, c in zip(NODES.split(", "), columns)})


def _weighted(counts: DataFrame, limits: np.ndarray, groups: int, tasks: int) -> DataFrame:
    """The score of every byte after every context in ``counts``, packed by part."""
    grouped = counts.where("kind >= 0").repartition(groups, "kind").groupBy("kind")
    short = grouped.applyInArrow(_short, NODES).toArrow()
    if not short.num_rows:
        return counts.limit(0)
    nodes = [short.column(f.split()[0]).to_numpy() for f in NODES.split(", ")]
    nodes[1] = nodes[1].view(np.uint64)
    order = np.lexsort((nodes[1], nodes[0]))
    nodes = [c[order] for c in nodes]
    steps, (_, _, zeros, ones, below) = _gather(nodes, TOP, 0)
    weight, estimate = _weigh(zeros, ones, below, 0)[1], (ones + 0.5) / (zeros + ones + 1)
    top = counts.sparkSession.sparkContext.broadcast((nodes[0].astype(np.int64), nodes[1], _spread(steps, weight * estimate, 1 - weight, estimate)))

    def from_top(table: pa.Table) -> pa.Table:
        """What the shorter contexts make of each decision: the probability of a one so far, the weight left, and the last estimate."""
        rows = list(_rows(table))
        order, nodes = _nodes(rows)
        steps, (node, code, *_) = _gather(nodes, MIDDLE, TOP)
        # Two bytes of context and the node make one number.
        key = lambda node, code: node.astype(np.int64) << 16 | (code >> np.uint64(48)).astype(np.int64)
        at = np.searchsorted(key(*top.value[:2]), key(node, code))
        states = np.empty((3, len(order)))
        states[:, order] = _spread(steps, *(x[at] for x in top.value[2]))
        cuts = np.cumsum([0] + [r[3] for r in rows])
        return _packed([(0, part, kind, n, _pack(*states[:, i : i + n])) for (_, part, kind, n, _), i in zip(rows, cuts.tolist())])

    def from_middle(table: pa.Table, states: pa.Table) -> pa.Table:
        (_, part, _, size, data), = _rows(table)
        keys, n = _unpack(data, size, np.uint64, np.int64)
        code, symbol = _codes(limits, part, keys)
        known = {kind: (_unpack(data, n, *[np.float64] * 3), [0]) for _, _, kind, n, data in _rows(states)}
        scores = []
        for s in _pieces(code):
            nodes, place, one = _decisions(code[s], symbol[s], n[s])
            steps, (_, short, *_) = _gather(nodes, DEPTH, MIDDLE)
            # Each group's states come in the order of its nodes.
            group, state = _group(short, groups), np.empty((3, len(short)))
            for g in np.unique(group).tolist():
                at, (values, done) = np.flatnonzero(group == g), known[g]
                state[:, at] = [v[done[0] : done[0] + len(at)] for v in values]
                done[0] += len(at)
            sure = _spread(steps, *state)[0]
            scores.append(np.log10(np.where(one, sure[place], 1 - sure[place])).sum(0))
        return _packed([(0, part, CONTEXTS, size, _pack(keys, np.rint(np.concatenate(scores) / STEP).astype(np.int64)))])

    states = grouped.applyInArrow(from_top, PACKED).repartition(tasks, "part").groupBy("part")
    return counts.where(F.col("kind") == CONTEXTS).repartition(tasks, "part").groupBy("part").cogroup(states).applyInArrow(from_middle, PACKED)


def _ask(limits: np.ndarray):
    """Packs the distinct contexts and words of a chunk of texts by part."""

    def ask(table: pa.Table) -> pa.Table:
        chunk = table.column("chunk")[0].as_py()
        data, bounds = bt.utf8(table.column("text"))
        rows = []
        for _, code, symbol in _by_latest(data, bounds)[0]:
            heads, keys, _ = _distinct(code, symbol)
            rows += [(chunk, p, CONTEXTS, s.stop - s.start, _pack(keys[s])) for p, s in _by_part(limits, heads)]
        words = np.sort(_words(data, bounds)[0])
        words = words[_starts(words)]
        return _packed(rows + [(chunk, p, WORDS, len(at), _pack(words[at])) for p, at in _by_rest(words, len(limits))])

    return ask


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The scores of the contexts and the counts of the words that chunks ask a part for."""
    out = []
    tables = {kind: _unpack(data, n, np.uint64, np.int64) for _, _, kind, n, data in _rows(known)} if asked.num_rows else {}
    for chunk, part, kind, n, data in _rows(asked):
        keys, values = tables[kind]
        found = values[np.searchsorted(keys, _unpack(data, n, np.uint64)[0])]
        out.append((chunk, part, kind, n, _pack(found)))
    return _packed(out)


def _sums(limits: np.ndarray):
    """Adds up the answers for each text of a chunk."""

    def sums(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, bounds = bt.utf8(table.column("text"))
        groups, sizes = _by_latest(data, bounds)
        rows = list(_rows(answers))
        # Parts follow each other as sorted contexts do.
        found = np.concatenate([_unpack(data, n, np.int64)[0] for _, _, kind, n, data in rows if kind == CONTEXTS])
        scores, done = np.empty(sizes.sum(), np.int64), 0
        for at, code, symbol in groups:
            order, first, *_ = _in_order(code, symbol)
            scores[at[order]] = np.repeat(found[done : done + len(first)], np.diff(np.append(first, len(order))))
            done += len(first)
        del groups, found
        words, n_words = _words(data, bounds)
        words, which = np.unique(words, return_inverse=True)
        n = np.zeros(len(words), np.int64)
        of_part = {part: (size, packed) for _, part, kind, size, packed in rows if kind == WORDS}
        for part, at in _by_rest(words, len(limits)):
            n[at] = _unpack(of_part[part][1], of_part[part][0], np.int64)[0]
        before = np.concatenate([[0], np.cumsum(n_words)])
        known, logs = (np.concatenate([[0], np.cumsum(x[which])])[before] for x in (n > 0, np.log10(n + 1)))
        return pa.table({
            "key": table.column("key"), "score": np.add.reduceat(scores, np.cumsum(sizes) - sizes) * STEP, "n_bytes": sizes,
            "words": n_words, "known": np.diff(known).astype(np.int64), "logs": np.diff(logs),
        })

    return sums


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many training words each part has, and how many different ones."""
    for batch in batches:
        for *_, size, data in _rows(pa.Table.from_batches([batch])):
            n = _unpack(data, size, np.uint64, np.int64)[1]
            yield pa.RecordBatch.from_arrays([pa.array([int(n.sum())]), pa.array([int((n > 0).sum())])], ["n", "kinds"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every text under the weighted context tree and under the unigram baseline.

    Both learn from all rows where ``learn_from`` holds. Returns one row per
    input row: ``id_col``, learnt (whether the row was learnt from), n_tokens
    (words separated by ASCII white space, and one end), n_known (tokens that the
    training texts have), train_tokens, base_score (add-one unigram) and score
    (all bytes and the end; A-Z count as a-z, white space as space), bits_per_byte. A null text is
    empty. Repeated rows are each returned. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("train"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = stored(rows.groupBy("text").agg(F.sum(F.col("train").cast("long")).alias("learnt")).select("text", "learnt", key), "texts")
    total, learnt = texts.agg(F.sum(F.octet_length("text") + 1), F.sum("learnt")).first()
    chunks, parts = (max(1, -(-(total or 0) // size)) for size in (CHUNK_BYTES, PART_BYTES))
    groups = max(8, parts // 4)
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int"))

    limits = _part_limits(texts.where("chunk = 0").select("chunk", "text"), max(16, parts))
    # Many parts are small: those of bytes that are rare.
    tasks = max(8, parts)
    packed = texts.select("text", "learnt").mapInArrow(_count(limits), PACKED)
    counts = stored(packed.repartition(tasks, "part").groupBy("part").applyInArrow(_merge(limits, groups), PACKED), "contexts")
    words = counts.where(F.col("kind") == WORDS)
    n_words, distinct = words.mapInArrow(_totals, "n long, kinds long").agg(F.sum("n"), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    known = stored(_weighted(counts, limits, groups, tasks), "context-scores").unionByName(words)

    found = []
    shares = min(SHARES, chunks)
    for share in range(shares):
        some = texts.where(F.col("chunk") % shares == share).select("chunk", "key", "text").repartition(-(-chunks // shares), "chunk").groupBy("chunk")
        asked = some.applyInArrow(_ask(limits), PACKED).repartition(tasks, "part").groupBy("part")
        answers = asked.cogroup(known.repartition(tasks, "part").groupBy("part")).applyInArrow(_answer, PACKED)
        sums = some.cogroup(answers.repartition(-(-chunks // shares), "chunk").groupBy("chunk")).applyInArrow(
            _sums(limits), "key binary, score double, n_bytes long, words long, known long, logs double"
        )
        found.append(stored(sums, "scores"))
    # The end of a text counts as a word that every text has.
    ends = learnt or 0
    tokens, kinds = (n_words or 0) + ends, distinct + (ends > 0)
    n_tokens = F.col("words") + 1
    scored = reduce(DataFrame.union, found).select(
        "key", n_tokens.alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
    return rows.select(F.col("id").alias(id_col), F.col("train").alias("learnt"), key).join(scored, "key").drop("key")
