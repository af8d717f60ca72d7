"""Whole-batch text primitives on the UTF-8 bytes of Arrow columns.

Functions here work on all texts of an Arrow batch at once with numpy, so the
cost per byte is a few machine operations instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space that separates words: space and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Byte values with A-Z mapped to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes worked on at a time; one longer text is still taken whole.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's bounds (one more than rows); null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    if len(column) == 0 or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or one row where that is longer."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each row (one more than rows)."""
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = np.flatnonzero(np.diff(bounds))
    first[bounds[full]] = word[bounds[full]]
    last[bounds[full + 1] - 1] = word[bounds[full + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(name: str, base: int, n: int) -> np.ndarray:
    """At least ``n`` powers; those that only a text longer than a slice needs are not kept."""
    if n <= len(_powers.get(name, ())):
        return _powers[name]
    steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    steps[0] = 1
    made = np.cumprod(steps, dtype=np.uint64)
    if n <= SLICE_BYTES + 1:
        _powers[name] = made
    return made


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes with A-Z in lower case; it depends on nothing else."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(data) + 1
    total = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * _power("up", _BASE, n)[: n - 1], out=total[1:])
    raw = (total[ends] - total[starts]) * _power("down", _BASE_INVERSE, n)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


END = 255  # never occurs in UTF-8


def histories(data: np.ndarray, bounds: np.ndarray, depth: int = 3) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Every byte and an END after each row, the ``depth`` bytes before each of them, and the new row bounds.

    A-Z become a-z. Before a row's first byte stand ENDs.
    """
    rows = len(bounds) - 1
    data = np.insert(LOWER[data], bounds[1:], END)
    bounds = bounds + np.arange(rows + 1)
    before = []
    for back in range(1, depth + 1):
        b = np.full(len(data), END, np.uint8)
        b[back:] = data[:-back]
        for k in range(back - 1):  # these reach into the row before
            at = bounds[:-1] + k
            b[at[at < bounds[1:]]] = END
        before.append(b)
    return data, before, bounds
