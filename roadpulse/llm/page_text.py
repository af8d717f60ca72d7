"""The main text of web pages, by a recurrent network that labels blocks.

A page is a sequence of text blocks. Each block is described by its tag path (tag
names, classes and ids, hashed), its words (hashed) and its length. A
bidirectional LSTM reads the whole sequence, so a block is judged by what stands
around it as well. The network is trained on pages whose markup names the parts
of a page; part of the time the paths are hidden, so that it also learns from
words, lengths and neighbours and can label pages whose markup says nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import bytetext as bt

# Pages trained on at most (about), chosen by a hash of their content, and their longest size in characters.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 200_000
PATHS, WORDS, UNITS = 48, 32, 12
WIDTH = PATHS + WORDS + 2

UNSEEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "canvas", "math"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that the next one of their kind closes.
REPEATED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Names that pages give to their parts, as tags, classes or ids.
CONTENT = {"article", "main", "content", "post", "entry", "story"}
SURROUND = {
    "ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "button", "comment", "comments", "consent", "cookie", "cookies", "dialog", "footer", "form",
    "header", "login", "menu", "nav", "navigation", "newsletter", "notice", "popup", "promo", "related", "reply", "select", "share", "sidebar", "social", "sponsored", "subscribe", "textarea",
}


@dataclass
class Blocks(HTMLParser):
    """A page's text blocks: text, with references decoded and white space joined, and path names, outermost first."""

    found: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, tuple(n for _, names in self.open for n in names)))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in UNSEEN:
            self.hidden += 1
        elif tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.end_block()
            if tag in REPEATED and self.open and self.open[-1][0] == tag:
                self.open.pop()
            if tag not in VOID:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                self.open.append((tag, (tag, *re.findall(r"[a-z]+", named.lower()))))

    def handle_startendtag(self, tag, attrs):
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)
            if tag not in INLINE and tag not in VOID:
                self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in UNSEEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag not in INLINE:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def blocks(html: str | None) -> list[tuple[str, tuple[str, ...]]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def named_part(path: tuple[str, ...]) -> float:
    """1 for a block in a named content part, 0 for one in a named surrounding part, NaN if no name tells."""
    for i in range(len(path) - 1, -1, -1):
        if path[i] in CONTENT:
            return 1.0
        if path[i] in SURROUND:
            # A header inside an article may hold its title.
            return np.nan if path[i] == "header" and "article" in path[:i] else 0.0
    return np.nan


def features(page_blocks: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """One row of WIDTH numbers per block."""
    x = np.zeros((len(page_blocks), WIDTH), np.float32)
    if not page_blocks:
        return x
    for row, (_, path) in enumerate(page_blocks):
        for name in set(path):
            x[row, zlib.crc32(name.encode()) % PATHS] = 1
    data, bounds = bt.utf8(pa.array([t for t, _ in page_blocks]))
    starts, ends, before = bt.word_spans(data, bounds)
    of = np.repeat(np.arange(len(x)), np.diff(before))
    np.add.at(x, (of, PATHS + (bt.span_hashes(data, starts, ends) % np.uint64(WORDS)).astype(np.int64)), 1)
    n = np.diff(before)
    x[:, PATHS : PATHS + WORDS] /= np.maximum(n, 1)[:, None]
    x[:, -2] = np.log1p(n) / 5
    x[:, -1] = 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one probability per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"xf": draw(WIDTH, 4 * UNITS), "hf": draw(UNITS, 4 * UNITS), "xb": draw(WIDTH, 4 * UNITS), "hb": draw(UNITS, 4 * UNITS), "o": draw(2 * UNITS + 1, 1)}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction over (time, page, WIDTH); padding keeps the state."""
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        into, states, kept = x @ self.w["x" + way], np.zeros((*x.shape[:2], UNITS), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = into[t] + h @ self.w["h" + way]
            i, f, o, g = _sigmoid(z[:, :UNITS]), _sigmoid(z[:, UNITS : 2 * UNITS] + 1), _sigmoid(z[:, 2 * UNITS : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
            m = mask[t][:, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, new, m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            states[t] = h
        return states, kept

    def _both(self, x: np.ndarray, mask: np.ndarray):
        (forward, kf), (backward, kb) = self._run(x, mask, "f"), self._run(x, mask, "b")
        joined = np.concatenate([forward, backward, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return joined, _sigmoid(joined @ self.w["o"])[..., 0], kf, kb

    def _back(self, x: np.ndarray, kept: list, error: np.ndarray, way: str) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights from the error at its states."""
        dx, dh_w = np.zeros_like(self.w["x" + way]), np.zeros_like(self.w["h" + way])
        dh = dc = np.zeros_like(kept[0][1])
        for t, h, c, i, f, o, g, new, m in reversed(kept):
            dh = dh + error[t]
            live, squashed = np.where(m, dh, 0), np.tanh(new)
            dnew = np.where(m, dc, 0) + live * o * (1 - squashed**2)
            dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), live * squashed * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
            dx += x[t].T @ dz
            dh_w += h.T @ dz
            dh, dc = np.where(m, 0, dh) + dz @ self.w["h" + way].T, np.where(m, 0, dc) + dnew * f
        return {"x" + way: dx, "h" + way: dh_w}

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over blocks with a label (NaN has none)."""
        joined, p, kf, kb = self._both(x, mask)
        known = mask & ~np.isnan(y)
        error = (np.where(known, p - np.nan_to_num(y), 0) / max(1, known.sum())).astype(np.float32)[..., None]
        up = error @ self.w["o"].T
        out = {"o": np.einsum("tbi,tbj->ij", joined, error)}
        return out | self._back(x, kf, up[..., :UNITS], "f") | self._back(x, kb, up[..., UNITS : 2 * UNITS], "b")

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 30, rate: float = 0.01) -> None:
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.w.items()}, 0
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        groups = [order[i : i + 32] for i in range(0, len(order), 32)]
        for _ in range(epochs):
            for at in rng.permutation(len(groups)):
                x, mask = _padded([pages[i] for i in groups[at]])
                y = np.full(mask.shape, np.nan)
                for k, i in enumerate(groups[at]):
                    y[: len(labels[i]), k] = labels[i]
                x[:, rng.random(x.shape[1]) < 0.3, :PATHS] = 0
                step += 1
                for k, g in self.gradients(x, mask, y).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.w[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each page's blocks to be main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Pages of similar length together, about 100,000 blocks with padding at most.
            end = at + 1
            while end < min(len(order), at + 512) and (end - at + 1) * len(pages[order[end]]) <= 100_000:
                end += 1
            some = order[at:end]
            p = self._both(*_padded([pages[i] for i in some]))[1]
            for k, i in enumerate(some):
                out[i] = p[: len(pages[i]), k]
            at = end
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH), np.float32), np.zeros((longest, len(pages)), bool)
    for k, p in enumerate(pages):
        x[: len(p), k], mask[: len(p), k] = p, True
    return x, mask


def train(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> BlockLabeller | None:
    """A labeller trained on about ``sample_pages`` pages, or None if no page names both kinds of parts."""
    rows = pages.where(F.length(html_col).between(1, SAMPLE_CHARS)).select(F.col(html_col).alias("html"))
    share = min(1.0, sample_pages / max(1, rows.count()))
    sample = sorted(r.html for r in rows.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).collect())
    found = [b for b in map(blocks, sample) if b]
    labels = [np.array([named_part(path) for _, path in b]) for b in found]
    if not found or not {0.0, 1.0} <= set(np.concatenate(labels)):
        return None
    model = BlockLabeller()
    model.fit([features(b) for b in found], labels)
    return model


def main_text(pages: DataFrame, model: BlockLabeller | None, html_col: str = "html", text_out: str = "text") -> DataFrame:
    """``pages`` with the blocks labelled as main text in ``text_out``, in page order, two line feeds between.

    Without a model every visible block counts. Null, empty and text-free pages
    give an empty text. All rows and other columns stay; a column named
    ``text_out`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = []
            for at in range(0, len(part), 500):
                found = [blocks(h) for h in part.iloc[at : at + 500]]
                chosen = shared.value.label([features(b) for b in found]) if shared.value else [np.ones(len(b)) for b in found]
                texts += ["\n\n".join(t for (t, _), p in zip(b, ps) if p >= 0.5) for b, ps in zip(found, chosen)]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(text_out, extract(F.col(html_col)))
