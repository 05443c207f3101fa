"""Benchmark passages inside documents, by Wu-Manber search over words.

Patterns are the word windows of the benchmark items.  A table says for each pair of
neighbouring words how far the next possible match end lies ahead, so most positions
are skipped; where it says 0, the pair's hash selects patterns with that suffix, and
comparing word by word confirms a match.  Many stretches of text advance at once as
numpy arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.llm.columns import add_columns
from pollcount.llm.words import LOWER, NON_ALNUM, blocks, mix, runs, words

#: Benchmark text that one pass over the documents searches for, which bounds what each task holds.
PASS_CHARS = 64 << 20

LANE = 128


class Patterns:
    """Distinct word windows of one length with their items and search tables."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        whole = runs(windows.ravel(), self.length)[::self.length]
        self.whole, one, of = np.unique(whole, return_index=True, return_inverse=True)
        self.windows = windows[one]
        order = np.lexsort((items, of))
        self.items, self.bounds = items[order], np.searchsorted(of[order], np.arange(len(one) + 1))
        bits = max(12, min(24, int(np.log2(max(1, self.windows.size))) + 4))
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, self.length - self.block + 1, np.uint8)
        for end in range(self.block, self.length + 1):
            key = self._key(self.windows[:, end - self.block], self.windows[:, end - 1])
            np.minimum.at(self.shift, key & self.mask, np.uint8(self.length - end))
        self.suffixes = np.unique(self._key(self.windows[:, -self.block], self.windows[:, -1]))

    def _key(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(first * np.uint64(3) + last)

    def find(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence that lies within one text."""
        m, found, which = self.length, [], []
        at = np.arange(m - 1, len(hashes), LANE)
        stop = np.minimum(at + LANE, len(hashes))
        while len(at):
            key = self._key(hashes[at - self.block + 1], hashes[at])
            step = self.shift[key & self.mask].astype(np.int64)
            maybe, suffix = at[step == 0], key[step == 0]
            maybe = maybe[self.suffixes[np.minimum(np.searchsorted(self.suffixes, suffix), len(self.suffixes) - 1)] == suffix] - m + 1
            if len(maybe):
                window = hashes[maybe[:, None] + np.arange(m)]
                place = np.minimum(np.searchsorted(self.whole, runs(window.ravel(), m)[::m]), len(self.whole) - 1)
                same = (self.windows[place] == window).all(axis=1) & (text[maybe] == text[maybe + m - 1])
                found.append(maybe[same])
                which.append(place[same])
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *found]), np.concatenate([none, *which])


def patterns_of(texts: pa.Array, window: int) -> list[Patterns]:
    """Patterns of all items by length; a text of fewer words than ``window`` is one pattern."""
    by_length: dict[int, list] = {}
    for block in blocks(texts):
        w = words(block, NON_ALNUM, LOWER)
        for i in range(len(block)):
            own = w.hashes[w.bounds[i]:w.bounds[i + 1]]
            if n := min(window, len(own)):
                rows = np.lib.stride_tricks.sliding_window_view(own, n)
                by_length.setdefault(n, []).append((rows, np.full(len(rows), block.first + i)))
    return [Patterns(np.concatenate([r for r, _ in rows]), np.concatenate([i for _, i in rows])) for rows in by_length.values()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside an occurrence) and items (ids of the items found).

    Texts and ``benchmark`` (item_id, text) are lower-cased in A-Z; words are runs of
    ASCII letters and digits and of other characters beyond ASCII.  An item of fewer than
    ``window`` words counts as a whole; null texts and items without words match nothing.
    Items with a null id are searched for and reported under the empty id.  A benchmark
    beyond PASS_CHARS is searched for in several passes over the same rows.
    """
    size = F.coalesce(F.sum(F.length("text")), F.lit(0))
    passes = 1 + benchmark.agg(size.alias("n")).first().n // PASS_CHARS
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    out = docs.drop("_covered", "items")
    for i in range(passes):
        items = benchmark.where("text is not null").where(part == i).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").distinct().toArrow()
        out = _search(out, items.column("text").combine_chunks(), items.column("id").combine_chunks(), window, drop if i == passes - 1 else ())
    return out.drop("_covered")


def _search(docs: DataFrame, texts: pa.Array, ids: pa.Array, window: int, drop: tuple[str, ...]) -> DataFrame:
    names = np.array(ids.to_pylist() + [""], object)
    texts = pa.array(texts.to_pylist(), pa.string())
    again = "_covered" in docs.columns
    tables: list[Patterns] = []

    def compute(batch):
        if not tables and len(texts):
            tables.extend(patterns_of(texts, window))
        n_words, n_hit, covers, items = [], [], [], []
        for block in blocks(batch.column("text")):
            w = words(block, NON_ALNUM, LOWER)
            text, covered = w.texts(), np.zeros(len(w.hashes), bool)
            old = [batch.column(c).slice(block.first, len(block)).to_pylist() for c in ("_covered", "items")] if again else None
            own = [set(x) for x in old[1]] if again else [set() for _ in range(len(block))]
            if again:
                covered |= np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(old[0], np.diff(w.bounds))]).astype(bool)
            for p in tables:
                first, which = p.find(w.hashes, text)
                for j in range(p.length):
                    covered[first + j] = True
                for t, k in np.unique(np.stack([text[first], which], axis=1), axis=0) if len(first) else ():
                    own[t].update(names[p.items[p.bounds[k]:p.bounds[k + 1]]])
            n_words.append(np.diff(w.bounds))
            n_hit.append(np.diff(np.concatenate(([0], np.cumsum(covered)))[w.bounds]))
            covers += [np.packbits(covered[a:b]).tobytes() for a, b in zip(w.bounds, w.bounds[1:])]
            items += [sorted(x) for x in own]
        flat = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
        return [flat(n_words), flat(n_hit), pa.array(covers, pa.binary()), pa.array(items, pa.list_(pa.string()))]

    return add_columns(docs, "n_words long, n_hit long, _covered binary, items array<string>", compute, drop)
