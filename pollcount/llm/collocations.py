"""Phrases whose words stand together far more often than their parts' counts suggest.

Words are numbered by how often they occur, so pairs of frequent words crowd into the first
tiles of the table of all pairs.  Each task counts full tiles by direct addressing into a
dense array and all other pairs by sorting them.  Frequent pairs are numbered anew, as if
they were words, and paired with the word after them, which counts phrases of three words,
and so on.  Spark adds up what the tasks have counted.

A phrase's key is a 64-bit hash that can be computed from the key of all but its last word
and that of the last word, in numpy and in Spark alike.  A language is part of its words'
keys, so one count serves all languages.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.llm.storage import stored
from pollcount.llm.words import LOWER, Block, blocks, mix, words

#: Bytes that end a piece of text, and those that only part words.
BREAKS, PARTS = np.zeros(256, bool), np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
PARTS[[0x20, 0x09]] = True
PARTS |= BREAKS

#: So many phrases of each length, as a power of two, get a number in every task; rarer ones are told apart by their keys.
NUMBERED_BITS = 20

#: Words or phrases on each side of a tile, as a power of two, and what share of its cells makes counting them all worth while.
TILE_BITS, FULL = 10, 1 / 16

#: Each language's best phrases are picked from the best of so many parts, so that no task sorts all.
PARTS_OF_LANGUAGE = 256

#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 21


def _turn(key: np.ndarray) -> np.ndarray:
    return (key << np.uint64(23)) | (key >> np.uint64(41))


def phrase_key(left: Column, word: Column) -> Column:
    """The key of a phrase from those of all but its last word and of the last word."""
    return F.shiftleft(left, 23).bitwiseOR(F.shiftrightunsigned(left, 41)).bitwiseXOR(word)


@dataclass
class Numbers:
    """Up to 2**bits of the most frequent words or phrases, in falling order; ``full`` if there may be more."""

    keys: np.ndarray
    bits: int

    def __post_init__(self):
        self.full = len(self.keys) == 1 << self.bits
        self.order = np.argsort(self.keys).astype(np.int32)
        self.sorted = self.keys[self.order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 if it has none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.sorted, keys), len(self.keys) - 1)
        return np.where(self.sorted[place] == keys, self.order[place], -1)


def _number(found: DataFrame, key: str, bits: int) -> Numbers:
    """``found`` has ``key`` and n."""
    return Numbers(found.orderBy(F.desc("n"), key).limit(1 << bits).select(key).toArrow()[key].to_numpy().view(np.uint64), bits)


def _words(block: Block, salts: np.ndarray):
    """Words of the block, their keys, and whether each stands in one piece with the word after it."""
    w = words(block, PARTS)
    text = w.texts()
    keys = mix(w.hashes + salts[text])
    piece = np.cumsum(BREAKS[block.data])[w.starts] if len(w.starts) else w.starts
    return w, text, keys, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])


def _blocks(batches):
    """Each block of texts with their languages and the languages' hashes."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        names = lang.dictionary.to_pylist()
        salt = mix(np.array([zlib.crc32(n.encode()) for n in names], np.uint64))
        of = lang.indices.to_numpy()
        for block in blocks(batch.column("text")):
            own = of[block.first:block.first + len(block)]
            yield block, own, names, salt[own] if len(own) else np.zeros(0, np.uint64)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between each start and end as text."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[places])))


def count_words(docs: DataFrame) -> DataFrame:
    """word (key), lang, phrase (the word itself) and n of every distinct word of each language."""
    def run(batches):
        for block, own, names, salts in _blocks(batches):
            w, text, keys, _ = _words(block, salts)
            unique, one, n = np.unique(keys, return_index=True, return_counts=True)
            lang = pa.DictionaryArray.from_arrays(pa.array(own[text[one]].astype(np.int32)), pa.array(names, pa.string())).cast(pa.string())
            phrase = _strings(LOWER[block.data], w.starts[one], w.ends[one]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), lang, phrase, pa.array(n)], ["word", "lang", "phrase", "n"])

    counted = docs.mapInArrow(run, "word long, lang string, phrase string, n long")
    return counted.groupBy("word").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"), F.sum("n").alias("n"))


def _tally(left: np.ndarray, word: np.ndarray, lefts: Numbers, rights: Numbers):
    """Distinct pairs of keys and how often each occurs, by tiles."""
    a, b, bits = lefts.of(left), rights.of(word), rights.bits
    known = (a >= 0) & (b >= 0)
    rest = ~known & ((a >= 0) | lefts.full) & ((b >= 0) | rights.full)
    a, b = a[known].astype(np.int64), b[known].astype(np.int64)
    width = min(TILE_BITS, bits)
    side, low = bits - width, (1 << width) - 1
    tile = (a >> width) << side | b >> width
    found, counts, sparse = [], [], np.ones(len(a), bool)
    for t in np.flatnonzero(np.bincount(tile, minlength=1) > FULL * (1 << 2 * width)):
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount((a[inside] & low) << width | b[inside] & low)
        used = np.flatnonzero(cells)
        found.append(((t >> side << width) + (used >> width)) << bits | (t & ((1 << side) - 1)) << width | used & low)
        counts.append(cells[used])
    codes, n = np.unique(a[sparse] << bits | b[sparse], return_counts=True)
    codes = np.concatenate([*found, codes])
    yield lefts.keys[codes >> bits], rights.keys[codes & ((1 << bits) - 1)], np.concatenate([*counts, n])

    # Where a side has more than can be numbered, its other pairs are told apart by their keys.
    if rest.any():
        left, word = left[rest], word[rest]
        _, one, n = np.unique(_turn(left) ^ word, return_index=True, return_counts=True)
        yield left[one], word[one], n


def count_longer(docs: DataFrame, levels: list[Numbers]) -> DataFrame:
    """left, word and n of phrases one word longer than the last of ``levels``, which number the frequent phrases of 1, 2, ... words."""
    def run(batches):
        held, size, length = [], 0, len(levels)
        for block, _, _, salts in _blocks(batches):
            _, _, keys, joined = _words(block, salts)
            left, able = keys, np.ones(len(keys), bool)  # the phrase that begins at each word
            for n, numbers in enumerate(levels[1:], 1):
                left, able = _turn(left[:-1]) ^ keys[n:], able[:-1] & joined[n - 1:]
                able &= numbers.full | (numbers.of(left) >= 0)
            at = np.flatnonzero(able[:-1] & able[1:] & joined[length - 1:])
            held.append((left[at], keys[at + length]))
            size += len(at)
            if size > GATHERED:
                yield from tallied(held)
                held, size = [], 0
        if size:
            yield from tallied(held)

    def tallied(held):
        for left, word, n in _tally(*(np.concatenate(x) for x in zip(*held)), levels[-1], levels[0]):
            yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(word.view(np.int64)), pa.array(n)], ["left", "word", "n"])

    return docs.mapInArrow(run, "left long, word long, n long").groupBy("left", "word").agg(F.sum("n").alias("n"))


def find_phrases(docs: DataFrame, longest: int = 3, least: int = 10, bits: int = NUMBERED_BITS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language, and how many words each language has.

    The phrases have key, words (their words' keys), phrase, lang and n; single words are
    among them.  The totals have lang and n.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = stored(count_words(docs), "word-counts")
    singles = every.where(F.col("n") >= least)
    found = [singles.select(F.col("word").alias("key"), F.array("word").alias("words"), "phrase", "lang", "n")]
    levels = [_number(singles, "word", bits)]
    last = singles.select("word", F.col("phrase").alias("_last"))
    for length in range(2, longest + 1):
        counted = stored(count_longer(docs, levels).where(F.col("n") >= least), f"phrases-of-{length}")
        before = found[-1].select(F.col("key").alias("left"), "words", "phrase", "lang")
        longer = counted.join(before, "left").join(last, "word").select(
            phrase_key(F.col("left"), F.col("word")).alias("key"), F.concat("words", F.array("word")).alias("words"),
            F.concat_ws(" ", "phrase", "_last").alias("phrase"), "lang", "n")
        found.append(stored(longer, f"named-phrases-of-{length}"))
        if length < longest:
            levels.append(_number(found[-1], "key", bits))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, every.groupBy("lang").agg(F.sum("n").alias("n"))


def _key_of(keys: Column) -> Column:
    return F.aggregate(F.slice(keys, 2, F.size(keys)), F.element_at(keys, 1), phrase_key)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, inside_percent: int = 50,
                 bits: int = NUMBERED_BITS) -> DataFrame:
    """The ``most`` tightest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; a null language is ``und``.  Words are lower-cased in A-Z
    and parted by spaces and tabs; phrases never cross punctuation or line ends.  ``a``
    counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest
    ``score`` = 1,000,000 * a * a / (l * r), rounded down, and ``n`` all words of the
    language.  A phrase goes if ``inside_percent`` of its occurrences or more lie inside
    one longer phrase that is frequent too.  Without frequent phrases there are no rows.
    """
    phrases, totals = find_phrases(docs, longest, least, bits)
    several = phrases.where(F.size("words") > 1)
    size = F.size("words")

    part = lambda name: phrases.select(F.col("key").alias(f"_{name}"), F.col("n").alias(name))
    cuts = several.select("key", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "key", "a", "k", _key_of(F.slice("words", F.lit(1), F.col("k"))).alias("_l"), _key_of(F.slice("words", F.col("k") + 1, size)).alias("_r"))
    score = F.expr("cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = (cuts.join(part("l"), "_l").join(part("r"), "_r")
              .groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = several.where(size > 2).select("n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("_size"))
    inner = inner.select("n", "words", "_size", F.explode(F.sequence(F.lit(1), size - F.col("_size") + 1)).alias("_from"))
    inner = (inner.select(_key_of(F.slice("words", F.col("_from"), F.col("_size"))).alias("key"), "n")
             .groupBy("key").agg(F.max("n").alias("_longer")))

    best = lambda *by: F.row_number().over(Window.partitionBy("lang", *by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    kept = (several.join(inner, "key", "left").where(F.coalesce(100 * F.col("_longer") < inside_percent * F.col("n"), F.lit(True)))
            .select("key", "lang", "phrase", F.col("n").alias("a")).join(scored, "key")
            .withColumn("_part", F.pmod("key", F.lit(PARTS_OF_LANGUAGE))).withColumn("rank", best("_part")).where(F.col("rank") <= most)
            .withColumn("rank", best()).where(F.col("rank") <= most))
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
