"""Toxicity by comparing two Kneser-Ney models of how words are spelled.

One model is counted on texts labelled toxic, one on ordinary ones.  Each gives the
probability of a word letter by letter from the letters before it.  Letters that a
class has not seen after a context fall back on shorter contexts, whose counts both
classes share, so a rare or unseen form of an insult still counts by its stem.

Even toxic texts consist of ordinary words mostly.  So a toxic text is taken to draw a
small share of its words from the toxic model and the others from the ordinary one, and
its log-likelihood is compared with that under the ordinary model alone, both divided by
the number of words.  A logistic curve, fitted on labelled texts that the models have not
seen, turns the difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.llm.columns import add_columns
from pollcount.llm.sieve import may_be_in
from pollcount.llm.words import LOWER, NON_ALNUM, Block, blocks, words

#: Letters (bytes) that a probability depends on at most, and the share of a count that goes to shorter contexts.
CONTEXT, DISCOUNT = 7, 0.75

#: Share of words that a toxic text draws from the toxic model.
TOXIC_SHARE = 0.005

#: Labelled texts of each class that the models and the curve are fitted on, picked by hash.
SAMPLE = 10_000

_BEGIN, _END = 1, 2  # bytes around each word; they are no word's own


def _spelled(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each letter of each word with up to CONTEXT letters before it, and each word's first key.

    A key packs the letters themselves, so it is exact; dropping its low byte gives the context.
    """
    sizes = ends - starts + 2
    at = np.cumsum(sizes) - sizes
    letters = np.zeros(sizes.sum(), np.uint64)
    inner = np.ones(len(letters), bool)
    inner[at] = inner[at + sizes - 1] = False
    place = np.arange(len(letters)) - np.repeat(at - starts + 1, sizes)
    letters[inner] = LOWER[block.data[place[inner]]]
    letters[at], letters[at + sizes - 1] = _BEGIN, _END
    since = np.arange(len(letters)) - np.repeat(at, sizes)
    keys = letters.copy()
    for back in range(1, CONTEXT + 1):
        reach = np.flatnonzero(since >= back)
        keys[reach] |= letters[reach - back] << np.uint64(8 * back)
    predicted = since > 0
    return keys[predicted], at - np.arange(len(at))


def _context(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(8)


def _shorter(keys: np.ndarray) -> np.ndarray:
    """Without the first letter of the context."""
    bytes_used = np.zeros(len(keys), np.uint64)
    for b in range(1, 8):
        bytes_used[keys >> np.uint64(8 * b) > 0] = b
    return keys & ((np.uint64(1) << (np.uint64(8) * bytes_used)) - np.uint64(1))


@dataclass
class SpellingModels:
    """Differences of log-probability, toxic minus ordinary, by seen key and by context."""

    keys: np.ndarray
    by_key: np.ndarray
    contexts: np.ndarray
    by_context: np.ndarray
    slope: float = 0.0
    offset: float = -3.0

    def differences(self, column: pa.Array) -> np.ndarray:
        """Difference of the two log-likelihoods per word of each text; 0 without words."""
        parts = [np.zeros(0)]
        for block in blocks(column):
            w = words(block, NON_ALNUM, LOWER)
            mean = np.zeros(len(block))
            if len(w.hashes) and len(self.keys):
                _, one, of = np.unique(w.hashes, return_index=True, return_inverse=True)
                keys, first = _spelled(block, w.starts[one], w.ends[one])
                gains = np.log1p(TOXIC_SHARE * np.expm1(np.minimum(np.add.reduceat(self._letters(keys), first), 100)))
                total = np.concatenate(([0.0], np.cumsum(gains[of])))
                n = np.diff(w.bounds)
                mean = (total[w.bounds[1:]] - total[w.bounds[:-1]]) / np.maximum(n, 1)
            parts.append(mean)
        return np.concatenate(parts)

    def _letters(self, keys: np.ndarray) -> np.ndarray:
        def look_up(table, values, wanted):
            place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            return table[place] == wanted, values[place]

        seen, known = look_up(self.keys, self.by_key, keys)
        in_context, unseen = look_up(self.contexts, self.by_context, _context(keys))
        return np.where(seen, known, np.where(in_context, unseen, 0.0))

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _spread(differences) + self.offset, -30, 30)))


def _spread(differences: np.ndarray) -> np.ndarray:
    """On a logarithmic scale, as differences are small and all of one sign where they matter."""
    return np.log(0.01 + np.maximum(differences, 0))


def _shared(keys: np.ndarray, base: float = 1 / 256) -> np.ndarray:
    """Kneser-Ney probability of each key's letter after its shorter contexts: shares of different continuations."""
    short = _shorter(keys)
    if (short == keys).all():
        return np.full(len(keys), base)
    distinct, of, spread = np.unique(short, return_inverse=True, return_counts=True)
    _, context = np.unique(_context(distinct), return_inverse=True)
    total, kinds = np.bincount(context, spread), np.bincount(context)
    lower = _shared(distinct, base)
    chance = np.maximum(spread - DISCOUNT, 0) / total[context] + DISCOUNT * kinds[context] / total[context] * lower
    return np.where(short == keys, base, chance[of])


def spelling_models(keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> SpellingModels:
    """The two models from how often each distinct key occurs in toxic and in ordinary texts."""
    order = np.argsort(keys)
    keys, shared = keys[order], _shared(keys[order])
    contexts, of = np.unique(_context(keys), return_inverse=True)

    def log_chances(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, kinds = np.bincount(of, counts, len(contexts)), np.bincount(of, counts > 0, len(contexts))
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        return np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total[of], 1) + left[of] * shared), np.log(left)

    if not len(keys):
        return SpellingModels(keys, np.zeros(0), contexts, np.zeros(0))
    (by_key, left), (other_key, other_left) = log_chances(toxic[order]), log_chances(ordinary[order])
    return SpellingModels(keys, by_key - other_key, contexts, left - other_left)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to 0."""
    scale = float(np.std(x)) or 1.0
    rows = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (p - y) + 0.02 * weights
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 0.02 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 2.0 / max(1e-9, float(np.abs(step).max())))
    return float(weights[0]) / scale, float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SpellingModels:
    """Models from documents (doc_id, text) with a label (doc_id, toxic: 1 or 0; null is ignored).

    Up to ``sample`` texts of each class are used; every fourth of them fits the curve, the
    others the models.  Without labels of both classes every text scores the same.
    """
    marked = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), (F.col("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    picked = marked.where("toxic").orderBy(order).limit(sample).union(marked.where("not toxic").orderBy(order).limit(sample))
    picked = picked.withColumn("fits", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).persist()
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(may_be_in("doc_id", picked.select("doc_id"))).join(picked, "doc_id")

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                w = words(block, NON_ALNUM, LOWER)
                of_toxic = toxic[block.first + w.texts()]
                for kind in (True, False):
                    own = np.flatnonzero(of_toxic == kind)
                    if len(own):
                        keys, n = np.unique_counts(np.sort(_spelled(block, w.starts[own], w.ends[own])[0]))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), kind)), pa.array(n)], ["key", "toxic", "n"])

    counted = (texts.where("not fits").mapInArrow(count, "key long, toxic boolean, n long")
               .groupBy("key").agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("ordinary"))
               .toArrow())  # as large as the sample allows
    columns = [counted[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("key", "toxic", "ordinary")]
    models = spelling_models(columns[0].view(np.uint64), columns[1].astype(float), columns[2].astype(float))
    fitted = score_toxicity(texts.where("fits"), models, ("text",)).select("difference", "toxic").toPandas()
    picked.unpersist()
    if fitted.toxic.nunique() == 2:
        models.slope, models.offset = _fit_curve(_spread(fitted.difference.to_numpy()), fitted.toxic.to_numpy().astype(float))
    return models


def score_toxicity(docs: DataFrame, models: SpellingModels, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with difference (of log-likelihoods per word) and score (0 to 1), from the text alone."""
    def compute(batch):
        differences = models.differences(batch.column("text"))
        return [pa.array(differences), pa.array(models.score(differences))]

    return add_columns(docs, "difference double, score double", compute, drop)
