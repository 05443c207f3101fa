"""Quality rules whose cutoffs keep a guarantee on good documents.

Each signal of a text (share of symbols, of repeated words, of capitals ...) can
reject it beyond a cutoff.  A quarter of the labelled documents shows how far good
ones go on each signal.  A rule then lets texts go up to some multiple of that, the
same for all signals.  The other labelled documents of a stratum, such as a language,
test the rules from the loosest to the tightest: a rule stands if an exact binomial
test shows that it rejects at most the allowed share of good documents, and the first
failure ends the sequence, so any rule before it may be chosen.  Strata share the
error probability (Bonferroni).  Among the standing rules the one that best parts bad
from good documents is taken; a stratum with too few labels to prove anything (some 220
good ones for four strata) gets no rule and loses nothing.
"""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.columns import add_columns
from pollcount.llm.words import SAME, SPACE, blocks, runs, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

#: Bytes counted as symbols, as capitals and as loud punctuation.
SYMBOLS, CAPITALS, MARKS = ([chr(b) in chars for b in range(256)] for chars in ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!?"))

#: Signals between 0 and 1; more is worse.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "repeated lines": "n_dup_lines / n_words",
    "repeated words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "loud punctuation": "n_marks / word_chars",
}

STEPS = 200

#: Rules per multiple of what good documents reach.
FINE = 20


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key equals any other, and whether it equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return other, earlier


def _counts(block) -> np.ndarray:
    """A row of COUNTS for each text of a block."""
    w = words(block, SPACE, SAME)
    text, bounds = w.texts(), w.bounds
    within = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    first = within((block.data & 0xC0) != 0x80)  # of each code point's bytes
    chars = within(first[w.ends] - first[w.starts])
    salt = np.arange(len(block), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    cut = np.zeros(len(block.data) + 1, bool)
    breaks = np.flatnonzero(block.data == 10)
    cut[breaks] = cut[block.offsets] = True
    ends = np.flatnonzero(cut)[1:]
    starts = np.flatnonzero(cut)[:-1]
    starts = starts + (np.append(block.data, 0)[starts] == 10)
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(block.offsets, starts, "right") - 1
    _, again = _repeated(block.hasher(SAME)(starts, ends) ^ salt[line_text])

    at = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    twice, _ = _repeated(runs(w.hashes, 3)[at] ^ salt[text[at]])
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[at[twice] + i] = True
    marked = within(covered)
    bytes_in = lambda which: np.diff(within(np.array(which)[block.data])[block.offsets])
    return np.stack([np.diff(bounds), np.diff(chars[bounds]), bytes_in(SYMBOLS), np.bincount(line_text[again], minlength=len(block)),
                     np.diff(marked[bounds]), bytes_in(CAPITALS), bytes_in(MARKS)], axis=1)


def text_counts(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the counts that the rules need, over whole texts.

    Words are runs of anything but white space; a null text has none.  n_repeat_words
    counts words inside three-word windows that occur twice or more in the text,
    n_dup_lines lines with a word that equal an earlier line, word_chars code points.
    """
    def compute(batch):
        parts = [_counts(b) for b in blocks(batch.column("text"))]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
        return [pa.array(rows[:, i], pa.int64()) for i in range(len(COUNTS))]

    return add_columns(docs, ", ".join(f"{c} long" for c in COUNTS), compute, drop)


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _step(signal: str) -> Column:
    """The signal in steps of 1 / STEPS, rounded up; 0 for a text without words."""
    top, bottom = signal.split(" / ")
    return F.least(F.lit(STEPS), F.coalesce(F.ceil(F.try_divide(F.col(top) * STEPS, F.col(bottom))), F.lit(0))).cast("int")


def at_most(k: int, n: int, risk: float) -> float:
    """Probability of k or fewer events in n independent trials at this risk."""
    i = np.arange(k + 1)
    logs = np.array([lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) for j in i]) + i * log(risk) + (n - i) * log1p(-risk)
    return float(min(1.0, np.exp(logs - logs.max()).sum() * np.exp(logs.max())))


def _choose(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, error: float, cost: float) -> int | None:
    """The best rule that stands: reject texts whose step is above it."""
    over_good, over_bad = (np.bincount(steps, n, STEPS + 1)[::-1].cumsum()[::-1].astype(int) for n in (good, bad))
    n_good, n_bad, best, choice = int(good.sum()), int(bad.sum()), 0.0, None
    if not n_good or not n_bad:
        return None
    for cutoff in range(STEPS - 1, -1, -1):
        if at_most(over_good[cutoff + 1], n_good, risk) > error:
            break
        gain = over_bad[cutoff + 1] / n_bad - cost * over_good[cutoff + 1] / n_good
        if gain > best + 1e-12:
            best, choice = gain, cutoff
    return choice


def learn_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang",
                  false_rejections: float = 0.02, error: float = 0.05, cost: float = 20.0) -> DataFrame:
    """Cutoffs (stratum, signal, cutoff) proven on all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad, null ignored).  With probability
    1 - ``error`` no stratum loses more than ``false_rejections`` of its good documents
    to the cutoffs.  ``cost`` is what losing a share of good documents weighs against
    catching the same share of bad ones.  A null stratum is a stratum of its own.
    """
    labelled = (counted.where(~base_failed()).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "quality",
                        (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("shows"), *[_step(v).alias(k) for k, v in SIGNALS.items()]))
    good = labelled.where("shows and quality = 1").agg(*[F.max(k).alias(k) for k in SIGNALS]).first()
    reach = {k: STEPS if good[k] is None else good[k] + 1 for k in SIGNALS}
    severity = F.greatest(*[F.least(F.lit(STEPS), F.ceil(F.col(k) * FINE / n)) for k, n in reach.items()]).cast("int")
    seen = (labelled.where("not shows").groupBy("stratum", severity.alias("step"))
            .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    strata = counted.agg(F.count_distinct(F.coalesce(F.col(stratum).cast("string"), F.lit(""))).alias("n")).scalar()

    def choose(rows: pa.Table) -> pa.Table:
        steps, good, bad, n = (rows[c].to_numpy() for c in ("step", "good", "bad", "strata"))
        rule = _choose(steps, good, bad, false_rejections, error / int(n[0]), cost)
        found = [] if rule is None else [(rows["stratum"][0].as_py(), k, rule * n // FINE) for k, n in reach.items()]
        return pa.table({c: pa.array([f[i] for f in found], t) for i, (c, t) in enumerate((("stratum", pa.string()), ("signal", pa.string()), ("cutoff", pa.int32())))})

    return seen.withColumn("strata", strata).groupBy("stratum").applyInArrow(choose, "stratum string, signal string, cutoff int")


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``counted`` with base_failed, rejected_by (signals beyond their cutoff) and kept."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("_cutoffs"))
    rows = counted.drop("base_failed", "rejected_by", "kept", "_stratum", "_cutoffs").withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    beyond = [F.when(_step(v) > F.try_element_at("_cutoffs", F.lit(k)), F.lit(k)) for k, v in SIGNALS.items()]
    return (rows.join(by_stratum.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("rejected_by", F.array_compact(F.array(*beyond)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .drop("_stratum", "_cutoffs"))
