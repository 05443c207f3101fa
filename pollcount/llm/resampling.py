"""Drawing documents so that their words are spread as in a target corpus.

A document's weight says how much likelier its words are in the target than in the corpus
itself.  Adding Gumbel noise, fixed by a seed and the document's id, and taking the highest
scores draws without replacement in proportion to the weights' exponentials.

Words are hashed into buckets; numpy looks up the gains of all buckets of a block at once.
Ranks come from parallel sorting by regular sampling: sorted runs give samples at equal
distances, these part the scores into segments, each segment merges its pieces of the runs
in one task, and the sizes of the segments before it turn places into ranks.
"""

from __future__ import annotations

import zlib
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollcount.llm.columns import add_columns
from pollcount.llm.storage import stored
from pollcount.llm.words import LOWER, NON_ALNUM, Block, blocks, words

BUCKETS = 10_000

#: Rows of a sorted run at most, and the samples that each run gives.
RUN_ROWS, SAMPLES = 1 << 20, 32

#: Longer words are hashed one by one.
_SHORT = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """crc32 of the bytes between each start and end, carried on from the values ``before``."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    by_length, first = lengths[order], starts[order]
    long = int(np.searchsorted(-by_length, -_SHORT, "left"))
    for i in range(long):
        crc[i] = ~np.uint32(zlib.crc32(data[first[i]:first[i] + by_length[i]].tobytes(), int(~crc[i])))
    for j in range(int(by_length[long]) if long < len(order) else 0):
        n = int(np.searchsorted(-by_length, -j, "left"))  # words with more than j bytes
        part = crc[long:n]
        crc[long:n] = _CRC[(part ^ data[first[long:n] + j]) & np.uint32(0xFF)] ^ (part >> np.uint32(8))
    out = np.empty(len(starts), np.uint32)
    out[order] = ~crc
    return out


def _features(block: Block, longest: int, buckets: int):
    """The words' bounds by text, and for each length of a run the texts and buckets of all runs."""
    w = words(block, NON_ALNUM)
    data, text = LOWER[block.data], w.texts()
    space = np.zeros(1, np.uint8) + np.uint8(32)
    found, crc = [], None
    for n in range(longest):
        count = max(0, len(text) - n)
        if n:
            crc = _crc32(space, np.zeros(count, np.int64), np.ones(count, np.int64), crc[:count])
        crc = _crc32(data, w.starts[n:], w.ends[n:], crc)
        whole = text[:count] == text[n:]
        found.append((text[:count][whole], (crc[whole] % np.uint32(buckets)).astype(np.int64)))
    return w.bounds, found


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                for _, found in _features(block, longest, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's gain in thousandths: the log of its share in the target over that in the corpus, each count plus one."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(1000 * log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)))) for a, b in zip(corpus, target)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with n_words, n_features and weight, the sum of its features' gains; all 0 without text."""
    def compute(batch):
        rows = [np.zeros((0, 3), np.int64)]
        for block in blocks(batch.column("text")):
            bounds, found = _features(block, longest, len(gain))
            n, weight = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
            for text, bucket in found:
                total = np.concatenate(([0], np.cumsum(gain[bucket])))
                ends = np.searchsorted(text, np.arange(len(block) + 1))
                n += np.diff(ends)
                weight += np.diff(total[ends])
            rows.append(np.stack([np.diff(bounds), n, weight], axis=1))
        return [pa.array(c) for c in np.concatenate(rows).T]

    return add_columns(docs, "n_words long, n_features long, weight long", compute, drop)


def _key(batch) -> np.ndarray:
    """Complex numbers that sort as rows do: by falling score, then by doc_id with null last."""
    doc_id = batch["doc_id"].to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch["doc_id"].to_numpy()
    doc_id = np.nan_to_num(doc_id.astype(np.float64), nan=np.inf)
    out = np.empty(len(doc_id), np.complex128)
    out.real, out.imag = -np.asarray(batch["score"]).astype(np.float64), doc_id
    return out


def _in_order(table: pa.Table) -> pa.Table:
    """Rows by falling score, then doc_id, null last; numpy's stable sort merges what is in order already."""
    doc_id = table["doc_id"]
    keys = doc_id.fill_null(0).to_numpy(), doc_id.is_null().to_numpy(), -table["score"].to_numpy()
    return table.take(pa.array(np.lexsort(keys)))


def rank_scores(rows: DataFrame) -> DataFrame:
    """``rows`` with rank: 1, 2, ... by falling score, then rising doc_id, a number, null last.

    No task holds more than a run or about a segment of as many rows, and the driver only
    sees each run's samples and the segments' sizes.
    """
    rows = rows.drop("rank", "_sample", "_segment")
    names = rows.columns

    def sort_runs(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= RUN_ROWS:
                yield from one_run(held)
                held, n = [], 0
        if n:
            yield from one_run(held)

    def one_run(held):
        run = _in_order(pa.Table.from_batches(held))
        picked = np.zeros(len(run), bool)
        picked[np.arange(SAMPLES) * len(run) // SAMPLES] = True
        yield from run.append_column("_sample", pa.array(picked)).combine_chunks().to_batches()

    runs = stored(rows.mapInArrow(sort_runs, T.StructType(rows.schema.fields + [T.StructField("_sample", T.BooleanType())])), "sorted-runs")
    samples = np.sort(_key(runs.where("_sample").select("score", "doc_id").toArrow()))
    splitters = samples[SAMPLES::SAMPLES]  # as many segments as runs

    def to_segments(batches):
        for batch in batches:
            segment = np.searchsorted(splitters, _key(batch), "right")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(segment)], [*names, "_segment"])

    segments = runs.mapInArrow(to_segments, T.StructType(rows.schema.fields + [T.StructField("_segment", T.LongType())]))
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for r in segments.groupBy("_segment").count().collect():
        sizes[r["_segment"]] = r["count"]
    before = np.concatenate(([0], np.cumsum(sizes)))

    def merge(pieces: pa.Table) -> pa.Table:
        first = before[pieces["_segment"][0].as_py()] + 1
        return _in_order(pieces.drop_columns("_segment")).append_column("rank", pa.array(np.arange(first, first + len(pieces))))

    return segments.groupBy("_segment").applyInArrow(merge, T.StructType(rows.schema.fields + [T.StructField("rank", T.LongType())]))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = BUCKETS, seed: str = "2024") -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score, and rank if it is drawn, else null.

    ``docs`` has doc_id and text, ``target`` text.  Features are runs of up to ``longest``
    words: letters, digits and anything beyond ASCII, lower-cased in A-Z.  ``percent`` of
    the documents with ``least_words`` or more are drawn.  An empty target weighs all
    buckets by how rare they are in ``docs``.
    """
    docs = docs.select("doc_id", "text")
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weigh(docs, gain, longest, drop=("text",)).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weighted-documents")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = rank_scores(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
