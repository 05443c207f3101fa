"""Packing tokenised documents into full training sequences with a steady source mixture.

Every source has a queue of tokens.  Windows of ``window`` tokens visit the
queues in turn; a queue gives its target share of the window plus the fraction
of a token that it still owes from earlier windows.  What a queue has given
after k windows therefore has a closed form, so every task finds the places of
its own documents from the queues' totals alone, and deficits carry over windows
and partitions without any task seeing all the others' tokens.  A queue that has
run dry leaves its share to the rest in proportion.

The windows follow each other without gaps and are cut every ``length`` tokens.
The tokens left at the end fill sequences of falling powers of two, which need no
padding either.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollcount.llm.storage import stored
from pollcount.llm.tokens import TokenIds, token_ids

#: Sources without a target that have a queue of their own, the largest first; smaller ones share one more queue.
OWN_QUEUES = 1023


class Mixture:
    """Where each queue's tokens go, given the queues' total tokens and target weights."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int, length: int):
        self.totals, self.weights, self.window, self.length = totals.astype(float), weights, window, length
        self.all = int(totals.sum())
        self.windows = -(-self.all // window)
        # Queue q has given min(totals[q], weights[q] * level) tokens; tokens of all queues by level.
        self.levels = np.concatenate(([0.0], np.unique(self.totals / weights)))
        self.given = np.minimum(self.totals, weights * self.levels[:, None]).sum(axis=1)
        self.before = lru_cache(4096)(self._before)

    def _before(self, k: int) -> np.ndarray:
        """Tokens that each queue has given before window k."""
        if k >= self.windows:
            return self.totals.astype(np.int64)
        level = np.interp(k * self.window, self.given, self.levels)
        return np.minimum(self.totals, self.weights * level).astype(np.int64)

    def places(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int, int]]:
        """(offset, length, place among all tokens) of each stretch of tokens start .. start + n of a queue."""
        level = start / self.weights[queue]
        k = min(int(np.interp(level, self.levels, self.given) // self.window), self.windows - 1)
        while self.before(k)[queue] > start:
            k -= 1
        at = start
        while at < start + n:
            while self.before(k + 1)[queue] <= at:
                k += 1
            old, new = self.before(k), self.before(k + 1)
            end = min(start + n, int(new[queue]))
            place = int(old.sum() + (new - old)[:queue].sum() + at - old[queue])
            yield at - start, end - at, place
            at = end

    def sequence(self, place: int) -> tuple[int, int, int]:
        """(sequence, offset in it, its length) of the token at this place."""
        full, rest = divmod(self.all, self.length)
        if place < full * self.length:
            return place // self.length, place % self.length, self.length
        place, number = place - full * self.length, full
        while True:
            size = 1 << (rest.bit_length() - 1)
            if place < size:
                return number, place, size
            place, rest, number = place - size, rest - size, number + 1


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, window: int = 64 * 1024,
         targets: Mapping[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces and lay these into sequences of ``length`` tokens.

    ``docs`` has doc_id, text and source; other columns are ignored.  A document's
    tokens are its ids by the byte-level BPE ``tokenizer`` file and a final id 0;
    a null or empty text is that 0 alone.  Rows with a null or repeated doc_id are
    packed like any others, and null is a source like any other.  ``targets`` gives
    sources a share of each window, however small they are; sources without one, and
    all by default, get their share of the corpus.

    One row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.
    """
    spark = docs.sparkSession
    large = docs.groupBy("source").count().orderBy(F.desc("count"), "source").limit(OWN_QUEUES).collect()
    names = {source: i for i, source in enumerate(dict.fromkeys([*(targets or {}), *(row.source for row in large)]))}
    rest = len(names)

    def tokenise(batches):
        ids = token_ids(tokenizer)
        part, given = TaskContext.get().partitionId(), np.zeros(rest + 1, np.int64)
        for batch in batches:
            queues = np.array([names.get(s, rest) for s in batch.column("source").to_pylist()], np.int32)
            for first, bounds, data in ids.encode(batch.column("text")):
                own, n = queues[first:first + len(bounds) - 1], np.diff(bounds) + 1
                starts = np.empty(len(own), np.int64)
                for i, q in enumerate(own):
                    starts[i] = given[q]
                    given[q] += n[i]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(own)).cast(pa.int64()), pa.array(np.full(len(own), part, np.int32)),
                    pa.array(own), pa.array(starts), pa.array(n.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)]),
                ], ["doc_id", "part", "queue", "start_in_part", "doc_tokens", "ids"])
            pa.default_memory_pool().release_unused()

    tokenised = stored(
        docs.select(F.col("doc_id").cast("long"), "text", "source")
        .mapInArrow(tokenise, "doc_id long, part int, queue int, start_in_part long, doc_tokens long, ids binary"), "token-ids")

    parts = stored(
        tokenised.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")), "queue-parts")
    totals = np.zeros(rest + 1, np.int64)
    for row in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect():  # a row for each queue
        totals[row.queue] = row.n
    weights = totals / max(1, totals.sum())
    for source, share in (targets or {}).items():
        weights[names[source]] = share
    used = np.flatnonzero(totals)
    renumbered = {int(q): i for i, q in enumerate(used)}
    width = TokenIds.width(tokenizer)

    def cut(batches):
        mixture = Mixture(totals[used], weights[used], window, length)
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):  # ids take twice the room from here on
            out = [[] for _ in range(7)]
            for doc, queue, start, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "queue", "start", "doc_tokens", "ids"))):
                ids = np.append(np.frombuffer(ids, width), width(0)).astype("<u4")
                for offset, stretch, place in mixture.places(renumbered[queue], start, n):
                    while stretch:
                        number, at, size = mixture.sequence(place)
                        k = min(stretch, size - at)
                        for column, value in zip(out, (doc, offset, k, ids[offset:offset + k].tobytes(), n, number, at)):
                            column.append(value)
                        offset, stretch, place = offset + k, stretch - k, place + k
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokenised.join(parts.select("part", "queue", "before"), ["part", "queue"])
            .select("doc_id", "queue", (F.col("before") + F.col("start_in_part")).alias("start"), "doc_tokens", "ids")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
