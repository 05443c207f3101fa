"""Scoring texts with a hashed maximum-entropy language model.

The chance of a word is that of its class given the words before it, times that of the
word within its class.  Both are products of softmaxes over sums of weights, one for each
node on the way down a tree of classes or words; the features are the previous words,
pairs of them and pairs with a gap, hashed into the rows of tables.  A word's class comes
from how it ends, so words never seen before have one too.  The most frequent words have
weights of their own; all others share one outcome per class, within which their counts
in the corpus decide.  Classes, words with own weights and rows grow with the vocabulary.

Training follows the gradient in every task on its own texts and averages the weights,
in two rounds that together read every training text once.  Counts cover the whole
corpus: those of frequent words travel as arrays of fixed size, those of the rest are
joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.storage import stored
from pollcount.llm.words import LOWER, Block, blocks, mix, words

#: Classes of a vocabulary of up to 1.3 million words; 16 times the words have twice the classes.
LEAST_CLASSES = 32

#: Words whose counts every task holds.
HELD_COUNTS = 1 << 18

#: How a word ends: its last two bytes.
ENDINGS = 1 << 16

#: Branches of a node of the trees that outcomes are arranged in.
BRANCHES = 8
ALL = np.ones(BRANCHES, np.float32)

#: Tokens that one update looks at, and the size of the first updates.
BATCH, RATE = 1 << 14, 0.2

#: Weights that are averaged together.
PIECE = 1 << 16

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5EED0FE9D)


@dataclass
class Tokens:
    """Words of a block's texts, each text followed by END; text i has bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    def before(self) -> list[np.ndarray]:
        """The words one, two and three places before each token, END where the text has none."""
        since = np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        out = []
        for back in (1, 2, 3):
            previous = np.full(len(self.hashes), END)
            reach = np.flatnonzero(since >= back)
            previous[reach] = self.hashes[reach - back]
            out.append(previous)
        return out


def tokens_of(block: Block) -> Tokens:
    w = words(block)
    data = LOWER[block.data]
    before = np.where(w.ends - w.starts > 1, data[w.ends - 2], 0)
    endings = (before.astype(np.int64) | 32) << 8 | data[w.ends - 1]
    ends = w.bounds[1:]
    return Tokens(np.insert(w.hashes, ends, END), np.insert(endings, ends, 0), w.bounds + np.arange(len(w.bounds)))


def _features(before: list[np.ndarray], rows: int, pairs: bool) -> list[np.ndarray]:
    """Rows of a weight table: the last words one by one, and pairs of neighbours or with a gap."""
    one, two, three = before
    fold = lambda x, salt: (mix(x + np.uint64(salt)) % np.uint64(rows)).astype(np.int16)
    out = [fold(one, 1), fold(two, 2), fold(three, 3)]
    return out + [fold(one * np.uint64(3) + two, 4), fold(one * np.uint64(5) + three, 5)] if pairs else out


def _summed(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the rows of ``values`` with each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(starts, append=len(keys))
    sums, several = values.take(order[starts], axis=0), sizes > 1
    if several.any():  # most keys occur once
        members, sizes = order[np.repeat(several, sizes)], sizes[several]
        sums[several] = np.add.reduceat(values.take(members, axis=0), np.cumsum(sizes) - sizes, axis=0)
    return keys[starts], sums


def _put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, with each row copied as one item, which is several times faster."""
    row = np.dtype((np.void, table.itemsize * table.shape[1]))
    table.view(row)[rows, 0] = values.view(row)[:, 0]


class Softmax:
    """Chances of outcomes in groups, each the leaves of a tree: a softmax over BRANCHES at every node on the way.

    Outcomes with much ``mass`` lie near the top, so a token takes few steps even in a large
    group.  Every feature row has weights for all branches; a branch starts with its mass.
    """

    def __init__(self, mass: np.ndarray, bounds: np.ndarray):
        """Group i has the outcomes bounds[i]:bounds[i + 1]; a single outcome is certain."""
        above, branch, below = [-1] * len(mass), [0] * len(mass), []
        for first, end in zip(bounds[:-1], bounds[1:]):
            heap = [(m, i) for i, m in enumerate(mass[first:end].tolist(), first)]
            heapify(heap)
            joined = (len(heap) - 2) % (BRANCHES - 1) + 2  # so that all later nodes are full
            while len(heap) > 1:  # the lightest become branches of a new node
                lightest, joined = [heappop(heap) for _ in range(joined)], BRANCHES
                for place, (_, i) in enumerate(lightest):
                    above[i], branch[i] = len(below), place
                below.append([m for m, _ in lightest] + [0.0] * (BRANCHES - len(lightest)))
                heappush(heap, (sum(below[-1]), len(above)))
                above.append(-1)
                branch.append(0)
        with np.errstate(divide="ignore"):  # branches without outcomes have no chance
            self.offset = np.log(np.array(below).reshape(-1, BRANCHES)).astype(np.float32)
        above, branch, item, paths = np.array(above), np.array(branch), np.arange(len(mass)), []
        while (above[item] >= 0).any():
            paths.append((above[item], branch[item]))
            item = np.where(above[item] >= 0, len(mass) + above[item], item)
        self.paths, self.branches = np.array(paths, np.int64).reshape(-1, 2, len(mass)).transpose(1, 0, 2)
        self.weights = self.moved = None

    def _scores(self, features: list[np.ndarray], outcome: np.ndarray):
        """For every node on the way to each outcome: its token, branch, rows of weights and the branches' scores."""
        nodes = self.paths.take(outcome, axis=1).ravel()
        used = np.flatnonzero(nodes >= 0)
        nodes, token = nodes[used], used % max(1, len(outcome))
        rows = [f.take(token) * np.int64(len(self.offset)) + nodes for f in features]
        scores = self.offset.take(nodes, axis=0)
        for r in rows:
            scores += self.weights.take(r, axis=0)
        scores -= reduce(np.maximum, scores.T)[:, None]
        return token, self.branches.take(outcome, axis=1).ravel()[used], rows, scores

    def log_chances(self, features: list[np.ndarray], outcome: np.ndarray) -> np.ndarray:
        """Of each token's outcome within its group."""
        token, branch, _, scores = self._scores(features, outcome)
        own = scores[np.arange(len(token)), branch]
        return np.bincount(token, own - np.log(np.exp(scores, out=scores) @ ALL), len(outcome))

    def learn(self, features: list[np.ndarray], outcome: np.ndarray) -> None:
        """One step along the gradient, smaller where weights have moved far already."""
        token, branch, every, error = self._scores(features, outcome)
        if not len(token):
            return
        np.exp(error, out=error)
        error /= (error @ ALL)[:, None]
        error[np.arange(len(token)), branch] -= 1
        if self.moved is None:
            self.moved = np.full(self.weights.shape, 1.0, np.float32)
        for rows in every:
            rows, gradient = _summed(error, rows)  # over all tokens with the feature
            moved = self.moved.take(rows, axis=0)
            moved += gradient ** 2
            _put(self.moved, rows, moved)
            gradient /= np.sqrt(moved, out=moved)
            gradient *= np.float32(-RATE)
            gradient += self.weights.take(rows, axis=0)
            _put(self.weights, rows, gradient)


class Vocabulary:
    """Counts of the frequent words, and what is left for the others of each class."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, endings: np.ndarray, totals: np.ndarray, kinds: np.ndarray):
        """Words in falling order of count; tokens and distinct words of each ending in all."""
        self.classes = max(LEAST_CLASSES, 1 << int(np.log2(max(1, kinds.sum())) / 4 + 0.9))
        self.own_weights, self.class_rows, self.word_rows = self.classes ** 2 - 1, 8 * self.classes ** 2, 16 * self.classes
        self.class_of = (mix(np.arange(ENDINGS, dtype=np.uint64)) % np.uint64(self.classes)).astype(np.int64)
        self.class_of[0] = 0  # the end of a text
        classes = self.class_of[endings]
        totals, kinds = (np.bincount(self.class_of, x, self.classes) for x in (totals, kinds))
        own = min(self.own_weights, len(hashes))
        slot = np.full(len(hashes), -1)
        sizes = np.bincount(classes[:own], minlength=self.classes) + 1  # the last outcome of a class stands for all its other words
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        by_class = np.argsort(classes[:own], kind="stable")
        slot[by_class] = np.arange(own) - np.searchsorted(classes[:own][by_class], classes[:own][by_class])
        rest = totals - np.bincount(classes[:own], counts[:own], self.classes)
        self.rest = np.log10(rest + (kinds - sizes + 1) + 1)
        self.tokens, self.class_mass, self.word_mass = totals.sum(), totals + 1, np.zeros(self.first[-1])
        self.word_mass[self.first[classes[:own]] + slot[:own]] = counts[:own]
        self.word_mass[self.first[1:] - 1] = rest + 1
        order = np.argsort(hashes)
        self.hashes, self.counts, self.slots = hashes[order], counts[order], slot[order]

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not held) and outcome within its class of each token."""
        others = self.first[classes + 1] - self.first[classes] - 1
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), others
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        held = self.hashes[place] == hashes
        slots = np.where(held, self.slots[place], -1)
        return np.where(held, self.counts[place], 0), np.where(slots >= 0, slots, others)


class Model:
    """The softmax over classes and those within the classes; their weights lie in one array."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.classes, self.words = Softmax(vocabulary.class_mass, np.array([0, vocabulary.classes])), Softmax(vocabulary.word_mass, vocabulary.first)
        sizes = [rows * softmax.offset.size for rows, softmax in ((vocabulary.class_rows, self.classes), (vocabulary.word_rows, self.words))]
        self.weights = np.zeros(sum(sizes), np.float32) if weights is None else weights
        self.classes.weights, self.words.weights = (w.reshape(-1, BRANCHES) for w in np.split(self.weights, sizes[:1]))

    def _batches(self, tokens: Tokens, every: np.ndarray, outcomes: np.ndarray):
        """Each softmax with its features and outcomes, for BATCH tokens at a time."""
        before, words = tokens.before(), self.vocabulary.first[every] + outcomes
        for i in range(0, len(words), BATCH):
            part = slice(i, i + BATCH)
            context = [b[part] for b in before]
            yield part, self.classes, _features(context, self.vocabulary.class_rows, True), every[part]
            yield part, self.words, _features(context, self.vocabulary.word_rows, False), words[part]

    def learn(self, tokens: Tokens) -> None:
        every = self.vocabulary.class_of[tokens.endings]
        for _, softmax, features, outcome in self._batches(tokens, every, self.vocabulary.look_up(tokens.hashes, every)[1]):
            softmax.learn(features, outcome)

    def log10_chances(self, tokens: Tokens, every: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Of each token's class and its outcome within the class."""
        out = np.zeros(len(tokens.hashes))
        for part, softmax, features, outcome in self._batches(tokens, every, outcomes):
            out[part] += softmax.log_chances(features, outcome) / np.log(10)
        return out


def count_tokens(docs: DataFrame) -> DataFrame:
    """word (hash), ending, n for every distinct token of the texts, END included."""
    def run(batches):
        for batch in batches:
            for group in _joined(blocks(batch.column("text"))):
                hashes, one, n = np.unique(np.concatenate([t.hashes for t in group]), return_index=True, return_counts=True)
                endings = np.concatenate([t.endings for t in group])[one]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    return docs.select("text").mapInArrow(run, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _joined(found, size: int = 16):
    """Tokens of ``size`` blocks at a time, so that their common words are counted together."""
    group = []
    for block in found:
        group.append(tokens_of(block))
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_COUNTS).toArrow()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()  # at most ENDINGS rows
    totals, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    totals[by_ending["ending"].to_numpy()], kinds[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy(), by_ending["kinds"].to_numpy()
    word, n, endings = (top[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("word", "n", "ending"))
    return Vocabulary(word.view(np.uint64), n, endings.astype(np.int64), totals, kinds)


def learning_tasks(tokens: float, weights: int, rounds: int) -> int:
    """Tasks that learn side by side: each reads at least as many tokens as it has weights to send."""
    return max(1, int(tokens / rounds / max(1, weights)))


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """Weights after each task has learned from its own texts and all are averaged, ``rounds`` times on separate texts.

    The weights sent take no more room than a fixed multiple of the text, however many partitions it has.
    """
    weights = Model(vocabulary).weights
    tasks = learning_tasks(vocabulary.tokens, len(weights), rounds)
    turn = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for i in range(rounds):
        start = weights

        def run(batches):
            model, seen = Model(vocabulary, start.copy()), 0
            for batch in batches:
                for block in blocks(batch.column("text")):
                    tokens = tokens_of(block)
                    model.learn(tokens)
                    seen += len(tokens.hashes)
            if seen:
                part = TaskContext.get().partitionId()
                for k in range(0, len(start), PIECE):
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part]), pa.array([float(seen)]), pa.array([model.weights[k:k + PIECE].tobytes()])], ["piece", "part", "tokens", "weights"])

        def average(table: pa.Table) -> pa.Table:
            n = table["tokens"].to_numpy()
            mean = sum(m * np.frombuffer(w.as_buffer(), np.float32) for m, w in zip(n / n.sum(), table["weights"])).astype(np.float32)
            return pa.table({"piece": table["piece"][:1], "part": pa.array([table["part"][0].as_py() // 256]), "tokens": [float(n.sum())], "weights": [mean.tobytes()]})

        schema = "piece long, part long, tokens double, weights binary"
        found = docs.where("text is not null").where(turn == i).select("text").coalesce(tasks).mapInArrow(run, schema)
        if tasks > 256:  # a few hundred at a time
            found = found.groupBy("piece", F.floor(F.col("part") / 256)).applyInArrow(lambda t: average(t), schema)
        pieces = found.groupBy("piece").applyInArrow(lambda t: average(t), schema).collect()
        if pieces:
            weights = np.concatenate([np.frombuffer(p.weights, np.float32) for p in sorted(pieces, key=lambda p: p.piece)])
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under the model and by word counts alone.

    ``docs`` has doc_id and text; the model and the counts learn from rows where
    ``held_out`` is not true.  Capitals A-Z count as small letters, words are runs of
    anything but white space, and each text has one more token, its end; a null or empty
    text is that end alone.  Returns doc_id, held_out, n_tokens, n_known (tokens that the
    training texts have), train_tokens, base_score (each token has its count plus one out
    of all tokens, distinct words and one) and score.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = stored(count_tokens(training), "token-counts")
    vocabulary = vocabulary_of(counts)
    weights = train(training, vocabulary)

    def run(batches):
        model, row = Model(vocabulary, weights), TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens = tokens_of(block)
                classes = vocabulary.class_of[tokens.endings]
                held, outcomes = vocabulary.look_up(tokens.hashes, classes)
                other = outcomes == vocabulary.first[classes + 1] - vocabulary.first[classes] - 1
                chance = model.log10_chances(tokens, classes, outcomes)
                chance += np.where(other, np.log10(held + 1) - vocabulary.rest[classes], 0)
                total = lambda x: pa.array(np.diff(np.concatenate(([0], np.cumsum(x)))[tokens.bounds]))
                rare = held == 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(block))), *(batch.column(c).slice(block.first, len(block)) for c in ("doc_id", "held_out")),
                    pa.array(np.diff(tokens.bounds)), total((~rare).astype(np.int64)), total(np.log10(held + 1)), total(chance),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare)))[tokens.bounds].astype(np.int32)), pa.array(tokens.hashes[rare].view(np.int64))),
                ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "counted", "score", "rare"])
                row += len(block)

    scored = stored(docs.mapInArrow(run, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
                                         "n_known long, counted double, score double, rare array<long>"), "scores")
    least = int(vocabulary.counts.min()) if len(vocabulary.counts) == HELD_COUNTS else 0  # rarer words than these are in the table alone
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") <= least).select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known")))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(sums.n).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * F.log10(F.lit(float(sums.n + sums.kinds + 1)))).alias("base_score"), (F.col("score") + more).alias("score"))
