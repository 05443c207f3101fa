"""Packing by exact round trips; toxicity and language scores by held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import made_up
from pollcount.llm import language_model, packing, queries, toxicity


@pytest.mark.parametrize("targets", [None, {"s0": 0.6, "s1": 0.3, "s2": 0.1}])
def test_packing_round_trip(spark, targets):
    rng = random.Random(8)
    texts = made_up.ODD + ["a　  b   c <|endoftext|> d"] + [made_up.text(rng, rng.randint(1, 900)) for _ in range(150)]
    docs = made_up.documents(spark, texts, part=1, queue="x").withColumn("source", F.when(F.col("doc_id") != 3, F.col("source")))
    pieces = packing.pack(docs.repartition(5), queries.bpe_file(), length=256, window=2048, targets=targets).collect()
    tokenizer = Tokenizer.from_file(queries.bpe_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append((p.start, p))
        by_sequence[p.sequence_id].append((p.offset, p))
    for i, t in enumerate(texts):
        own = [p for _, p in sorted(by_doc[i])]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist() and own[0].doc_tokens == len(ids)
    sizes = []
    for n in range(len(by_sequence)):
        own = [p for _, p in sorted(by_sequence[n])]
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        sizes.append(sum(p.length for p in own))
    full = sum(sizes) // 256
    assert sizes[:full] == [256] * full and all(s & (s - 1) == 0 for s in sizes[full:])
    if targets:  # the first window has the target mixture, to a token
        first = Counter()
        for p in pieces:
            if p.sequence_id < 8 and p.doc_id != 3:
                first[f"s{p.doc_id % 3}"] += p.length
        assert all(abs(first[s] - 2048 * share) <= 25 for s, share in targets.items())
    assert packing.pack(docs.limit(0), queries.bpe_file()).count() == 0


def test_a_target_holds_for_the_smallest_source(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    rng = random.Random(19)
    docs = made_up.documents(spark, [made_up.text(rng, 300) for _ in range(90)]).withColumn("source", F.when(F.col("doc_id") >= 70, "small").otherwise(F.col("source")))
    pieces = packing.pack(docs, queries.bpe_file(), length=256, window=2048, targets={"small": 0.5, "absent": 0.5}).collect()
    first = sum(p.length for p in pieces if p.sequence_id < 8 and p.doc_id >= 70)
    weights = 0.5 + sum(p.length for p in pieces if p.doc_id < 70) / sum(p.length for p in pieces)
    assert abs(first - 2048 * 0.5 / weights) <= 2


def test_toxicity_on_held_out_texts(spark):
    """Toxic texts have made-up insults with a common stem; some endings are new in the held-out texts."""
    rng = random.Random(9)
    texts, marks = [], []
    for i in range(600):
        words = made_up.text(rng, rng.randint(20, 200), 9999).split()
        toxic = i % 5 == 0
        if toxic:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = "grumf" + made_up.word(rng)
        texts.append(" ".join(words))
        marks.append(int(toxic))
    docs = made_up.documents(spark, texts + made_up.ODD, difference=1)
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks) if i < 400] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert sum((scores[i] >= 0.3) == bool(marks[i]) for i in range(400, 600)) >= 196
    assert all(0 <= s < 0.3 for i, s in scores.items() if i >= 600)
    without = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0)))
    assert without.select("score").distinct().count() == 1
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels)).count() == 0


@pytest.mark.parametrize("pairs", [True, False])
def test_features_of_each_word_before(pairs):
    """Each of the three words before a token has a weight of its own, whatever the other two are."""
    context = np.arange(1, 4, dtype=np.uint64)
    for own in range(3):
        others = [context + np.uint64(10 * (i + 1)) for i in range(3)]
        others[own] = context
        same = [f.tolist() for f in language_model._features([context] * 3, 1 << 9, pairs)]
        assert any(f.tolist() in same for f in language_model._features(others, 1 << 9, pairs))


@pytest.mark.parametrize("held", [1 << 18, 50])  # with few held counts, most come from the joined table
def test_language_scores(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD_COUNTS", held)
    rng = random.Random(10)
    follows = {s: rng.sample(made_up.SYLLABLES, 3) for s in made_up.SYLLABLES}  # each word has few successors
    texts = list(made_up.ODD)
    for _ in range(300):
        words = [rng.choice(made_up.SYLLABLES)]
        while len(words) < 150:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words) + f" Rare{len(texts)}")
    docs = made_up.documents(spark, texts, row=1)
    rows = language_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in tokens(t))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score <= 0
    if held > 50:
        held_out = [r for r in rows if r.held_out and r.doc_id >= len(made_up.ODD)]
        assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_language_scores_ignore_capitals(spark):
    rng = random.Random(16)
    texts = [made_up.text(rng, 120) for _ in range(60)]
    mixed = lambda t: "".join(c.upper() if rng.random() < 0.5 else c for c in t)
    odd = [texts[0].upper(), mixed(texts[0]), texts[0]]
    rows = sorted(language_model.score_texts(made_up.documents(spark, texts + odd + [mixed(t) for t in texts]), F.col("doc_id").between(60, 62)).collect())
    assert all(r.n_known == 121 and r.score == pytest.approx(rows[60].score) for r in rows[60:63])


def test_language_model_grows_with_the_vocabulary():
    sizes = []
    for kinds in (0, 1000, 400_000, 10_000_000, 200_000_000):
        v = language_model.Vocabulary(np.arange(9, dtype=np.uint64), np.arange(9)[::-1] + 1, np.arange(9), np.full(1 << 16, 99.0), np.full(1 << 16, kinds / (1 << 16)))
        sizes.append((v.classes, v.own_weights, v.class_rows, v.word_rows))
    assert sizes[0] == sizes[1] == sizes[2] == (32, 1023, 8192, 512)
    assert sizes == sorted(sizes) and sizes[2] < sizes[3] < sizes[4]


def test_language_model_chances_sum_to_one_and_cost_little_in_large_groups():
    rng = np.random.default_rng(3)
    sizes = [1, 5, 300, 9]
    bounds = np.cumsum([0] + sizes)
    softmax = language_model.Softmax(rng.random(bounds[-1]) + 0.1, bounds)
    softmax.weights = np.zeros((7 * len(softmax.offset), language_model.BRANCHES), np.float32)
    features = [np.full(bounds[-1], f) for f in (2, 6)]
    before = softmax.log_chances(features, np.arange(bounds[-1]))
    for _ in range(20):
        softmax.learn([np.full(50, f) for f in (2, 6)], np.full(50, 17))
    after = softmax.log_chances(features, np.arange(bounds[-1]))
    for chances in (before, after):
        assert np.add.reduceat(np.exp(chances), bounds[:-1]) == pytest.approx(np.ones(len(sizes)), abs=1e-4)
    assert after[17] > before[17] and after[0] == 0
    # Any of 300 outcomes takes at most four softmaxes over eight branches, not one over 300.
    assert softmax._scores(features, np.arange(bounds[-1]))[3].size <= 4 * 8 * bounds[-1]


def test_language_model_sends_no_more_weights_than_text(spark):
    """However many partitions the texts have."""
    rng = random.Random(17)
    docs = made_up.documents(spark, [made_up.text(rng, 100) for _ in range(64)]).repartition(32)
    vocabulary = language_model.vocabulary_of(language_model.count_tokens(docs))
    weights = len(language_model.Model(vocabulary).weights)
    assert language_model.learning_tasks(vocabulary.tokens, weights, 2) == 1
    for tokens in (10 ** 7, 10 ** 9, 10 ** 11):
        tasks = language_model.learning_tasks(tokens, weights, 2)
        assert 0.4 * tokens < tasks * weights <= tokens / 2
    assert len(language_model.train(docs, vocabulary)) == weights


def test_queries_over_tables(spark):
    """The digests of a whole table agree with its texts."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = queries.packed_sequences(spark, data).collect()
    tokenizer = Tokenizer.from_file(queries.bpe_file())
    texts = {r.doc_id: r.text for r in queries.table(spark, data, "documents").collect()}
    for p in pieces[:50]:
        ids = tokenizer.encode(texts[p.doc_id] or "", add_special_tokens=False).ids + [0]
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
