"""Collocations, resampling and the text index against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import made_up
import pytest
from pyspark.sql import functions as F

from pollcount.llm import collocations, exact_dedup, queries, resampling


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collocations_by_brute_force(rows, longest, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in able.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(inner[p[i:i + n]], a)
        found = []
        for p, a in able.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not (inner[p] and 100 * inner[p] >= 50 * a):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, bits", [(3, 20), (3, 4), (4, 5)])  # few bits leave most words without a number
def test_collocations(spark, longest, bits):
    rng = random.Random(1)
    vocabulary = [made_up.word(rng) for _ in range(25)] + ["É", "ß", "x y", "A1"]
    fixed = ["New York city", "ad hoc", "É ß É ß"]
    rows = [(None, None), ("a", ""), ("a", " .\t"), ("b", "one"), (None, "ba be " * 2000), ("und", "ba be\x0bba be\x1cba")]
    for i in range(150):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(60)]
        rows.append((rng.choice("ab"), "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in words)))
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "key": F.lit("x")})
    got = collocations.collocations(docs, longest, 5, 40, bits=bits).collect()
    assert sorted(tuple(r) for r in got) == collocations_by_brute_force(rows, longest, 5, 40)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_resampling(spark, tmp_path):
    rng = random.Random(2)
    texts = made_up.ODD + [made_up.text(rng, rng.randint(1, 90)).title() + "é" * rng.choice([0, 1, 200]) for _ in range(400)]
    target = [made_up.text(rng, 40, 99), None, "", "word, Word!"]
    made_up.documents(spark, texts, weight="clash", rank=1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(target)), "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    buckets = lambda found: Counter(zlib.crc32(w.encode()) % 10000 for w in found)
    s = buckets(w for t in words for w in t)
    t = buckets(w for x in target for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(x)))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    expected = {}
    for i, found in enumerate(words):
        weight = sum(gain(b) * n for b, n in buckets(found).items())
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-expected[i][2], i) for i, found in enumerate(words) if len(found) >= 20)
    for rank, (_, i) in enumerate(able[:10 * len(able) // 100], 1):
        expected[i][3] = rank
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in queries.resampling_ranks(spark, str(tmp_path)).collect()}
    assert got == expected


def test_resampling_by_pairs_of_words(spark):
    docs = made_up.documents(spark, ["Ab, cd! ab cd", "x" * 70 + " y", "one"])
    pairs = resampling.bucket_counts(docs, longest=2, buckets=1 << 20)
    found = ["ab", "cd", "ab", "cd", "ab cd", "cd ab", "ab cd", "x" * 70, "y", "x" * 70 + " y", "one"]
    assert {i: n for i, n in enumerate(pairs) if n} == Counter(zlib.crc32(f.encode()) % (1 << 20) for f in found)


def test_ranks_with_ties_and_nulls(spark):
    rows = [(None if i % 50 == 0 else i % 700, i * 7919 % 13) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    ranked = sorted((r["rank"], r.score, r.doc_id) for r in resampling.rank_scores(df).collect())
    order = sorted((-score, doc_id is None, doc_id or 0) for doc_id, score in rows)
    assert [(-score, doc_id is None, doc_id or 0) for _, score, doc_id in ranked] == order
    assert [r[0] for r in ranked] == list(range(1, 1501))
    assert resampling.rank_scores(df.limit(0)).collect() == []
    assert resampling.draw_like(made_up.documents(spark, ["x"]).limit(0), made_up.documents(spark, ["x"]).limit(0)).collect() == []


def test_exact_duplicates(spark, tmp_path):
    rng = random.Random(3)
    base = [made_up.text(rng, 5) for _ in range(30)]
    texts = made_up.ODD + [rng.choice(base).replace(" ", rng.choice([" ", "", "\t\r\n"])) for _ in range(200)] + [base[0]] * 300
    made_up.documents(spark, texts, digest="clash").write.parquet(str(tmp_path / "documents.parquet"))
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    assert sorted(tuple(r) for r in queries.exact_duplicates(spark, str(tmp_path)).collect()) == expected


def test_text_index_lasts(spark, tmp_path):
    """A second batch is held against the first; adding a batch twice changes nothing."""
    spark.sql(f"CREATE DATABASE text_index LOCATION '{tmp_path}'")
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    first = docs((1, "a b", 9), (2, "ab", 9), (2, "ab", 9), (None, "c", 9), (3, None, 9))
    second = docs((4, "a  b", 9), (5, "c", 9), (6, "new", 9), (6, "n ew", 9), (7, "", 9))
    for _ in range(2):
        assert sorted((r.doc_id, r.text) for r in exact_dedup.drop_duplicates(first, "text_index.t", 4).fillna({"doc_id": 0, "text": "-"}).collect()) == [(0, "c"), (1, "a b"), (3, "-")]
    for _ in range(2):
        assert [tuple(r) for r in exact_dedup.drop_duplicates(second, "text_index.t", 4).collect()] == [(6, "n ew", 9)]
    assert spark.table("text_index.t").count() == 4
    assert exact_dedup.match_index(first.limit(0), "text_index.t").collect() == []
    plan = spark.table("text_index.t").join(spark.table("text_index.t").hint("merge"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
