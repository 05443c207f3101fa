"""Near duplicates, repeated lines, quality counts and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import made_up
from pollcount.llm import contamination, lines, near_duplicates, quality

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_by_brute_force(texts):
    sets = []
    for t in texts:
        w = re.findall(SPACE, lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("block", [400_000, 2_000])  # small blocks make nodes branch and deal out their members
def test_near_duplicate_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(1)
    base, passage = made_up.text(rng, 150), made_up.text(rng, 60)
    texts = made_up.ODD + [base] * 10 + [made_up.edited(rng, base, rng.randint(1, 4)) for _ in range(60)]
    texts += [passage + "\n" + made_up.text(rng, rng.randint(20, 120)) for _ in range(40)]
    sizes, groups = groups_by_brute_force(texts)
    rows = sorted(near_duplicates.near_duplicates(made_up.documents(spark, texts, node=1, component="x")).collect())
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == groups
    assert [r.kept for r in rows] == [i == g for i, g in enumerate(groups)]


def test_near_duplicates_that_sketches_do_not_part(spark, monkeypatch):
    """Pages of one template: many have equal sketches, yet only some pages are similar enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    monkeypatch.setattr(near_duplicates, "_FACTORS", near_duplicates._FACTORS[:1].repeat(near_duplicates.MINWISE))
    rng = random.Random(11)
    template = made_up.text(rng, 160, 999)
    texts = [template + " " + made_up.text(rng, 36, 999) for _ in range(120)]
    texts += [made_up.edited(rng, t, 1) for t in texts[:40]]
    _, groups = groups_by_brute_force(texts)
    assert [r.component_id for r in sorted(near_duplicates.near_duplicates(made_up.documents(spark, texts)).collect())] == groups


@pytest.mark.parametrize("percent", [80, 85])
def test_links_in_large_nodes(spark, monkeypatch, percent):
    """Pairs just above the threshold among many pages of one source are found, though all nodes are large."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    rng = random.Random(12)
    template = made_up.text(rng, 120, 999)
    texts = []
    for _ in range(150):
        page = template + " " + made_up.text(rng, 80, 999)
        words = page.split(" ")
        n = len(words) - 4
        words[-int(n * (1 - percent / 100) / (1 + percent / 100)):] = made_up.text(rng, int(n * (1 - percent / 100) / (1 + percent / 100)), 999).split(" ")
        texts += [page, " ".join(words)]
    rows = sorted(near_duplicates.near_duplicates(made_up.documents(spark, texts), percent).collect())
    assert [r.component_id for r in rows] == [i - i % 2 for i in range(len(texts))]


def test_links_in_crowded_nodes(spark, monkeypatch):
    """Copies among many pages of one template are found by bands."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(near_duplicates, "CROWDED", 2)
    parted = []
    banded = near_duplicates._banded
    monkeypatch.setattr(near_duplicates, "_banded", lambda *a: parted.append(a[1:]) or banded(*a))
    rng = random.Random(13)
    template = made_up.text(rng, 150, 999)
    texts = []
    for _ in range(400):
        page = template + " " + made_up.text(rng, 50, 999)
        texts += [page, made_up.edited(rng, page, 2)]
    texts += [None, "", "one"]
    rows = sorted(near_duplicates.near_duplicates(made_up.documents(spark, texts)).collect())
    _, groups = groups_by_brute_force(texts)
    assert parted
    assert [r.component_id for r in rows] == groups


def test_bands_grow_slower_than_crowds():
    """Every band count keeps the chance of a missed link, and ten times the crowd takes less than four times the bands."""
    for percent in (80, 85):
        for crowd in (33, 330, 3_300, 33_000):
            number, length = near_duplicates.bands(percent, crowd)
            assert (1 - (percent / 100) ** length) ** number <= near_duplicates.MISSED / 10
            assert near_duplicates.bands(percent, 10 * crowd)[0] < 4 * number


def test_near_duplicates_of_odd_tables(spark):
    none = made_up.documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicates(none).collect() == []
    odd = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (4, "a b")], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(odd).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in rows) == {(None, None, True): 2, (3, 3, True): 2, (4, 3, False): 1}


def lines_by_brute_force(texts):
    """Every line once: keys of a line are itself, without a word, and with a gap."""
    seen, out = set(), []
    for t in texts:
        kept = []
        for line in (t or "").split("\n"):
            w = tuple(re.findall(SPACE, line))
            keys = {("whole", w)} if len(w) >= 5 else set()
            if len(w) >= 10:
                keys |= {(i, w[:i] + w[i + 1:]) for i in range(len(w))} | {(i, w) for i in range(len(w) + 1)}
            if not keys & seen:
                kept.append(line)
            seen |= keys
        out.append(None if t is None else "\n".join(kept))
    return out


def test_repeated_lines(spark):
    rng = random.Random(2)
    common = [made_up.text(rng, rng.randint(3, 30), 99) for _ in range(12)]
    texts = list(made_up.ODD)
    for _ in range(80):
        own = [made_up.text(rng, rng.randint(1, 20), 99) for _ in range(4)] + [made_up.edited(rng, rng.choice(common), rng.randint(0, 2)) for _ in range(3)]
        own += [" ".join(rng.choice(common).split(" ")[1:])]
        texts.append("\n".join(rng.sample(own, len(own))))
    rows = sorted(lines.dedup_lines(made_up.documents(spark, texts, line="x", first=2)).collect())
    assert [r.text for r in rows] == lines_by_brute_force(texts)
    assert lines.dedup_lines(made_up.documents(spark, ["x"]).limit(0)).collect() == []


def test_lines_of_the_same_few_words(spark):
    """Orders of the same words, and a line of many words, are told apart by their places."""
    rng = random.Random(21)
    texts = ["a d a b c a x y z w v3", "a b c a d a x y z w v", "a b c a d a x y z w v2"]
    for _ in range(300):
        line = [rng.choice("abc") for _ in range(rng.randint(10, 13))]
        texts += [" ".join(line)] * rng.randint(0, 1) + [" ".join(line[:5] + [rng.choice("abcd")] + line[5 + rng.randint(0, 1):])]
    long = [str(i % 700) for i in range(3000)]
    texts += [" ".join(long), " ".join(long[:1700] + ["x"] + long[1700:]), " ".join(long[:900] + long[901:2000] + long[2001:])]
    assert [r.text for r in sorted(lines.dedup_lines(made_up.documents(spark, texts)).collect())] == lines_by_brute_force(texts)


def test_text_counts(spark):
    rng = random.Random(3)
    texts = made_up.ODD + ["Ab# cd\nAb# cd\n\nab cd ef ab cd ef! <x>", *[made_up.text(rng, 200, 4) for _ in range(5)]]
    for r in quality.text_counts(made_up.documents(spark, texts, n_words="clash")).collect():
        t = r.text or ""
        w = re.findall(SPACE, t)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        filled = [x for x in t.split("\n") if re.search(SPACE, x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert r.n_dup_lines == len(filled) - len(set(filled))
        assert r.n_repeat_words == len({i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)})


def test_cutoffs_keep_their_guarantee(spark):
    """Good texts have few symbols, bad ones many; a stratum with few labels gets no cutoff."""
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        good = i % 4 > 0
        symbols = rng.randint(0, 30) if good else rng.randint(20, 200)
        rows.append((i, "many" if i % 30 else "few", 100, 400, symbols, 0, 0, 0, 0, int(good)))
    both = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long, quality int")
    counted, labels = both.drop("quality"), both.select("doc_id", "quality")
    cutoffs = quality.learn_cutoffs(counted, labels)
    assert {r.stratum for r in cutoffs.collect()} == {"many"}
    kept = {r.doc_id: r.kept for r in quality.judge(counted, cutoffs).collect()}
    good = [kept[r[0]] for r in rows if r[9] and r[1] == "many"]
    bad = [kept[r[0]] for r in rows if not r[9] and r[1] == "many"]
    assert good.count(False) <= 0.02 * len(good) and bad.count(False) > 0.7 * len(bad)
    assert all(kept[r[0]] for r in rows if r[1] == "few")
    assert quality.learn_cutoffs(counted, labels.limit(0)).count() == 0


def test_every_stratum_with_enough_labels_gets_a_rule(spark):
    """Four strata of 330 labelled good texts, and bad ones that each stand out by one signal."""
    rng = random.Random(18)
    rows = []
    for i in range(4 * 360):
        good = i % 360 < 330
        counts = [rng.randint(0, 8), rng.randint(0, 2), rng.randint(0, 5), rng.randint(5, 20), rng.randint(0, 4)]
        if not good:
            counts[i % 5] += 70
        rows.append((i, f"s{i // 360}", 100, 400, counts[0], counts[1] % 60, min(counts[2], 50), counts[3], counts[4], int(good)))
    both = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long, quality int")
    cutoffs = quality.learn_cutoffs(both.drop("quality"), both.select("doc_id", "quality"))
    assert {r.stratum for r in cutoffs.collect()} == {"s0", "s1", "s2", "s3"}
    kept = Counter((rows[r.doc_id][9], r.kept) for r in quality.judge(both.drop("quality"), cutoffs).collect())
    assert kept[1, False] <= 0.02 * 4 * 330 and kept[0, True] <= 0.1 * 4 * 30


def test_binomial_bound():
    assert quality.at_most(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality.at_most(10, 10, 0.1) == pytest.approx(1)


@pytest.mark.parametrize("pass_chars", [64 << 20, 500])
def test_benchmark_passages(spark, monkeypatch, pass_chars):
    monkeypatch.setattr(contamination, "PASS_CHARS", pass_chars)
    rng = random.Random(5)
    words = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [made_up.text(rng, n) for n in (3, 9, 10, 11, 40, 60)] + ["ba", "", None, "?!"]
    items += [items[4]]  # an item twice
    texts = made_up.ODD + [made_up.text(rng, 300) for _ in range(10)]
    texts += [made_up.text(rng, 50) + ", " + " ".join(rng.choice(items[:6]).upper().split()[:rng.randint(5, 40)]) + "! " + made_up.text(rng, 200) for _ in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    patterns = {}
    for i, t in enumerate(items):
        w = re.findall(words, lower(t))
        for k in range(max(0, len(w) - 9) if len(w) > 9 else int(bool(w))):
            patterns.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    rows = sorted(contamination.find_contamination(made_up.documents(spark, texts, items=1), benchmark).select("doc_id", "n_words", "n_hit", "items").collect())
    for r, t in zip(rows, texts):
        w = re.findall(words, lower(t))
        hit, found = set(), set()
        for p, ids in patterns.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k:k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    found |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    assert contamination.find_contamination(made_up.documents(spark, ["x"]), benchmark.limit(0)).first().n_hit == 0
