"""Results without reference SQL, checked against brute-force Python versions
or against the error bounds their estimates promise."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import data_dir, write_tables
from pollcount import jobs
from pollcount.plans.matching import ACCENTED, UNACCENTED

JAVA_SPACE = "[ \t\n\x0b\f\r]"


def table(scale: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet")).to_pandas()


def name_key(name: str) -> str:
    trimmed = re.sub(f"^{JAVA_SPACE}+|{JAVA_SPACE}+$", "", name)
    return re.sub(f"{JAVA_SPACE}+", " ", trimmed).upper()


def photo(documentos):
    if documentos is None:
        return None
    docs = json.loads(documentos)
    return docs[0].get("url") if docs and isinstance(docs[0], dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    rows = table(scale, "inscrito")
    parent = {int(i): int(i) for i in rows["id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_with = {}
    for r in rows.itertuples(index=False):
        keys = []
        if r.nome is not None:
            keys.append("n:" + name_key(r.nome))
        p = photo(r.documentos)
        if p is not None:
            keys.append("p:" + p)
        for k in keys:
            if k in first_with:
                a, b = find(int(r.id)), find(first_with[k])
                parent[max(a, b)] = min(a, b)
            else:
                first_with[k] = int(r.id)
    members = defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in jobs.candidate_identity_clusters(spark, data_dir(scale)).collect()}
    assert got == expected


def match_key(name: str) -> str:
    plain = name.translate(str.maketrans(ACCENTED, UNACCENTED)).upper()
    return " ".join(sorted(w for w in re.sub(f"{JAVA_SPACE}+", " ", plain).strip(" ").split(" ") if w))


def deletions(key: str) -> set[str]:
    return {key} | {key[:i] + key[i + 1:] for i in range(len(key))}


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_fuzzy(staged_names, registered_names):
    reg = defaultdict(list)
    for n in registered_names:
        k = match_key(n)
        if k:
            reg[k].append(n)
    reg_del = {k: deletions(k) for k in reg}
    out = {}
    for s in set(staged_names):
        k = match_key(s)
        if not k:
            continue
        mine = deletions(k)
        cands = [(levenshtein(k, rk), rk) for rk, d in reg_del.items() if d & mine]
        if cands:
            dist, rk = min(cands)
            out[s] = (min(reg[rk]), dist, len(reg[rk]))
    return out


def test_fuzzy_match_equals_brute_force(spark):
    staged = table("sf0.01", "conferir")["nome_do_candidato"].dropna().tolist()
    registered = table("sf0.01", "inscrito")["nome"].dropna().tolist()
    expected = brute_fuzzy(staged, registered)
    got = {r.staged_name: (r.registered_name, r.distance, r.registered_rows)
           for r in jobs.fuzzy_candidate_match(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_fuzzy_match_forgives_accents_order_and_typos(spark, tmp_path):
    # Names made up for the test.
    conferir = [(1, "S", 1, "José da Silva", "Titular"), (1, "S", 2, "Silva Jose da", "Suplente"),
                (1, "S", 3, "Jose da Slva", "Suplente"), (1, "S", 4, "Mário Quintana", "Suplente"), (1, "S", 5, None, None)]
    inscrito = [(1, 1, "JOSÉ DA SILVA", "x", 1, None), (2, 1, "Ana Lima", "x", 2, None)]
    folder = write_tables(spark, tmp_path, conferir=conferir, inscrito=inscrito)
    got = {r.staged_name: (r.registered_name, r.distance) for r in jobs.fuzzy_candidate_match(spark, folder).collect()}
    assert got == {"José da Silva": ("JOSÉ DA SILVA", 0), "Silva Jose da": ("JOSÉ DA SILVA", 0),
                   "Jose da Slva": ("JOSÉ DA SILVA", 1)}


def test_approx_distinct_voters_within_five_percent(spark):
    voto = table("sf0.1", "voto")
    voto = voto[voto["infoeleitor"].notna()]
    fields = voto["infoeleitor"].str.split(",", expand=False)
    voto = voto.assign(code=fields.str[0], region=fields.map(lambda f: f[1] if len(f) > 1 else ""))
    exact = voto.groupby("region").agg(n=("id", "size"), d=("code", "nunique"))
    for r in jobs.approx_distinct_voters_by_region(spark, data_dir("sf0.1")).collect():
        n, d = (int(exact.loc[r.uf, "n"]), int(exact.loc[r.uf, "d"])) if r.uf in exact.index else (0, 0)
        assert r.exact_ballots == n
        assert abs(r.voters - d) <= 0.05 * d


def test_approx_quantiles_within_one_percent_of_rank(spark):
    voto = table("sf0.01", "voto").dropna(subset=["datavoto"])
    voto = voto.assign(region=voto["infoeleitor"].map(lambda s: s.split(",")[1] if s and "," in s else ""))
    for r in jobs.approx_voting_time_quantiles(spark, data_dir("sf0.01")).collect():
        times = sorted(voto.loc[voto["region"] == r.uf, "datavoto"])
        assert r.n == len(times)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(times))
            positions = [i + 1 for i, t in enumerate(times) if t.to_pydatetime() == value]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(times))


@pytest.mark.parametrize("fraction", [0.05, 0.2])
def test_sample_audit_within_its_error_bound(spark, fraction):
    rows = jobs.sample_audit_tally(spark, data_dir("sf0.1"), fraction=fraction, seed=7).collect()
    m = sum(r.sample_votes for r in rows)
    assert m > 0
    assert sum(r.reported_share for r in rows) == pytest.approx(100.0)
    for r in rows:
        s = r.reported_share / 100
        assert abs(r.est_share - r.reported_share) <= 4 * 100 * math.sqrt(s * (1 - s) / m)


def test_turnout_forecast_after_the_last_ballot_is_the_final_count(spark):
    later = dt.datetime(2100, 1, 1)
    for r in jobs.turnout_forecast(spark, data_dir("sf0.01"), cutoff=later).collect():
        assert r.cast_at_cutoff == r.forecast_cast == r.final_cast


def test_turnout_forecast_midway_is_close(spark):
    rows = jobs.turnout_forecast(spark, data_dir("sf0.1")).collect()
    big = [r for r in rows if r.final_cast >= 1000]
    assert big
    for r in rows:
        assert r.cast_at_cutoff <= r.final_cast
        assert r.forecast_cast >= r.cast_at_cutoff
    errors = sorted(r.error_pct for r in big)
    assert errors[len(errors) // 2] < 15.0


def test_burst_is_flagged(spark, tmp_path):
    start = dt.datetime(2024, 3, 5, 8, 0)
    voto, n = [], 0
    for day in range(3):
        for minute in range(0, 600, 2):
            n += 1
            voto.append((n, f"{n},SP,ATIVO", start + dt.timedelta(days=day, minutes=minute)))
    burst_at = start + dt.timedelta(days=1, hours=3, minutes=17)
    for _ in range(80):
        n += 1
        voto.append((n, f"{n},SP,ATIVO", burst_at + dt.timedelta(seconds=n % 60)))
    folder = write_tables(spark, tmp_path, uf=[("SP", "Sul")], voto=voto)
    flagged = jobs.voting_burst_anomalies(spark, folder).collect()
    assert [(r.uf, r.minute) for r in flagged] == [("SP", burst_at)]
