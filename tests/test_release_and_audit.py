"""Published results, vote tables and audits: small made-up elections and simulated draws."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, plan, write_tables
from pollcount import jobs
from pollcount.functions.text import capitals, plain_name_key
from pollcount.plans import audit
from pollcount.sources import ElectionTables


def test_no_published_group_is_small(spark, tmp_path):
    """Pools take in the next group when they are too small, and vanish when there is none."""
    sizes = {("QA", 1): 12, ("QB", 1): 3, ("QC", 1): 4, ("QD", 1): 15, ("QA", 0): 6, ("QB", 0): 6, ("QA", 2): 9, (None, None): 11}
    ballots = [(eleicao, None if region is None else f"1,{region}") for (region, eleicao), n in sizes.items() for _ in range(n)]
    folder = write_tables(spark, tmp_path, chapa=[(5, "Sol", 0, 1, "[]")], votoapurado=[(i, e, "x", info) for i, (e, info) in enumerate(ballots)],
                          votoapuradoporchapa=[(i, 5, i) for i in range(len(ballots))])
    rows = {tuple(r) for r in jobs.public_results_release(spark, folder).collect()}
    assert rows == {(True, None, 1, 5, 19, 19), (False, "QD", 1, 5, 15, 15), (True, None, 0, 5, 12, 12), (False, None, None, 5, 11, 11)}
    for k in (2, 10, 500):
        released = jobs.public_results_release(spark, data_dir("sf0.01"), k=k).collect()
        assert all(r.ballots >= k for r in released)


def test_votes_and_quarantine_are_all_selections(spark, tmp_path):
    selections = [(1, 5, 1), (1, 5, 1), (2, 5, 1), (2, 6, 1), (3, None, None), (3, None, None), (4, 5, None), (4, 5, 1), (None, 5, 1), (None, 5, 1), (7, 9, 9), (None, None, None)]
    folder = write_tables(spark, tmp_path / "in", chapa=[(5, "Sol", 0, 1, "[]"), (6, "Lua", 0, 99, "[]")], votoapurado=[(1, 1, "x", "1,QA")], votoapuradoporchapa=selections)
    target = str(tmp_path / "out")
    for _ in range(2):  # a rerun gives the same tables
        votes = jobs.vote_table_build(spark, folder, target=target)
        assert [tuple(r) for r in votes.collect()] == [(1, 1, 5, 1, "QA", 0, 1)]
        bad = jobs.read_version(spark, f"{target}/quarantine", jobs.QUARANTINE)
        reasons = {(r.id, r.idchapa, r.idvoto): r.reasons for r in bad.collect()}
        assert set(reasons) | {(1, 5, 1)} == set(selections) and bad.count() == len(reasons)
    assert reasons[(2, 5, 1)] == reasons[(2, 6, 1)] == ["id_conflict"] and reasons[(4, 5, None)] == ["id_conflict", "no_ballot"]
    assert reasons[(3, None, None)] == ["no_ballot", "no_slate"] and reasons[(None, 5, 1)] == ["no_id"]


def test_a_slate_load_can_be_rerun_on_its_target(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in", chapa=[(5, "Sol", 1, 7, "[]")], conferir=[(1, "Sol", 1, "Ana", "Titular"), (1, "Lua", 1, "Eva", "Titular")])
    first, second = (sorted(jobs.slate_table_load(spark, folder, target=str(tmp_path / "out")).collect()) for _ in range(2))
    assert first == second and len(first) == 2


def test_names_in_any_script(spark):
    """Accents may be part of a letter or follow it; letters that only look alike stay different."""
    same = [("João  da\tSilva ", "JOÃO DA SILVA"), ("Йорг", "иорг"), ("한글", "한글"), ("がく", "かく"), ("Ǻ", "a"), ("Ὀδυσσεύς", "οδυσσευς")]
    other = [("Søren", "Soren"), ("Ana Lima", "AnaLima"), ("Łuk", "Luk"), ("각", "가"), ("①", "1")]
    rows = spark.createDataFrame(same + other, "a string, b string").select((plain_name_key(F.col("a")) == plain_name_key(F.col("b"))).alias("same")).collect()
    assert [r.same for r in rows] == [True] * len(same) + [False] * len(other)
    blank = spark.createDataFrame([(None,), ("",), ("  \t",)], "a string")
    assert [r[0] for r in blank.select(plain_name_key(F.col("a"))).collect()] == [None] * 3
    text = "Groß éǆ ŉ ﬁ ı ᾳ aZ1"
    assert spark.createDataFrame([(text,)], "a string").select(capitals(F.col("a"))).first()[0] == "GROß ÉǄ ŉ ﬁ I ᾼ AZ1"


def test_staged_candidates_take_the_latest_links(spark, tmp_path):
    docs = lambda *urls: json.dumps([{"url": u} for u in urls])
    folder = write_tables(
        spark, tmp_path, inscricao=[(1, "Sol Nascente", None, None), (2, "SOL  nascente", None, None), (3, None, None, None)],
        inscrito=[(1, 1, "Zé", "T", 1, docs("p1", "i", "c1")), (2, 2, "ZE", "T", 1, docs("p2")), (3, 2, "ze ", "T", 1, None), (4, 3, "Zé", "T", 1, docs("no"))],
        conferir_inscrito=[(1, "sol nascente", 1, "Ze", "T")] * 2 + [(1, "sol nascente", 1, " ", "T"), (1, None, 1, "Ze", None)])
    rows = Counter(tuple(r)[5:] for r in jobs.staged_candidate_photos(spark, folder).collect())
    assert rows == {(3, "p2", "c1"): 2, (0, None, None): 2}


def test_records_follow_their_contents(spark, tmp_path):
    """Renumbered ballots in another order give the same records in the same order."""
    ballots = [(1, ("000001", "000002", None, "x")[i % 4], f"{i},{('QA', 'zz')[i % 2]}") for i in range(40)]
    files = []
    for turn, number in enumerate((lambda i: i, lambda i: 1000 - 7 * i)):
        rows = [(number(i), *b) for i, b in enumerate(ballots)]
        folder = write_tables(spark, tmp_path / str(turn), uf=[("QA", "Q")], votoapurado=sorted(rows), votoapuradoporchapa=[(i, i % 3, number(i)) for i in range(30)])
        files.append([tuple(r) for r in jobs.anonymous_ballot_records(spark, folder).collect()])
    assert files[0] == files[1] and len(files[0]) == 40


def draw(rng, differences, ballots):
    """One audit: (draws needed, ruled out before a full count) for a slate with the given differences among all ballots."""
    order = rng.sample(range(ballots), len(differences))
    found = {}
    ends = audit.round_ends(ballots)
    for place, d in zip(order, differences):
        i = next(i for i, end in enumerate(ends) if place < end)
        found.setdefault(i, Counter())[d] += 1
    return found


@pytest.mark.parametrize("ballots, lead, wrong", [(200, 40, [1] * 40), (300, 30, [2] * 15), (150, 10, [2] * 40 + [-2] * 35), (1000, 300, [2] * 150)])
def test_a_wrong_winner_is_rarely_confirmed(ballots, lead, wrong):
    """The hand count finds both slates level, the hardest case to tell from a lead."""
    assert sum(wrong) == lead
    rng = random.Random(5)
    for risk in (0.05, 0.2):
        early = sum(audit.ruled_out(ballots, lead, draw(rng, wrong, ballots), risk) is not None for _ in range(3000))
        assert early <= 3000 * risk + 3 * (3000 * risk * (1 - risk)) ** 0.5


def test_agreeing_counts_are_confirmed_soon():
    for ballots in (1, 7, 100, 12345, 10 ** 7):
        for lead in {1, max(1, ballots // 50), ballots // 3 + 1, ballots}:
            for risk in (0.01, 0.05, 0.2):
                checked, confirmed = audit.confirm(ballots, (lead, lead), [(0, 0, [])], risk)
                assert confirmed and checked <= 3 * log(1 / risk) * (ballots / lead) ** 2


def test_audit_of_small_tables(spark, tmp_path):
    """One seat whose counts agree, one that only the recount gives to another slate, and one slate alone."""
    chapa = [(1, "A", 0, 1, "[]"), (2, "B", 0, 2, "[]"), (3, "C", 1, 1, "[]"), (4, "D", 1, 2, "[]"), (5, "E", 2, 1, "[]")]
    first = [(i, 1 + (i % 10 == 0)) for i in range(400)] + [(i, 3 + (i % 2)) for i in range(399)] + [(i, 5) for i in range(9)]
    second = [(i, 4 if s == 3 and i < 60 else s) for i, s in first]
    rows = lambda votes: [(n, slate, ballot) for n, (ballot, slate) in enumerate(votes)]
    folder = write_tables(spark, tmp_path / "in", chapa=chapa, votoapurado=[(i, 1, "x", "1,QA") for i in range(400)], votoapuradoporchapa=rows(first), recontagem=rows(second))
    got = {r.diretorio: r for r in jobs.risk_limiting_audit(spark, folder, target=str(tmp_path / "drawn")).collect()}
    assert (got[0].winner, got[0].margin, got[0].confirmed) == (1, 320, True) and got[0].checked < 30
    assert (got[1].winner, got[1].margin, got[1].checked, got[1].confirmed) == (3, 1, 400, False)
    assert (got[2].winner, got[2].margin, got[2].confirmed) == (5, 9, True)
    drawn = jobs.read_version(spark, str(tmp_path / "drawn"), "eleicao int, diretorio int, draw long, idvoto long").collect()
    assert Counter(r.diretorio for r in drawn) == {d: r.checked for d, r in got.items() if r.checked}
    assert sorted(r.idvoto for r in drawn if r.diretorio == 1) == list(range(400))


def test_audit_leaves_drawn_ballots_in_place(spark):
    """Brought together by constituency, they would all go to a few tasks."""
    t = ElectionTables(spark, data_dir("sf0.001"))
    _, drawn = audit.risk_limiting_audit(t.votoapuradoporchapa, t.recontagem, t.votoapurado, t.chapa)
    assert "BroadcastHashJoin" in plan(drawn) and "SortMergeJoin" not in plan(drawn)


def test_gaps_across_midnight(spark, tmp_path):
    at = lambda day, hour, minute=0: dt.datetime(2026, 10, day, hour, minute)
    polls = [(1, "x", at(5, 8), at(6, 12)), (2, "no time", None, at(6, 12)), (3, "reversed", at(6, 12), at(5, 8)), (4, "hour", at(5, 22), at(5, 23))]
    votes = [(1, "1,QA", at(5, 8, 59)), (2, "2,QA", at(5, 21, 30)), (3, "3,QA", at(6, 3)), (4, "3,QA", at(6, 3, 59)), (5, "3,QA", at(6, 4, 59)), (6, "1,QA", at(7, 1)), (7, "1,QA", None)]
    votes += [(10 + i, "1,QA", at(6, 5, 30 + i)) for i in range(30)] + [(50 + i, "1,QA", at(6, 6 + i // 2, i % 2 * 30)) for i in range(13)]
    folder = write_tables(spark, tmp_path, uf=[("QA", "Q"), ("QB", "Q")], parametro_eleicao=polls, voto=votes)
    rows = {(r.election, r.uf, r.gap_start, r.gap_end, r.minutes) for r in jobs.polling_gaps(spark, folder).collect()}
    assert rows == {(1, "QA", at(5, 8, 59), at(5, 21, 30), 751.0), (1, "QA", at(5, 21, 30), at(6, 3), 330.0), (1, "QA", at(6, 3, 59), at(6, 4, 59), 60.0),
                    (1, "QB", at(5, 8), at(6, 12), 1680.0), (4, "QA", at(5, 22), at(5, 23), 60.0), (4, "QB", at(5, 22), at(5, 23), 60.0)}
