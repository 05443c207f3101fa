"""Wall-clock times in any time zone, NULL contests, long chains and small regions."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import plan, write_tables
from pollcount import jobs
from pollcount.functions.text import clock_hour, wall_clock
from pollcount.operators.components import components_of_pairs

#: Half past midnight on this day does not exist in São Paulo, where clocks went forward.
SKIPPED = dt.datetime(2018, 11, 4, 0, 30, 5)


@pytest.fixture
def sao_paulo(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_times_stay_as_stored(spark, tmp_path, sao_paulo):
    folder = write_tables(spark, tmp_path, uf=[("QA", "Q")], parametro_eleicao=[(1, "x", SKIPPED, SKIPPED)],
                          eleitor=[(1, "1,QA,ATIVO", False, True)], votoapurado=[(1, 1, "000001x", "1,QA,ATIVO")], voto=[(1, "1,QA,ATIVO", SKIPPED)])
    row = jobs.regional_results(spark, folder, as_of=SKIPPED).first()
    assert row.dataatual == "04/11/2018 00:30:05"
    assert jobs.election_period(spark, folder).first().inicio == "04/11/2018 00:30:05"
    assert jobs.hourly_turnout(spark, folder).first().hour == dt.datetime(2018, 11, 4)
    assert spark.range(1).select(clock_hour(wall_clock(SKIPPED)).cast("string")).first()[0] == "2018-11-04 00:00:00"


def test_null_contests_keep_their_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, uf=[("QA", "Q")], chapa=[(1, "Sol", None, 5, "[]")],
                          votoapurado=[(7, 1, "000001x", "1,QA,ATIVO")], votoapuradoporchapa=[(1, 1, 7)])
    assert [tuple(r) for r in jobs.regional_winner_map(spark, folder).collect()] == [("QA", None, 1, 1, 100.0)]
    assert jobs.contest_participation(spark, folder).first().ballots_with == 1


def test_slate_load_with_nulls_changes_nothing_the_second_time(spark, tmp_path):
    staged = [(None, "Sol", 1, "Ana", "Titular"), (2, None, 1, "Bia", "Titular"), (None, None, 1, "Eva", "Titular")]
    first = jobs.slate_table_load(spark, write_tables(spark, tmp_path / "a", conferir=staged)).collect()
    again = jobs.slate_table_load(spark, write_tables(spark, tmp_path / "b", conferir=staged, chapa=[tuple(r) for r in first])).collect()
    assert len(first) == 3 and sorted(map(str, again)) == sorted(map(str, first))


def test_ordered_slates_follow_the_ballot(spark, tmp_path):
    staged = [(1, name, 1, "Ana", "Titular") for name in ("A", "B", "C", "D", None)]
    earlier = [(1, "C", 1, 4, "[]"), (2, "A", 1, 9, "[]"), (3, "C", 1, 7, "[]"), (4, "Z", 1, 1, "[]"), (5, "B", 1, None, "[]")]
    rows = jobs.slate_import_ordered(spark, write_tables(spark, tmp_path, conferir=staged, chapa_anterior=earlier)).collect()
    assert {r.nome_da_chapa: r.numero for r in rows} == {"C": 1, "A": 2, "B": 3, "D": 4, None: 5}


def test_components_of_a_long_chain(spark):
    """Five hundred links in random order are one component."""
    chain = spark.range(500).selectExpr("id * 7919 % 501 AS a", "(id + 1) * 7919 % 501 AS b")
    rows = components_of_pairs(chain.union(spark.range(2000, 2001).selectExpr("id", "id"))).collect()
    assert len(rows) == 502 and {r.component for r in rows} == {0, 2000}


def test_fuzzy_names_word_by_word(spark, tmp_path):
    """A typo in a first letter, swapped words and combining accents; names made up for the test."""
    staged = [(1, "S", i, name, None) for i, name in enumerate(["Druna Costa", "Costa  Bruna", "Brúna Costa", "Bruna Bruna Costa", "Ana Lima"])]
    folder = write_tables(spark, tmp_path, conferir=staged, inscrito=[(1, 1, "Bruna Costa", "x", 1, None)])
    got = {r.staged_name: r.distance for r in jobs.fuzzy_candidate_match(spark, folder).collect()}
    assert got == {"Druna Costa": 1, "Costa  Bruna": 0, "Brúna Costa": 0}


@pytest.mark.parametrize("times", [1, 50])
def test_bursts_do_not_depend_on_the_size_of_the_election(spark, tmp_path, times):
    """A steady busy day has none; eleven ballots in one minute of a small region are one."""
    day = dt.datetime(2026, 10, 5, 8)
    steady = [day + dt.timedelta(minutes=m, milliseconds=i) for m in range(120) for i in range(times * (3 if m < 60 else 1))]
    burst = [day + dt.timedelta(minutes=5, seconds=i) for i in range(11)]
    votes = [(i, "1,QA,ATIVO", t) for i, t in enumerate(steady)] + [(-i, "1,QB,ATIVO", t) for i, t in enumerate(burst, 1)]
    rows = jobs.voting_burst_anomalies(spark, write_tables(spark, tmp_path, uf=[("QA", "Q"), ("QB", "Q")], voto=votes)).collect()
    assert [(r.uf, r.minute, r["cast"]) for r in rows] == [("QB", day + dt.timedelta(minutes=5), 11)]


def test_a_rerun_replaces_the_earlier_version(spark, tmp_path):
    target = str(tmp_path / "table")
    one = write_tables(spark, tmp_path / "a", votoapuradoporchapa=[(1, 1, 7), (1, 1, 7)], eleitor=[(1, "1,QA,ATIVO", False, None)])
    two = write_tables(spark, tmp_path / "b", votoapuradoporchapa=[(2, 1, 7)], eleitor=[(1, "1,QB,ATIVO", False, None), (2, None, False, None)])
    jobs.selections_dedup(spark, one, target=target)
    assert [r.id for r in jobs.selections_dedup(spark, two, target=target).collect()] == [2]
    exported = str(tmp_path / "regions")
    jobs.voter_roll_partitioned_export(spark, one, target=exported)
    assert {tuple(r) for r in jobs.voter_roll_partitioned_export(spark, two, target=exported).collect()} == {("QB", 1), (None, 1)}
    with pytest.raises(FileExistsError):  # a folder with other files stays as it is
        jobs.selections_dedup(spark, two, target=one)


def test_names_are_not_sent_to_every_executor(spark, tmp_path):
    """Their numbers take far more room than the files that the planner goes by; names made up for the test."""
    folder = write_tables(spark, tmp_path, conferir=[(1, "S", 1, "Bruna Costa", None)], inscrito=[(1, 1, "Bruna Costa", "x", 1, None)])
    assert "Broadcast" not in plan(jobs.fuzzy_candidate_match(spark, folder))
