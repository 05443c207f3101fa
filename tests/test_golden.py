"""Hand-worked cases over small tables built here, odd rows included.

The voters, ballots, slates and candidates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from conftest import write_tables
from pollcount import jobs

OPEN = dt.datetime(2024, 3, 5, 8, 0, 0)
CLOSE = dt.datetime(2024, 3, 6, 17, 30, 0)
AS_OF = dt.datetime(2024, 3, 6, 18, 0, 0)

# (infoeleitor, temimpedimento, votou, has a cast ballot, counted payload or "-" for no counted row)
VOTERS = [
    ("a,SP", False, True, True, "000001X"),
    ("b,SP", False, True, True, "000001"),
    ("c,SP", False, True, True, "000002"),
    ("d,SP", False, False, False, None),
    ("e,RJ", False, True, True, "000000"),
    ("f,RJ", True, True, True, "01"),
    ("g,ZZ", False, True, True, "000002"),
    ("h", False, False, False, "-"),
    (None, False, False, False, "-"),
    ("j,RJ", None, False, False, "-"),
]


def election(spark, folder, voters=VOTERS, settings=((1, "x", OPEN, CLOSE),), regions=("AC", "RJ", "SP")):
    eleitor, voto, apurado = [], [], []
    for i, (info, barred, voted, cast, payload) in enumerate(voters, start=1):
        eleitor.append((i, info, barred, voted))
        if cast:
            voto.append((i, info, OPEN + dt.timedelta(hours=i)))
        if payload != "-":
            apurado.append((i, 1, payload, info))
    return write_tables(spark, folder, uf=[(r, r) for r in regions], parametro_eleicao=list(settings),
                        eleitor=eleitor, voto=voto, votoapurado=apurado)


def test_regional_results_hand_worked(spark, tmp_path):
    rows = {r.estado: r for r in jobs.regional_results(spark, election(spark, tmp_path), AS_OF).collect()}
    assert list(rows) == ["AC", "RJ", "SP"]
    assert (rows["AC"].aptos, rows["AC"].percentage, rows["AC"].chapa1, rows["AC"].nulo) == (0, 0.0, 0, 0)
    assert (rows["RJ"].aptos, rows["RJ"].percentage, rows["RJ"].branco, rows["RJ"].nulo) == (1, 200.0, 1, 1)
    assert (rows["SP"].aptos, rows["SP"].percentage, rows["SP"].chapa1, rows["SP"].chapa2) == (4, 75.0, 2, 1)
    for r in rows.values():
        assert (r.total_aptos, r.total_votos, r.tc1, r.tc2, r.tbranco, r.tnulo, r.total_validos) == (8, 6, 2, 1, 1, 1, 3)
        assert r.percentual_participacao == 75.0
        assert r.percentagetc1 == pytest.approx(100 * 2 / 6)
        assert r.percentagetc2 == r.percenttb == r.percenttn == pytest.approx(100 / 6)
        assert r.percentvaltc1 == pytest.approx(200 / 3)
        assert r.percentvaltc2 == pytest.approx(100 / 3)
        assert (r.inicio, r.fim, r.dataatual) == ("05/03/2024 08:00:00", "06/03/2024 17:30:00", "06/03/2024 18:00:00")


def test_regional_results_repeats_per_settings_row(spark, tmp_path):
    none = jobs.regional_results(spark, election(spark, tmp_path / "a", settings=()), AS_OF)
    assert none.count() == 0
    two = ((1, "x", OPEN, CLOSE), (2, "y", OPEN, CLOSE))
    assert jobs.regional_results(spark, election(spark, tmp_path / "b", settings=two), AS_OF).count() == 6


def test_turnout_of_region_without_eligible_voters_is_an_error(spark, tmp_path):
    barred = [v if v[0] != "e,RJ" else ("e,RJ", True, True, True, "000000") for v in VOTERS]
    with pytest.raises(Exception, match="zero total"):
        jobs.regional_results(spark, election(spark, tmp_path, voters=barred), AS_OF).collect()


def test_choice_classes(spark, tmp_path):
    folder = election(spark, tmp_path)
    classes = {r.id: r.choice for r in jobs.ballot_choice_class(spark, folder).collect()}
    assert classes == {1: "chapa1", 2: "chapa1", 3: "chapa2", 4: None, 5: "branco", 6: "nulo", 7: "chapa2"}
    audit = {r.problem: r.ballots for r in jobs.ballot_payload_audit(spark, folder).collect()}
    assert audit == {"null": 1, "empty": 0, "leading_space": 0, "short": 1, "non_numeric": 0,
                     "known": 5, "unknown_code": 0}


# (id, nome, diretorio, numero, members, votes on constituency 0, 1, 2, orphan selections)
SLATES = [
    (10, "Blank", 0, 0, [], 9, 9, 0, 0),
    (11, "A", 0, 1, ["Ana", "Bia"], 1, 5, 0, 0),
    (12, "B", 0, 2, ["Caio"], 4, 2, 0, 0),
    (13, "C", 0, 3, ["Davi", "Eva"], 1, 1, 3, 0),
    (14, "D", 0, 4, ["Gil", "Ivo"], 2, 2, 0, 7),
    (21, "E", 1, 1, ["Lia", "Max"], 0, 3, 0, 0),
    (22, "F", 1, 2, ["Noa"], 1, 1, 0, 2),
    (31, "G", 2, 1, ["Rui"], 1, 1, 0, 0),
    (39, "Void", 2, 99, [], 5, 5, 0, 0),
]


def contest(spark, folder, slates=SLATES):
    chapa, ballots, selections = [], [], []
    for sid, name, d, n, members, *votes in slates:
        roles = ["Titular", "Suplente"]
        chapa.append((sid, name, d, n, json.dumps([{"nome": m, "cargo": roles[i]} for i, m in enumerate(members)])))
        for code, count in enumerate(votes):
            for _ in range(count):
                key = len(selections) + 1
                if code < 3:
                    ballots.append((key, code, "000001", "1,SP"))
                selections.append((key, sid, key if code < 3 else 100000 + key))
    return write_tables(spark, folder, chapa=chapa, votoapurado=ballots, votoapuradoporchapa=selections)


def test_five_seat_winners(spark, tmp_path):
    row = jobs.five_seat_winners(spark, contest(spark, tmp_path)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.participante_chapa, r.participante_quantidade) == ("A", 5)
    assert (r.participante_titular_nome, r.participante_suplente_nome, r.participante_suplente_cargo) == ("Ana", "Bia", "Suplente")
    assert (r.assistido_chapa, r.assistido_quantidade, r.assistido_suplente_nome) == ("B", 4, None)
    assert (r.dupla_chapa, r.dupla_quantidade) == ("C", 5)
    assert (r.seguridade_chapa, r.seguridade_quantidade, r.seguridade_titular_nome) == ("G", 2, "Rui")
    assert (r.ouvidoria_chapa, r.ouvidoria_quantidade) == ("F", 4)


def test_council_winners(spark, tmp_path):
    r = jobs.council_winners(spark, contest(spark, tmp_path)).collect()[0]
    assert (r.ativos_chapa_nome, r.ativos_total, r.ativos_titular_nome) == ("B", 4, "Caio")
    assert (r.assistidos_chapa_nome, r.assistidos_total, r.assistidos_suplente_nome) == ("E", 3, "Max")


def test_empty_seat_empties_the_report(spark, tmp_path):
    without_g = [s for s in SLATES if s[0] != 31]
    assert jobs.five_seat_winners(spark, contest(spark, tmp_path, without_g)).count() == 0


def test_tie_goes_to_lowest_id_and_one_slate_can_win_both(spark, tmp_path):
    tied = [s if s[0] != 11 else (11, "A", 0, 1, ["Ana", "Bia"], 4, 5, 0, 0) for s in SLATES]
    r = jobs.five_seat_winners(spark, contest(spark, tmp_path, tied)).collect()[0]
    assert (r.participante_chapa, r.assistido_chapa) == ("A", "A")
    assert (r.dupla_chapa, r.dupla_quantidade) == ("B", 6)


def test_slate_rank_and_margin(spark, tmp_path):
    folder = contest(spark, tmp_path)
    ranks = {r.id: (r.votes, r.rank) for r in jobs.slate_rank_by_contest(spark, folder).collect()}
    assert ranks[11] == (6, 1) and ranks[12] == (6, 1) and ranks[13] == (5, 3) and ranks[14] == (4, 4)
    margins = {r.diretorio: (r.winner_id, r.winner_votes, r.runner_up_votes, r.margin)
               for r in jobs.winning_margin(spark, folder).collect()}
    assert margins[0] == (11, 6, 6, 0)
    assert margins[2] == (31, 2, 0, 2)


STAGED = [(1, "Sol", 2, "Bia", None), (1, "Sol", 1, "Ana", "Titular"),
          (1, "Lua", 1, "Caio", "Titular"), (2, "Sol", 1, "Davi", "Titular")]


def test_slate_import_and_second_write_fails(spark, tmp_path):
    folder = write_tables(spark, tmp_path, conferir=STAGED)
    spark.sql(f"CREATE DATABASE golden_import LOCATION '{tmp_path}/db'")
    rows = jobs.slate_import(spark, folder, photo="p.png", database="golden_import").collect()
    got = {(r.diretorio, r.nome_da_chapa): r for r in rows}
    assert {k: (r.ordem, r.numero) for k, r in got.items()} == {(1, "Lua"): (1, 1), (1, "Sol"): (2, 2), (2, "Sol"): (1, 1)}
    assert json.loads(got[(1, "Sol")].participantes) == [
        {"index": 1, "nome": "Ana", "cargo": "Titular", "foto": "p.png"},
        {"index": 2, "nome": "Bia", "cargo": None, "foto": "p.png"}]
    with pytest.raises(AnalysisException):
        jobs.slate_import(spark, folder, photo="p.png", database="golden_import")


def test_slate_table_load_is_stable_on_rerun(spark, tmp_path):
    chapa = [(5, "Sol", 1, 7, "[]"), (9, "Mar", 3, 1, "[]")]
    first = jobs.slate_table_load(spark, write_tables(spark, tmp_path / "in", chapa=chapa, conferir=STAGED),
                                  target=str(tmp_path / "out1"))
    rows = sorted(first.collect())
    assert [(r.id, r.nome, r.diretorio, r.numero) for r in rows] == [
        (5, "Sol", 1, 2), (9, "Mar", 3, 1), (10, "Lua", 1, 1), (11, "Sol", 2, 1)]
    assert json.loads(rows[0].participantes) == [{"nome": "Ana", "cargo": "Titular"}, {"nome": "Bia", "cargo": None}]
    again = [tuple(r) for r in rows]
    second = jobs.slate_table_load(spark, write_tables(spark, tmp_path / "in2", chapa=again, conferir=STAGED),
                                   target=str(tmp_path / "out2"))
    assert sorted(second.collect()) == rows


def test_staged_rows_validation(spark, tmp_path):
    staged = STAGED + [(1, "Sol", 1, "Ana", "Titular"), (1, "Sol", 2, "Rui", "Suplente"), (None, " ", None, None, None)]
    folder = write_tables(spark, tmp_path, conferir=staged)
    rows = sorted(((r.nome_da_chapa, r.ordem or 0, r.nome_do_candidato or ""), tuple(r.problems))
                  for r in jobs.staged_rows_validation(spark, folder, target=str(tmp_path / "q")).collect())
    assert rows == sorted([
        ((" ", 0, ""), ("no_candidate", "no_contest", "no_position", "no_role", "no_slate")),
        (("Sol", 1, "Ana"), ("repeated",)),
        (("Sol", 1, "Ana"), ("repeated",)),
        (("Sol", 2, "Bia"), ("no_role", "position_clash")),
        (("Sol", 2, "Rui"), ("position_clash",)),
    ])
    accepted = spark.read.parquet(str(tmp_path / "q" / "accepted")).collect()
    assert sorted(tuple(r) for r in accepted) == [(1, "Lua", 1, "Caio", "Titular"), (2, "Sol", 1, "Davi", "Titular")]


def docs(*urls):
    return json.dumps([{"url": u} for u in urls])


def test_candidate_roster_order_and_dedup(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        inscricao=[(1, "S1", '{"name": "Sul"}', None), (2, "S2", '{"name": "Sul"}', None)],
        inscrito=[(1, 1, "João", "Titular", 1, docs("p", "x", "c")),
                  (2, 1, "João", "Titular", 1, docs("p", "y", "c")),
                  (3, 1, "joão", "Titular", 1, docs("p", "x", "c")),
                  (4, 2, "João", "Titular", 1, docs("p", "x", "c")),
                  (5, 2, "Eva", "Titular", None, docs("q")),
                  (6, 3, "Rui", "Titular", 1, docs("r"))])
    rows = [tuple(r) for r in jobs.candidate_roster(spark, folder).collect()]
    assert sorted(rows[:2]) == [("Sul", "JOÃO", "Titular", 1, "p", "c")] * 2
    assert rows[2:] == [("Sul", "JOÃO", "Titular", 1, "p", "c"), ("Sul", "EVA", "Titular", None, "q", None)]
