"""The reusable operators on small hand-built frames, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, normalise, plan
from pollcount import jobs
from pollcount.operators.components import connected_components
from pollcount.operators.joins import deal_out
from pollcount.operators.regions import counts_per_listed_region, per_listed_region
from pollcount.operators.scalars import attach_row
from pollcount.plans import integrity
from pollcount.plans.counting import compared_pairs
from pollcount.plans.integrity import conflicting_selections, repeated_selection_rows
from pollcount.sources import ElectionTables
from pollcount.sources.sinks import write_new_files


def test_attach_row_appends_the_summary_to_every_row(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    summary = spark.range(10).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    out = attach_row(df, summary)
    assert out.columns == ["k", "n", "top"]
    assert normalise(out.collect()) == [(1, 10, 9), (2, 10, 9), (None, 10, 9)]


def test_attach_row_of_empty_aggregate_input_gives_nulls_and_zero(spark):
    df = spark.createDataFrame([(1,)], "k int")
    summary = spark.range(0).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    assert attach_row(df, summary).collect()[0].asDict() == {"k": 1, "n": 0, "top": None}


def test_attach_row_refuses_a_summary_of_two_rows(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(Exception):
        attach_row(df, spark.range(2)).collect()


def test_per_listed_region_zero_fills_and_ignores_unlisted(spark):
    uf = spark.createDataFrame([("AA",), ("BB",), ("CC",)], "uf string")
    # One region holds most of the rows; the others are rare, missing or not listed.
    facts = spark.createDataFrame([("AA",)] * 500 + [("BB",), ("ZZ",), (None,), ("aa",)], "r string")
    out = per_listed_region(uf, facts, F.col("r"), [F.count(F.lit(1)).alias("n")])
    assert normalise(out.collect()) == [("AA", 500), ("BB", 1), ("CC", 0)]


def test_components_of_a_hot_key_and_a_chain(spark):
    # Node 1..300 share key "hot"; 400-401-402 form a chain through two keys; 500 is alone.
    edges = ([(n, "hot") for n in range(1, 301)]
             + [(400, "x"), (401, "x"), (401, "y"), (402, "y"), (500, "z")])
    labels = connected_components(spark.createDataFrame(edges, "node long, key string"))
    got = dict((r["node"], r["component"]) for r in labels.collect())
    assert len(got) == 304
    assert {got[n] for n in range(1, 301)} == {1}
    assert got[400] == got[401] == got[402] == 400
    assert got[500] == 500


def test_write_new_files_refuses_an_existing_folder(spark, tmp_path):
    target = str(tmp_path / "out")
    write_new_files(spark.range(3), target)
    with pytest.raises(Exception):
        write_new_files(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_counts_per_listed_region_counts_each_source_separately(spark):
    uf = spark.createDataFrame([("AA",), ("BB",), ("CC",)], "uf string")
    left = spark.createDataFrame([("AA",)] * 300 + [("BB",), ("ZZ",), (None,)], "r string")
    right = spark.createDataFrame([("BB",), ("BB",), ("aa",)], "r string")
    out = counts_per_listed_region(uf, [("a", left, F.col("r")), ("b", right, F.col("r"))])
    assert out.columns == ["uf", "a", "b"]
    assert normalise(out.collect()) == [("AA", 300, 0), ("BB", 1, 2), ("CC", 0, 0)]


def test_participation_is_dealt_out_by_ballot(spark):
    """Over all partitions, which adaptive execution would merge into tasks of gigabytes."""
    assert "REPARTITION_BY_NUM" in plan(jobs.contest_participation(spark, data_dir("sf0.001")))


def test_cube_is_dealt_out_by_ballot(spark):
    """Over all partitions, which adaptive execution would merge into tasks of gigabytes."""
    assert "REPARTITION_BY_NUM" in plan(jobs.results_cube(spark, data_dir("sf0.001")))


def test_impact_of_disputed_ballots_is_dealt_out_by_ballot(spark):
    """Over all partitions, which adaptive execution would merge into tasks of gigabytes."""
    assert "REPARTITION_BY_NUM" in plan(jobs.disputed_ballot_impact(spark, data_dir("sf0.001")))


def test_comparison_of_two_counts_is_dealt_out_by_ballot(spark):
    """Over all partitions, which adaptive execution would merge into tasks of gigabytes."""
    t = ElectionTables(spark, data_dir("sf0.001"))
    assert "REPARTITION_BY_NUM" in plan(compared_pairs(t.votoapuradoporchapa, t.recontagem, t.votoapurado, t.chapa))


def test_repeated_selections_are_dealt_out_by_id_and_contents(spark):
    """Over all partitions, which adaptive execution would merge into tasks of gigabytes; counts of a hot id come together again."""
    rows = spark.createDataFrame([(1, i % 40, i % 5) for i in range(400)] + [(2, None, 3)] * 3 + [(3, 1, 1), (None, 1, 1), (None, 1, 1)], "id long, idchapa long, idvoto long")
    found = repeated_selection_rows(rows)
    assert plan(found).count("REPARTITION_BY_NUM") == 2
    assert normalise(found.collect()) == [(1, 400, 40), (2, 3, 1)]


def test_conflicting_ids_are_found_on_selections_dealt_out_by_id_and_contents(spark):
    """Grouped where they are read, nearly unique ids would fill the memory of a task; contents of a hot id stay apart."""
    same, hot = [(2, 1, 3)] * 3 + [(3, None, None)] * 2, [(1, i, None if i % 3 else i) for i in range(60)]
    rows = spark.createDataFrame(same + hot + [(4, None, 1), (4, 1, 1), (None, 1, 1), (None, 2, 1)], "id long, idchapa long, idvoto long")
    found = conflicting_selections(rows)
    assert plan(found).count("REPARTITION_BY_NUM") >= 2
    marks = [((r.id, r.idchapa, r.idvoto), r["_conflict"]) for r in found.collect()]
    assert len(marks) == 64 and dict(marks) == dict.fromkeys(same, None) | dict.fromkeys([*hot, (4, None, 1), (4, 1, 1)], True)


def test_flags_and_ballots_are_dealt_out_by_code_once(spark, monkeypatch):
    """Rows of hot codes, which may lie in several regions, are counted where they are read."""
    roll = [(f"{i},QA", i % 2 == 0) for i in range(4000)] + [("hot,QB", True)] * 300 + [("many,QA", True)] * 2 + [("idle,QB", True)] * 200 + [(None, True), ("7,QB", None), (",QA", True)]
    cast = [f"{i},{'QB' if i % 5 == 0 else 'QA'}" for i in range(0, 4000, 3)] + ["hot,QA"] * 200 + ["many,QB"] * 300 + ["lost,QB"] * 200 + ["lost,QA", "lost", None]
    eleitor = spark.createDataFrame([(info, voted) for info, voted in roll], "infoeleitor string, votou boolean")
    voto = spark.createDataFrame([(info,) for info in cast], "infoeleitor string")
    dealt = []
    monkeypatch.setattr(integrity, "deal_out", lambda rows, *keys: dealt.append(rows) or deal_out(rows, *keys))
    found = integrity.voted_flag_reconciliation(spark.createDataFrame([("QA",), ("QB",), ("QC",)], "uf string"), eleitor, voto)
    fields = lambda texts: [tuple([*info.split(","), ""][:2]) for info in texts if info is not None]
    flagged, ballots = fields(info for info, voted in roll if voted), fields(cast)
    flagged_codes, ballot_codes = {code for code, _ in flagged}, {code for code, _ in ballots}
    assert normalise(found.collect()) == [
        (uf, sum(r == uf for _, r in flagged), sum(r == uf and c not in ballot_codes for c, r in flagged),
         len({c for c, r in ballots if r == uf}), len({c for c, r in ballots if r == uf} - flagged_codes)) for uf in ("QA", "QB", "QC")]
    assert [rows.where("code in ('hot', 'many', 'idle', 'lost')").count() for rows in dealt] == [0]
    assert dealt[0].count() == 4000 // 2 + len(range(0, 4000, 3)) + 1
