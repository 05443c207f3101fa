"""Streaming jobs: results after the whole table has arrived equal the batch
counts, also when the stream stops halfway and resumes from its checkpoint.

Each test builds a landing folder where the tables arrive as several
Parquet files in table order; the first run sees the first half of the
files, the second run (same checkpoint) the rest.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, normalise, write_tables
from pollcount import jobs
from pollcount.operators.joins import deal_out
from pollcount.streaming import live

PARTS = 4
STATIC = ["uf", "chapa", "parametro_eleicao", "eleitor"]


def table(name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet")).to_pandas()


def land(folder, name: str, upto: int) -> None:
    """Write parts [0, upto) of table ``name`` into ``folder/<name>.parquet/``."""
    arrow = pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-arrow.num_rows // PARTS)
    for i in range(upto):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(arrow.slice(i * step, step), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def landing(tmp_path, streamed: list[str], upto: int):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    for name in STATIC:
        src = os.path.join(data_dir("sf0.01"), f"{name}.parquet")
        dst = folder / f"{name}.parquet"
        if not dst.exists():
            shutil.copy(src, dst)
    for name in streamed:
        land(folder, name, upto)
    return str(folder)


def run_twice(tmp_path, job, streamed):
    out = str(tmp_path / "out")
    job_first = job(landing(tmp_path, streamed, PARTS // 2), out)
    job_first.collect()
    return job(landing(tmp_path, streamed, PARTS), out)


def test_live_turnout_stream_resumes(spark, tmp_path):
    got = run_twice(tmp_path, lambda d, o: jobs.live_turnout_stream(spark, d, o, max_files_per_trigger=1), ["voto"])
    full = data_dir("sf0.01")
    cast = jobs.cast_by_region(spark, full)
    last = (spark.read.parquet(f"{full}/voto.parquet")
            .groupBy(F.split_part("infoeleitor", F.lit(","), F.lit(2)).alias("uf"))
            .agg(F.max("datavoto").alias("last_at")))
    expected = cast.join(last, "uf", "left").select("uf", "cast", "last_at")
    assert normalise(got.collect()) == normalise(expected.collect())


def test_live_slate_tally_counts_replayed_ids_once(spark, tmp_path):
    got = run_twice(tmp_path, lambda d, o: jobs.live_slate_tally_stream(spark, d, o, max_files_per_trigger=1),
                    ["votoapuradoporchapa"])
    sel = table("votoapuradoporchapa").dropna(subset=["id", "idchapa"])
    votes = sel.drop_duplicates(["idchapa", "id"]).groupby("idchapa").size()
    slates = table("chapa").set_index("id")["diretorio"]
    expected = [(int(k), (int(slates[k]) if k in slates.index else None), int(v)) for k, v in votes.items()]
    assert normalise(got.collect()) == normalise(expected)


def test_selection_dedup_stream_keeps_first_row(spark, tmp_path):
    got = run_twice(tmp_path, lambda d, o: jobs.selection_dedup_stream(spark, d, o, max_files_per_trigger=1),
                    ["votoapuradoporchapa"])
    sel = table("votoapuradoporchapa")
    keyed = sel[sel["id"].notna()].drop_duplicates("id", keep="first")
    expected = pd.concat([keyed, sel[sel["id"].isna()]])
    rows = [tuple(None if pd.isna(v) else int(v) for v in r) for r in expected.itertuples(index=False)]
    assert normalise(got.collect()) == normalise(rows)


def test_late_ballot_quarantine_stream(spark, tmp_path):
    out = str(tmp_path / "out")
    folder = landing(tmp_path, ["voto"], PARTS // 2)
    jobs.late_ballot_quarantine_stream(spark, folder, out, max_files_per_trigger=1).collect()
    folder = landing(tmp_path, ["voto"], PARTS)
    got = jobs.late_ballot_quarantine_stream(spark, folder, out, max_files_per_trigger=1)
    full = data_dir("sf0.01")
    late = {r.id: r.status for r in jobs.late_ballots(spark, full).collect()}
    voto = table("voto")
    untimed = set(voto.loc[voto["datavoto"].isna(), "id"].astype(int))
    quarantined = {r.id: r.reason for r in got.collect()}
    assert quarantined == {**late, **{i: "no_time" for i in untimed}}
    accepted = spark.read.parquet(f"{out}/accepted").select("id").collect()
    assert len(accepted) + len(quarantined) == len(voto)
    assert not {r.id for r in accepted} & set(quarantined)


def test_counted_ballot_ingest_stream(spark, tmp_path):
    got = run_twice(tmp_path, lambda d, o: jobs.counted_ballot_ingest_stream(spark, d, o, max_files_per_trigger=1),
                    ["votoapurado"])
    ballots = table("votoapurado")
    ok = ballots["voto"].notna() & ballots["eleicao"].isin([0, 1])
    assert sorted(r.id for r in got.collect()) == sorted(ballots.loc[ok, "id"].astype(int))
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).count()
    assert rejected == int((~ok).sum())


def test_regional_results_incremental_equals_full_counts(spark, tmp_path):
    got = run_twice(tmp_path,
                    lambda d, o: jobs.regional_results_incremental(spark, d, o, max_files_per_trigger=1),
                    ["voto", "votoapurado"])
    full = data_dir("sf0.01")
    expected = jobs.cast_by_region(spark, full).join(jobs.choices_by_region(spark, full), "uf")
    assert normalise(got.collect()) == normalise(expected.collect())


def test_windowed_turnout_stream_has_every_timely_ballot(spark, tmp_path):
    """With a lateness bound above any delay, all windows are there and exact, the last ones included."""
    got = run_twice(tmp_path,
                    lambda d, o: jobs.windowed_turnout_stream(spark, d, o, lateness="30 days", max_files_per_trigger=1),
                    ["voto"])
    full = data_dir("sf0.01")
    uf = spark.read.parquet(f"{full}/uf.parquet").select("uf")
    exact = {(r.uf, r.ws): r.n for r in spark.read.parquet(f"{full}/voto.parquet")
             .where("datavoto is not null")
             .groupBy(F.split_part("infoeleitor", F.lit(","), F.lit(2)).alias("uf"),
                      F.window(F.col("datavoto").cast("timestamp"), "15 minutes").start
                      .cast("timestamp_ntz").alias("ws"))
             .agg(F.count(F.lit(1)).alias("n")).join(uf, "uf").collect()}
    assert {(r.uf, r.window_start): r.cast for r in got.collect()} == exact


def test_stray_clock_costs_only_its_own_ballot(spark, tmp_path):
    day = dt.datetime(2026, 10, 5, 8)
    polls = [(1, "x", day, day + dt.timedelta(days=2))]
    votes = [[(1, "1,QA,ATIVO", day + dt.timedelta(days=900)), (2, "2,QA,ATIVO", day)], [(3, "3,QA,ATIVO", day), (4, "4,QA,ATIVO", day + dt.timedelta(hours=9))]]
    folder = write_tables(spark, tmp_path / "in", uf=[("QA", "Q")], parametro_eleicao=polls, voto=votes[0])
    run = lambda: jobs.windowed_turnout_stream(spark, folder, str(tmp_path / "out"))
    run()
    later = spark.createDataFrame(votes[1], spark.read.parquet(f"{folder}/voto.parquet").schema)
    later.coalesce(1).write.mode("append").parquet(f"{folder}/voto.parquet")
    assert sorted(r.cast for r in run().collect()) == [1, 2]


def test_batch_folders_keep_one_committed_attempt_per_batch(spark, tmp_path):
    """A replayed batch and an attempt that never reached its commit are not read twice."""
    from pyspark.sql import types as T
    from pollcount.streaming.sinks import BatchFolders
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    sink = BatchFolders(str(tmp_path / "t"), schema)
    assert sink.read(spark).count() == 0
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    sink.write(first, 0)
    sink.write(first, 0)  # the same batch replayed after a failure
    # An attempt cut short before its commit: rows on disk, no commit row.
    spark.createDataFrame([("a", 99)], schema).write.parquet(str(tmp_path / "t" / "batch_id=1" / "attempt=a0"))
    sink.write(spark.createDataFrame([("a", 5)], schema), 1)
    assert normalise(sink.read(spark).collect()) == [("a", 1, 0), ("a", 5, 1), ("b", 2, 0)]
    assert normalise(sink.latest(spark, ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_selection_dedup_stream_keeps_no_batch_in_memory(spark, tmp_path, monkeypatch):
    """A batch with the place of every row is many times the size of its files."""
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    folder = write_tables(spark, tmp_path, votoapuradoporchapa=[(1, 1, 7), (1, 2, 7), (None, 1, 7), (None, 1, 7)])
    assert normalise(jobs.selection_dedup_stream(spark, folder).collect()) == normalise([(1, 1, 7), (None, 1, 7), (None, 1, 7)])
    assert not kept


def test_selection_dedup_stream_deals_out_large_batches(spark, tmp_path, monkeypatch):
    """Grouped where they are read, their ids would fill the memory of a task; rows of a hot id don't move."""
    monkeypatch.setattr(live, "SMALL_BATCH", 0)
    dealt = []
    monkeypatch.setattr(live, "deal_out", lambda rows, *keys: dealt.append(rows.where("id = 7").count()) or deal_out(rows, *keys))
    first = [(7, i, None) for i in range(3000)] + [(i, None, i) for i in range(100, 400)] + [(None, 1, 1)] * 2
    folder = write_tables(spark, tmp_path / "in", votoapuradoporchapa=first)
    run = lambda: jobs.selection_dedup_stream(spark, folder, str(tmp_path / "out")).collect()
    expected = [(7, 0, None), (None, 1, 1), (None, 1, 1)] + [(i, None, i) for i in range(100, 400)]
    assert normalise(run()) == normalise(expected)
    later = spark.createDataFrame([(7, 9, 9), (399, 9, 9), (400, 1, None), (400, 2, 2)], spark.read.parquet(f"{folder}/votoapuradoporchapa.parquet").schema)
    later.coalesce(1).write.mode("append").parquet(f"{folder}/votoapuradoporchapa.parquet")
    assert normalise(run()) == normalise([*expected, (400, 1, None)])
    assert dealt == [0, 0]
