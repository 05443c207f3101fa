"""The corpus pipeline over a small table of documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import made_up


def test_stages(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, data), name.replace(" ", "-"))
        assert kept.columns == docs.columns
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_copies_leave_no_scraps(spark):
    """A copy of many lines with one line rewritten goes whole, while a passage that texts share goes alone."""
    rng = random.Random(17)
    original, passage = made_up.text(rng, 240), made_up.text(rng, 60)
    rows = original.split("\n")
    copy = "\n".join([*rows[:7], made_up.text(rng, 12), *rows[8:]])
    sharing = [made_up.text(rng, 60) + "\n" + passage for _ in range(3)]
    docs = made_up.documents(spark, [original, copy, *sharing])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    assert {r.doc_id: r.text for r in docs.collect()} == {0: original, 2: sharing[0], **{i + 2: sharing[i].removesuffix("\n" + passage) for i in (1, 2)}}


def test_empty_table(spark, tmp_path):
    docs = made_up.documents(spark, ["x"]).limit(0)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_near_copies_from_80_percent_go(spark):
    rng = random.Random(13)
    text = made_up.text(rng, 104, 999)
    copy = " ".join(text.split(" ")[:94] + made_up.text(rng, 10, 999).split(" "))  # 90 of 110 shingles in common
    docs = made_up.documents(spark, [text, copy, made_up.text(rng, 104, 999)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]
