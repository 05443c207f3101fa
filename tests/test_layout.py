"""Bucketed catalog tables: the selection-to-ballot join needs no shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir, normalise
from pollcount.plans import tally
from pollcount.sources import ElectionTables
from pollcount.sources.layout import CatalogTables, save_bucketed_tables


def test_bucketed_tables_join_without_shuffle_and_give_the_same_tally(spark):
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_test")
    save_bucketed_tables(spark, folder, "bucketed_test", buckets=4)
    stored = CatalogTables(spark, "bucketed_test")
    files = ElectionTables(spark, folder)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Automatic broadcasts are off so the small test ballots are not broadcast;
        # the slate table is hinted, as the planner broadcasts it at any scale.
        df = tally.tally_by_constituency(stored.votoapuradoporchapa, stored.votoapurado, F.broadcast(stored.chapa))
        plan = df._jdf.queryExecution().executedPlan().toString()
        expected = tally.tally_by_constituency(files.votoapuradoporchapa, files.votoapurado, files.chapa)
        assert normalise(df.collect()) == normalise(expected.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(idvoto" not in plan
    assert "hashpartitioning(id#" not in plan
    assert "Bucketed: true" in plan


def test_jobs_read_catalog_tables(spark):
    from pollcount import jobs
    folder = data_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_jobs_test")
    save_bucketed_tables(spark, folder, "bucketed_jobs_test", buckets=2)
    from_catalog = jobs.five_seat_winners(spark, "catalog:bucketed_jobs_test")
    assert normalise(from_catalog.collect()) == normalise(jobs.five_seat_winners(spark, folder).collect())
