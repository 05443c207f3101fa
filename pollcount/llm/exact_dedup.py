"""Exact dedup against a lasting index of text digests.

The index is a catalog table with one row per distinct text ever seen, bucketed and
sorted by the text's digest.  New documents are grouped by digest, parted from the known
ones by a sort-merge anti join that reads matching buckets together, and appended.  So a
crawl of any size costs a shuffle of its own digests, and none of the index.

White space doesn't count: texts are equal if they are identical without it.  Everything
runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.sieve import join_groups, may_be_in
from pollcount.llm.storage import stored

_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes; a null text is the empty one."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), _SPACE, ""), 256))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))


def open_index(docs: DataFrame, index: str, buckets: int) -> DataFrame:
    """The index table, made new with the type of ``docs``' ids if it doesn't exist."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {index} (digest BINARY, keep_id {id_type}, keep_chars BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")
    return spark.table(index)


def match_index(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """One row per document after adding all new texts to ``index``: doc_id, digest, n_chars, keep_id, group_size, kept.

    ``docs`` has doc_id and text; ``index`` names a catalog table, made if missing, with
    ``buckets`` chosen so that one bucket fits a task.  Of equal new texts the one with
    the most code points stays, then the smallest doc_id, null last; a text that the index
    has already stays with the document named there.  group_size counts the equal rows of
    ``docs``.  Rows that agree in doc_id and text share one outcome.  Adding the same
    documents again, say after a failure, gives the same result.
    """
    rows = stored(_rows(docs), "text-digests")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = stored(rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min_by(F.struct("doc_id", "n_chars"), order).alias("best"))
                    .repartition(buckets, "digest"), "digest-groups")
    known = open_index(docs, index, buckets)
    new = groups.repartition(buckets, "digest").join(known.hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.n_chars").alias("keep_chars")).write.insertInto(index)

    spark = docs.sparkSession
    spark.catalog.refreshTable(index)
    keepers = groups.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return join_groups(rows, stored(keepers, "digest-keepers"), "digest", "group_size").select(
        "doc_id", "digest", "n_chars", "keep_id", "group_size", kept.alias("kept"))


def drop_duplicates(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """``docs`` without the rows whose text the index, or a better row of ``docs``, has already."""
    gone = stored(match_index(docs, index, buckets).where("not kept")
                  .select(F.xxhash64("doc_id", "digest", "n_chars").alias("_row"), F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"),
                          F.col("n_chars").alias("_chars")).distinct(), "known-texts")
    chars, digest = F.length(F.coalesce("text", F.lit(""))).cast("long"), text_digest(F.col("text"))
    marked = docs.withColumn("_row", F.xxhash64("doc_id", digest, chars))
    maybe = may_be_in("_row", gone)  # the others need no join
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest")) & (chars == F.col("_chars"))
    return marked.where(~maybe).drop("_row").unionByName(marked.where(maybe).drop("_row").join(gone.drop("_row"), same, "left_anti"))
