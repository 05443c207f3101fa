"""From raw documents to packed training sequences.

The stages run one after the other; each result is written before the next stage reads
it.  A stage is a function of (spark, docs, data_dir): ``docs`` has the columns of the
documents table, which all stages but the last return; ``data_dir`` holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcount.llm import contamination, lines, near_duplicates, packing, quality
from pollcount.llm.queries import bpe_file, table
from pollcount.llm.sieve import without
from pollcount.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the fixed rules and the cutoffs learned from labels keep."""
    counted = stored(quality.text_counts(docs.select("doc_id", "lang", "text"), drop=("text",)), "text-counts")
    cutoffs = stored(quality.learn_cutoffs(counted, table(spark, data_dir, "labels")), "quality-cutoffs")
    return quality.judge(quality.text_counts(docs), cutoffs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without a word go.

    Near copies of one document keep the lines that they share with it: the next stage drops them whole.
    """
    left = lines.dedup_lines(docs, copied=0.8).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share at least 80 % of their shingles."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"), percent=80)
    return without(docs, stored(groups.where("not kept").select("doc_id"), "near-duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = contamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents that are left, laid into training sequences."""
    return packing.pack(docs, bpe_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each but the last is written under ``spark.checkpoint.dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
