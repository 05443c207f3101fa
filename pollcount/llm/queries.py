"""Corpus operators applied to a folder of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns one row per document, page or
piece: ids, counts and digests instead of whole texts, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcount.llm import collocations, contamination, exact_dedup, language_model, licenses, lines, near_duplicates, packing, pages, quality, resampling, secrets, toxicity
from pollcount.llm.storage import stored
from pollcount.sources.sinks import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the fixed rules and the learned cutoffs keep it."""
    counted = stored(quality.text_counts(table(spark, data_dir, "documents").select("doc_id", "lang", "text"), drop=("text",)), "text-counts")
    cutoffs = quality.learn_cutoffs(counted, table(spark, data_dir, "labels"))
    return quality.judge(counted, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(table(spark, data_dir, "documents"), bpe_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contamination.find_contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"), drop=("text",))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document, by way of a new ledger."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = stored(secrets.scan_unseen(docs), "secret-ledger")
    base = [r.kind for r in secrets.BASE_RULES]
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.findings(docs, ledger).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays of each."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, models, drop=("text",)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "difference")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return pages.extract_text(found, pages.train_on(found), drop=("html",)).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document, or the same one, has already."""
    return lines.dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned without the held-out seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(table(spark, data_dir, "documents").select("doc_id", "text"), held_out)


def resampling_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark's words, and the rank of the tenth that is drawn."""
    drawn = resampling.draw_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, by way of a new index."""
    place = fresh_dir(spark, "text-index")
    database = "texts_" + place.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{place}'")
    found = exact_dedup.match_index(table(spark, data_dir, "documents"), f"{database}.digests")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tightest phrases of two and three words in every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))
