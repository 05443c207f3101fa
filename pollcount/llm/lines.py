"""Removing lines that repeat across documents, exactly or but for one word.

Two lines are one edit apart if adding, dropping or replacing one word makes them equal.
Each line gives hashed keys of a place and the words before and after it: once with a gap
between two words, once with a word left out.  Lines one edit apart share the key of the
place where they differ, and all lines under one key are one edit apart, so each needs
comparing with the earliest only.

Most lines have no such partner.  An edit leaves the first or the last half of a line
whole, so only lines that share a half with a different line give keys at all.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.sieve import may_be_in
from pollcount.llm.spans import running
from pollcount.llm.storage import stored


def _words(line: Column) -> Column:
    for space in "\t\n\v\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")  # a single character is split at without a regular expression


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per line of min_words or more: doc_id, text_hash, line_no, words, line (its hash)."""
    each = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), _words(line).alias("words")))
    long_enough = F.filter(each, lambda line: F.size(line["words"]) >= min_words)  # a filter on rows would split each line twice
    return (docs.where("text is not null")
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(long_enough).alias("_line"))
            .select("doc_id", "text_hash", "_line.line_no", "_line.words")
            .withColumn("line", F.xxhash64("words")))


def _halves(words: Column) -> Column:
    """Hashes of the first and last half; a line of 2k words also gives those of k - 1 words, for partners one word shorter."""
    n = F.size(words)
    ends = lambda k: [F.xxhash64(F.lit(0), k, F.slice(words, F.lit(1), k)), F.xxhash64(F.lit(1), k, F.slice(words, n - k + 1, k))]
    half = (n / 2).cast("int")
    return F.when(n % 2 == 0, F.array(*ends(half), *ends(half - 1))).otherwise(F.array(*ends(half)))


def _places(words: Column) -> tuple[Column, Column]:
    """Hashes of the first 0, 1, 2 ... words, with places counted from the line's start and from its end."""
    either = lambda a, b: a.bitwiseXOR(b)
    return (running(F.transform(words, lambda w, i: F.xxhash64(i, w)), either).alias("_ahead"),
            running(F.transform(words, lambda w, i: F.xxhash64(i - F.size(words), w)), either).alias("_back"))


def _variants() -> Column:
    """Keys of the line with a gap at each place and without each word, from its columns _ahead and _back."""
    n = F.size("_ahead") - 1
    after = lambda i: F.element_at("_back", -1).bitwiseXOR(F.get("_back", i))
    gaps = F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64(i, F.get("_ahead", i), after(i)))
    return F.concat(gaps, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(i, F.get("_ahead", i), after(i + 1))))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one added, dropped or replaced word."""
    def same(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first == 0, F.size(x)).otherwise(first - 1)

    longer = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (same(a, b) + same(F.reverse(a), F.reverse(b)) >= longer - 1)


def _on_several_lines(keys: DataFrame, key: str) -> DataFrame:
    """Keys that different lines share, each once."""
    lines = keys.groupBy(key).agg(F.min("line").alias("a"), F.max("line").alias("b"))
    return stored(lines.where("a != b").select(key), f"shared-{key}")


def repeated_lines(docs: DataFrame, min_words: int = 5, near_words: int = 10) -> DataFrame:
    """Lines to drop: doc_id, text_hash, line_no of every line with an earlier equal or near-equal one, n_words, and holder, the doc_id of that one.

    Order is by doc_id (null first), text hash and line number.  Lines of fewer than
    ``min_words`` words are left alone, those of ``near_words`` or more also match at one
    edit.  White space within a line doesn't count.
    """
    lines = stored(_lines(docs, min_words).select(
        "doc_id", "text_hash", "line_no", "line", F.size("words").alias("n_words"), F.when(F.size("words") >= near_words, _halves(F.col("words"))).alias("halves")), "lines")
    unique = stored(lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "text_hash", "line_no")).alias("first"), F.count("*").alias("copies"), F.any_value("halves").alias("halves")), "unique-lines")

    halves = unique.select("line", F.explode("halves").alias("half"))
    shared = _on_several_lines(halves, "half")
    partners = stored(halves.where(may_be_in("half", shared)).join(shared, "half", "left_semi").select("line").distinct(), "lines-sharing-a-half")
    firsts = stored(unique.join(partners, "line", "left_semi").select("line", "first"), "first-lines")
    holders = docs.withColumn("text_hash", F.xxhash64("text")).where(may_be_in("text_hash", firsts.select("first.text_hash"))).drop("text_hash")
    candidates = stored(
        _lines(holders, near_words).where(may_be_in("line", firsts)).join(firsts, "line")
        .where(F.struct("doc_id", "text_hash", "line_no").eqNullSafe(F.col("first")))
        .dropDuplicates(["line"]).select("line", "first", "words", *_places(F.col("words"))), "near-line-candidates")

    keys = candidates.select("line", F.explode(_variants()).alias("key"))
    met = _on_several_lines(keys, "key")
    live = stored(keys.where(may_be_in("key", met)).join(met, "key", "left_semi"), "near-line-keys")
    earliest = live.join(firsts, "line").groupBy("key").agg(F.min(F.struct("first", "line")).alias("earliest"))
    pairs = live.join(earliest, "key").select("line", F.col("earliest.line").alias("other"), F.col("earliest.first.doc_id").alias("holder")).where("line != other").distinct()
    words = candidates.select("line", "words")
    near = (pairs.join(words, "line").join(words.select(F.col("line").alias("other"), F.col("words").alias("other_words")), "other")
            .where(_one_edit(F.col("words"), F.col("other_words"))).groupBy("line").agg(F.min("holder").alias("holder")).withColumn("near", F.lit(True)))

    marked = (unique.join(near, "line", "left").where("copies > 1 or near").select(
        "line", "first", F.coalesce("near", F.lit(False)).alias("near"), F.when(F.col("near"), F.col("holder")).otherwise(F.col("first.doc_id")).alias("holder")))
    return (lines.join(marked, "line")
            .where(F.col("near") | ~F.struct("doc_id", "text_hash", "line_no").eqNullSafe(F.col("first")))
            .select("doc_id", "text_hash", "line_no", "n_words", "holder"))


def dedup_lines(docs: DataFrame, min_words: int = 5, near_words: int = 10, copied: float | None = None) -> DataFrame:
    """``docs`` with each repeated line removed from all texts but the earliest, and n_dropped, the lines removed.

    Rows that agree in doc_id and text count as one document and keep the same lines.
    Null texts stay null; a text may end up empty.

    Removing lines from a near copy of a document leaves a scrap that resembles nothing.
    With ``copied``, a text that has this share of its words in lines of one earlier
    document keeps those lines, so that near-duplicate removal can drop it whole.
    """
    dropped = (repeated_lines(docs.select("doc_id", "text"), min_words, near_words).distinct()
               .groupBy(F.col("doc_id").alias("_id"), "text_hash", "holder").agg(F.sum("n_words").alias("n"), F.collect_list("line_no").alias("lines"))
               .groupBy("_id", "text_hash").agg(F.flatten(F.collect_list("lines")).alias("_dropped"), F.max(F.struct("n", "lines")).alias("_most")))
    dropped = stored(dropped, "dropped-lines")
    hashed = docs.drop("_id", "_hash", "_dropped", "_most", "n_dropped", "text_hash").withColumn("text_hash", F.xxhash64("text"))
    touched = may_be_in("text_hash", dropped)  # the others need no join
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    is_copy = F.lit(False) if copied is None else F.col("_most.n") >= copied * F.size(_words(F.col("text")))
    joined = (hashed.where(touched)
              .join(dropped.withColumnRenamed("text_hash", "_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
              .withColumn("_dropped", F.when(is_copy, F.array_except("_dropped", "_most.lines")).otherwise(F.col("_dropped")))
              .withColumn("text", text).withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")))
    return (hashed.where(~touched).withColumn("n_dropped", F.lit(0).cast("long"))
            .unionByName(joined.drop("_id", "_hash", "_dropped", "_most")).drop("text_hash"))
