"""License notices in texts: fixed phrases, and an exact set-similarity join with templates.

A text matches a template if one of its lines, or as many words in a row as the template
has, holds at least a share ``threshold`` of the template's distinct words; so line breaks
inside a notice don't matter.  Words are ordered by how many documents have them, the rarest
first.  A matching text must share one of a template's few rarest words (prefix filter),
have enough words of the templates at all (length filter) and enough of them from that
word on (positional filter); only in texts that pass all three are places compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.spans import match_spans

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common licenses and notices.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(text: Column) -> Column:
    """The text's words, lower-cased in A-Z and joined by single spaces; words are letters, digits and all beyond ASCII."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def n_words(words: Column) -> Column:
    """Number of words in text made by ``plain``."""
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.translate(words, " ", "")) + 1).cast("long")


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``docs`` with n_words and places: (word, label) wherever a phrase's words follow each other, in order."""
    words = F.col("_plain")

    def places_of(phrase: str, label: str) -> Column:
        spaces = lambda part: F.length(part) - F.length(F.translate(part, " ", ""))  # as many as words begin after them
        return F.transform(match_spans(words, f"(?<![^ ]){phrase}(?![^ ])", size=spaces),
                           lambda span: F.struct(span["start"].alias("word"), F.lit(label).alias("label")))

    places = [places_of(phrase, label) for phrase, label in phrases.items()]
    any_phrase = words.rlike("|".join(phrases))
    none = F.array().cast("array<struct<word:bigint,label:string>>")
    return (docs.drop("_plain", "n_words", "places").withColumn("_plain", plain(F.col("text")))
            .withColumn("n_words", n_words(words))
            .withColumn("places", F.when(any_phrase, F.array_sort(F.concat(*places))).otherwise(none)).drop("_plain"))


def match_templates(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) that match a template: doc_id, text_hash, label, containment at the best place.

    text_hash is xxhash64 of the text; it tells rows with the same doc_id apart.  Null and
    empty texts match nothing.
    """
    spark = docs.sparkSession
    table = (spark.createDataFrame(list(templates), "label string, text string")
             .select("label", n_words(plain(F.col("text"))).cast("int").alias("length"), F.array_distinct(F.split(plain(F.col("text")), " ")).alias("words")))
    known = table.select(F.explode("words").alias("word")).distinct()
    vocabulary = known.agg(F.array_sort(F.collect_set("word"))).scalar()
    frequency = (docs.select(F.explode(F.array_intersect(vocabulary, F.split(plain(F.col("text")), " "))).alias("word"))
                 .groupBy("word").count())
    ordered = known.join(frequency, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("n")).toPandas()  # the templates' own words
    rarest_first = ordered.sort_values(["n", "word"]).word.tolist()

    order = F.array(*map(F.lit, rarest_first))
    needed = F.ceil(F.size("words") * threshold - 1e-9).cast("int")
    table = (table.withColumn("words", F.array_intersect(order, "words")).withColumn("needed", needed)
             .withColumn("prefix", F.slice("words", F.lit(1), F.size("words") - F.col("needed") + 1)))
    least = table.agg(F.min("needed")).first()[0]
    prefixes = table.agg(F.array_distinct(F.flatten(F.collect_list("prefix")))).first()[0]

    common, words = F.col("common"), F.split(plain(F.col("text")), " ")
    held = lambda place: F.size(F.array_intersect("words", place))
    in_lines = F.transform(F.split("text", "\n"), lambda line: held(F.split(plain(line), " ")))
    starts = F.filter(F.transform("_words", lambda w, i: F.when(F.array_contains("words", w), i + 1)), lambda i: i.isNotNull())
    in_a_row = F.transform(starts, lambda i: held(F.slice("_words", i, F.col("length"))))

    texts = (docs.where("text is not null").select("doc_id", "text", F.array_intersect(order, words).alias("common"))
             .where(F.size(common) >= least))
    places = F.filter(F.transform(common, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: p["word"].isin(prefixes))
    return (texts.select("*", F.inline(places))
            .join(F.broadcast(table.select("*", F.explode("prefix").alias("word"))), "word")  # a few rows; whole texts stay where they are
            .where((F.size(common) - F.col("at") >= F.col("needed"))
                   & (F.col("word") == F.try_element_at(F.array_intersect("prefix", common), F.lit(1)))  # each pair once
                   & (held(common) >= F.col("needed")))
            .withColumn("_words", words)
            .withColumn("shared", F.array_max(F.concat(in_lines, in_a_row)))
            .where(F.col("shared") >= F.col("needed"))
            .select("doc_id", F.xxhash64("text").alias("text_hash"), "label", (F.col("shared") / F.size("words")).alias("containment")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``docs`` without text, with n_words, places, labels (of phrases and templates) and score.

    score is 1 for a phrase, else the best containment of a template, else 0.  Rows that
    agree in doc_id and text get the same result.
    """
    matches = (match_templates(docs.select("doc_id", "text"), templates, threshold)
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_set("label").alias("_labels"), F.max("containment").alias("_best")))
    found = find_phrases(docs.drop("labels", "score", "_id", "_hash", "_text_hash", "_labels", "_best")).withColumn("_text_hash", F.xxhash64("text")).drop("text")
    return (found.join(matches, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
            .withColumn("labels", F.array_sort(F.array_union(F.transform("places", lambda p: p["label"]), F.coalesce("_labels", F.array().cast("array<string>")))))
            .withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0))))
            .drop("_id", "_hash", "_text_hash", "_labels", "_best"))
