"""Fuzzy matching of staged candidate names to registered candidates.

Names are compared as bags of words without accents, case or spacing, so word
order doesn't matter.  Two names pair when their words are the same but for one
word, from either side of which at most one letter is deleted to make both equal;
that covers one letter inserted, dropped or changed, and two neighbouring letters
swapped, at the start of a word as elsewhere.

Pairs are found without comparing every staged name with every registered one.
Each distinct name gives a number for its words and one for every way to delete a
letter; names pair only if they share such a number, so an equi-join finds every
pair.  The numbers are sums of word hashes, so a long name costs as many numbers as
it has letters and no copies of its text.  The words of each pair are compared last.

Joins are merge joins by hint.  The planner judges by the size of the files, which says
little about names and nothing about their numbers, and would send gigabytes of them
through the driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented letters of Portuguese names and their unaccented forms, in the same order.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"


def match_key(name: Column) -> Column:
    """Unaccented, upper-cased words of ``name`` in sorted order, one space apart."""
    plain = F.upper(F.translate(F.regexp_replace(name, r"\p{M}+", ""), ACCENTED, UNACCENTED))
    words = F.filter(F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " "), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def _number(word: Column) -> Column:
    """A word's share of a name's number; small enough for a thousand words to be added."""
    return F.shiftrightunsigned(F.xxhash64(word), 12)


def deletion_numbers(words: Column) -> Column:
    """The number of a name's words, and that after deleting each single letter."""
    total = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + _number(w))
    without = lambda w, i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))
    one_less = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w)), lambda i: _number(without(w, i)) - _number(w))))
    return F.array_distinct(F.concat(F.array(total), F.transform(one_less, lambda change: total + change)))


def _unmatched(words: Column, others: Column) -> Column:
    """Words that occur more often in ``words`` than in ``others``."""
    count = lambda all_words, w: F.size(F.filter(all_words, lambda x: x == w))
    return F.filter(F.array_distinct(words), lambda w: count(words, w) > count(others, w))


def _keys(df: DataFrame, name_col: str, side: str) -> DataFrame:
    named = df.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias(f"{side}_name"))
    return (named.withColumn(f"{side}_key", match_key(F.col(f"{side}_name")))
            .where(F.col(f"{side}_key") != ""))


def fuzzy_candidate_match(conferir: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Pair each distinct staged candidate name with the closest registered name.

    One row per distinct staged name that pairs with some registered name: the
    registered name (the smallest raw spelling of the closest match, by edit
    distance then key), the edit distance between the words that differ (0 when
    none does), and how many registered rows carry that name.
    """
    staged = _keys(conferir, "nome_do_candidato", "staged").distinct()
    registered = _keys(inscrito, "nome", "registered")
    reg_keys = registered.groupBy("registered_key").agg(
        F.min("registered_name").alias("registered_name"), F.count(F.lit(1)).alias("registered_rows"))
    numbers = lambda keys, key: keys.select(key, F.explode(deletion_numbers(F.split(key, " "))).alias("v"))
    pairs = numbers(staged.select("staged_key").distinct(), "staged_key").join(numbers(reg_keys, "registered_key").hint("merge"), "v")
    mine, theirs = F.split("staged_key", " "), F.split("registered_key", " ")
    pairs = (pairs.select("staged_key", "registered_key").distinct()
             .withColumn("_mine", _unmatched(mine, theirs)).withColumn("_theirs", _unmatched(theirs, mine))
             .where((F.size("_mine") <= 1) & (F.size("_theirs") <= 1))
             .withColumn("distance", F.levenshtein(F.array_join("_mine", ""), F.array_join("_theirs", "")))
             .where(F.col("distance") <= 2))
    best = (pairs.groupBy("staged_key")
            .agg(F.min_by("registered_key", F.struct("distance", "registered_key")).alias("registered_key"),
                 F.min("distance").alias("distance")))
    return (staged.join(best.hint("merge"), "staged_key").join(reg_keys.hint("merge"), "registered_key")
            .select("staged_name", "registered_name", F.col("distance").cast("int"), "registered_rows"))
