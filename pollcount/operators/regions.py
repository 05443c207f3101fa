"""Counting facts per listed region.

The region table holds one row per region code.  Facts are matched to it
with a plain join: the planner broadcasts the region table while its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (a checked size,
with a shuffle join beyond it), so matching happens on the map side.
Counts then use partial aggregation: each task ships at most one row per
region to the shuffle, whatever the skew between regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTED = "_listed_uf"


def listed_codes(uf: DataFrame) -> DataFrame:
    """Region codes of the region table, as the join column ``_listed_uf``."""
    return uf.select(F.col("uf").alias(LISTED))


def tag_listed(facts: DataFrame, uf: DataFrame, region: Column, how: str = "inner") -> DataFrame:
    """Add ``_listed_uf``: the region code when ``region`` is a listed code.

    With ``how="inner"`` facts of unlisted regions are dropped; with
    ``how="left"`` they are kept with ``_listed_uf`` NULL.
    """
    tagged = facts.withColumn("_region", region)
    return (tagged.join(listed_codes(uf), tagged["_region"] == F.col(LISTED), how)
            .drop("_region"))


def per_listed_region(uf: DataFrame, facts: DataFrame, region: Column,
                      aggs: Sequence[Column], key: str = "uf") -> DataFrame:
    """One row per region of ``uf`` with ``aggs`` over its facts; 0 where none.

    Every aggregate must be a count, so a region without facts gets 0.
    """
    counts = tag_listed(facts, uf, region).groupBy(LISTED).agg(*aggs)
    names = [c for c in counts.columns if c != LISTED]
    out = uf.select(F.col("uf").alias(key)).join(counts, F.col(key) == F.col(LISTED), "left")
    return out.select(key, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def counts_per_listed_region(uf: DataFrame, sources: Sequence[tuple[str, DataFrame, Column]],
                             key: str = "uf") -> DataFrame:
    """One row per region of ``uf`` with a row count per source; 0 where none.

    Each source is ``(name, facts, region)``: the column ``name`` counts the
    rows of ``facts`` whose ``region`` is the listed code.  The region codes
    and every source feed one union and one aggregation, so all counts cost
    a single shuffle of partial counts and no join after it.
    """
    names = [name for name, _, _ in sources]
    parts = [listed_codes(uf).select(F.col(LISTED), *[F.lit(0).alias(n) for n in names])]
    for name, facts, region in sources:
        parts.append(tag_listed(facts, uf, region)
                     .select(F.col(LISTED), *[F.lit(1 if n == name else 0).alias(n) for n in names]))
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy(LISTED).agg(*[F.sum(n).cast("long").alias(n) for n in names])
            .select(F.col(LISTED).alias(key), *names))
