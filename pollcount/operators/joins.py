"""Joins that keep their balance when many rows have no key, and tasks that stay small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` in which rows with a NULL key, which match nothing, are dealt out over all tasks.

    A plain left join sends them all to one task.
    """
    no_key = lambda df: F.greatest(*[df[k].isNull() for k in keys], F.lit(False))
    spread = F.when(no_key(rows), F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) + 1).otherwise(0)
    return rows.withColumn("_spread", spread).join(other.withColumn("_spread", F.when(no_key(other), -1).otherwise(0).cast("long")), [*keys, "_spread"], "left").drop("_spread")


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size.  Ids compress so well
    that a merged one can take gigabytes to sort and group; a given number of partitions
    is left as it is, and so is the other side of a join on the same keys.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
