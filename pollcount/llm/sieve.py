"""A filter of fixed size that spares rows without a partner an expensive shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fuller filter lets more rows pass, never fewer, so the join after it decides at any size.
BITS = 1 << 23


def may_be_in(column: str, keys: DataFrame) -> Column:
    """False only for values of the bigint ``column`` that its namesake in ``keys`` lacks."""
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    longs = (keys.select(place.alias("bit")).groupBy(F.shiftright("bit", 6).alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
    every = keys.sparkSession.range(BITS >> 6).join(longs, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    bits = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda x: x["bits"])).scalar()
    return F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1


def without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose value in the only column of ``keys`` is not among them; most rows stay where they are."""
    column = keys.columns[0]
    maybe = may_be_in(column, keys)
    return df.where(~maybe).unionByName(df.where(maybe).join(keys, column, "left_anti"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and in ``size`` how many rows hold it.

    Fewer than a thousand keys can hold more than a thousandth of all rows.  These groups
    go to every task, so their rows stay where they are; all others are joined by a shuffle.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) // 1000
    hot = groups.where(F.col(size) > limit)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(F.col(size) <= limit), key)
    return rows.join(F.broadcast(hot), key).unionByName(rest)
