"""Attaching one-row summaries to every row of a frame.

Results often set a national total, a polling window or a ballot count
beside each row.  Such a summary is a global aggregate with exactly one
row, so it is attached as a scalar subquery: Spark computes it once and
hands the value to every task, with no join between the frames.  Spark
raises an error should the summary ever return more than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_columns(one_row: DataFrame) -> list[Column]:
    """The columns of a one-row frame as scalar-subquery columns, by name."""
    packed = one_row.select(F.struct(*one_row.columns)).scalar()
    return [packed[name].alias(name) for name in one_row.columns]


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row frame ``one_row`` appended to every row."""
    return df.select("*", *row_columns(one_row))
