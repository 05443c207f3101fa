"""Percentages with the election report's zero rules.

Every percentage divides in double precision first and multiplies by 100
after, with no rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ratio(n: Column, d: Column) -> Column:
    return n.cast("double") / d.cast("double") * F.lit(100.0)


def share_pct(n: Column, d: Column) -> Column:
    """n / d * 100; 0 when n is 0 or NULL; an error when n > 0 and d is 0."""
    return (F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(0.0))
            .when(F.coalesce(d, F.lit(0)) == 0,
                  F.raise_error(F.lit("percentage of a zero total")).cast("double"))
            .otherwise(_ratio(n, d)))


def strict_pct(n: Column, d: Column) -> Column:
    """n / d * 100 with no zero guard: a zero denominator is an error."""
    return (F.when(d == 0, F.raise_error(F.lit("percentage of a zero total")).cast("double"))
            .otherwise(_ratio(n, d)))


def rate_pct(n: Column, d: Column) -> Column:
    """n / d * 100, and 0 when d is 0 (a rate over an empty group)."""
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(_ratio(n, d))
