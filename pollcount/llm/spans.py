"""Places of regular expression matches, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"

#: Totals are built in stretches, as each new one copies those of its stretch.
_STRETCH = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """0 and the totals after each of the bigint ``values``."""
    zero = F.lit(0).cast("bigint")
    scan = lambda xs: F.aggregate(xs, F.array(zero), lambda out, x: F.concat(out, F.array(add(F.element_at(out, -1), x))))
    first = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_STRETCH))

    def join(stretches: Column) -> Column:
        before = scan(F.transform(stretches, lambda s: F.element_at(s, -1)))  # one more than there are stretches
        shifted = F.zip_with(stretches, before, lambda s, b: F.coalesce(F.transform(F.slice(s, 2, _STRETCH), lambda x: add(b, x)), F.array().cast("array<bigint>")))
        return F.concat(F.array(zero), F.flatten(shifted))

    return once(values, lambda v: once(F.transform(first, lambda i: scan(F.slice(v, i, F.lit(_STRETCH)))), join))


def match_spans(text: Column, pattern: str, group: int = 0, size: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points, end exclusive.

    ``value`` is the text of ``group``.  The pattern must not match the empty string.
    Splitting by the pattern gives the stretches between the matches, and so their places.
    Another ``size`` of a stretch counts places in other units.
    """
    found = F.arrays_zip(
        F.split(text, F.lit(pattern), -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    matches = F.filter(found, lambda x: x["match"].isNotNull())  # the last stretch has no match after it
    sized = F.transform(matches, lambda x: F.struct(size(x["gap"]).cast("bigint").alias("gap"), size(x["match"]).cast("bigint").alias("match"), x["value"].alias("value")))

    def placed(xs: Column) -> Column:
        def spans(ends: Column) -> Column:
            def span(x: Column, i: Column) -> Column:
                start = F.get(ends, i) + x["gap"]
                return F.struct(start.alias("start"), (start + x["match"]).alias("end"), x["value"].alias("value"))
            return F.transform(xs, span)
        return once(running(F.transform(xs, lambda x: x["gap"] + x["match"]), lambda a, b: a + b), spans)

    return F.when(text.rlike(pattern), once(sized, placed)).otherwise(F.array().cast(_SPANS))
