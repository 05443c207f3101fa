"""Column expressions over the voter info text.

``infoeleitor`` is ``CODE,REGION,SEGMENT`` separated by commas.  Fields are
kept exactly as stored: no trimming and no case folding, so ``' QA'`` and
``'qa'`` are different regions from ``'QA'``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","


def info_field(info: Column, n: int) -> Column:
    """Field ``n`` (1-based); ``''`` when the text has fewer fields, NULL for NULL.

    Same result as ``split_part(info, ',', n)``, computed with
    ``substring_index``, which scans the text without building an array of
    all fields for every row.
    """
    if n == 1:
        return F.substring_index(info, SEPARATOR, 1)
    head = F.substring_index(info, SEPARATOR, n - 1)
    field = F.substring_index(F.substring_index(info, SEPARATOR, n), SEPARATOR, -1)
    return F.when(F.length(head) < F.length(info), field).when(info.isNotNull(), F.lit(""))


def field_count(info: Column) -> Column:
    """Number of comma-separated fields (1 for text without a comma)."""
    return (F.length(info) - F.length(F.replace(info, F.lit(SEPARATOR), F.lit(""))) + 1).cast("int")


def optional_field(info: Column, n: int) -> Column:
    """Field ``n``, NULL when the text has fewer than ``n`` fields."""
    return F.when(field_count(info) >= n, info_field(info, n))


def code_of(info: Column) -> Column:
    """Voter registration code: the first field (the whole text without a comma)."""
    return info_field(info, 1)


def region_of(info: Column) -> Column:
    """Region code: the second field, ``''`` when absent."""
    return info_field(info, 2)


def segment_of(info: Column) -> Column:
    """Voter segment: the third field, NULL when absent."""
    return optional_field(info, 3)
