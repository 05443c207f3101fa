"""Cutting lineage in iterative jobs.

Iterative jobs (such as connected components) grow their plan with every
round.  ``cut_lineage`` materialises the current result in the shared
checkpoint folder, so a lost executor recomputes from there and the plan
stays short.  It is a reliable checkpoint, never a local one.
"""

from pyspark.sql import DataFrame

from pollcount.sources.sinks import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder named by ``spark.checkpoint.dir``."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
