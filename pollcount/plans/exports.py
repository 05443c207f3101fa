"""Exports of the voter roll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.functions.voters import region_of
from pollcount.sources.sinks import save_version


def export_voter_roll(eleitor: DataFrame, target: str) -> DataFrame:
    """Write the roll to one folder per region text and count each folder's voters.

    Rows are written unchanged under ``region=<text>``; voters without info
    text or without a second field go to the NULL region folder, as do those
    with an empty one, since a folder needs a name.  Each region's rows are
    gathered into files of a good size first, several at once for a region that
    holds most voters.  A rerun on the same ``target`` replaces the earlier
    export.  The counts are read back from what was written.
    """
    region = region_of(F.col("infoeleitor"))
    rows = eleitor.withColumn("region", F.when(region != "", region)).hint("rebalance", "region")
    return save_version(rows, target, partition_by=["region"]).groupBy("region").agg(F.count(F.lit(1)).alias("voters"))
