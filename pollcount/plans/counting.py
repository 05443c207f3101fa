"""Following the count and comparing it with a second one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.text import clock_hour
from pollcount.functions.voters import region_of
from pollcount.operators.joins import deal_out
from pollcount.operators.regions import LISTED, tag_listed


def _minutes(interval: Column) -> Column:
    """A day-time interval in minutes, with fractions."""
    part = lambda field: F.extract(F.lit(field), interval).cast("double")
    return part("DAY") * 1440 + part("HOUR") * 60 + part("MINUTE") + part("SECOND") / 60


def counting_progress(uf: DataFrame, voto: DataFrame, apuracao: DataFrame) -> DataFrame:
    """Ballots cast, ballots counted, backlog and mean wait per listed region and clock hour.

    A ballot is counted when the log first names it.  The backlog is what was cast by
    the end of the hour and not counted by then; log times before casting make it and
    the waits negative.  The two facts are joined once on the ballot; regions and hours
    come from partial counts.
    """
    cast = tag_listed(voto.where(F.col("datavoto").isNotNull()), uf, region_of(F.col("infoeleitor"))).select(F.col(LISTED).alias("uf"), "id", "datavoto")
    counted = (apuracao.where(F.col("idcedula").isNotNull() & F.col("dataapuracao").isNotNull())
               .groupBy(F.col("idcedula").alias("id")).agg(F.min("dataapuracao").alias("counted_at")))
    event = lambda at, was_cast, was_counted: F.struct(
        clock_hour(F.col(at)).alias("hour"), F.lit(was_cast).alias("cast"), F.lit(was_counted).alias("counted"))
    events = F.array(event("datavoto", 1, 0), F.when(F.col("counted_at").isNotNull(), event("counted_at", 0, 1)))
    wait = F.when(F.col("e.counted") == 1, F.col("counted_at") - F.col("datavoto"))
    hourly = (cast.join(counted, "id", "left").select("uf", "datavoto", "counted_at", F.explode(F.array_compact(events)).alias("e"))
              .groupBy("uf", "e.hour").agg(F.sum("e.cast").alias("cast"), F.sum("e.counted").alias("counted"), F.avg(_minutes(wait)).alias("mean_wait_minutes")))
    so_far = Window.partitionBy("uf").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select("uf", "hour", "cast", "counted", F.sum(F.col("cast") - F.col("counted")).over(so_far).alias("backlog"),
                         "mean_wait_minutes")


def compared_pairs(selections: DataFrame, recount: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Each pair of counted ballot and known slate in either count: region, constituency, contest and which counts have it.

    Both counts are dealt out by ballot once, which serves the comparison and the join.
    """
    pairs = lambda df, first, second: df.where("id is not null and idvoto is not null and idchapa is not null").select(
        "idvoto", "idchapa", F.lit(first).alias("first"), F.lit(second).alias("second"))
    both = (deal_out(pairs(selections, 1, 0).union(pairs(recount, 0, 1)), "idvoto")
            .groupBy("idvoto", "idchapa").agg(F.max("first").alias("first"), F.max("second").alias("second")))
    ballots = votoapurado.select(F.col("id").alias("idvoto"), region_of(F.col("infoeleitor")).alias("region"), "eleicao")
    slates = chapa.select(F.col("id").alias("idchapa"), "diretorio")
    return both.join(ballots, "idvoto").join(slates, "idchapa")


def pair_counts(compared: DataFrame) -> DataFrame:
    """Pairs ``n`` per region and slate on which both counts agree, and a row for every other pair with its ballot.

    Small enough to store, as most pairs agree: both reports below derive from it.
    """
    differing = F.when(F.col("first") != F.col("second"), F.col("idvoto")).alias("idvoto")
    return compared.groupBy("region", "idchapa", "diretorio", differing, "first", "second").agg(F.count(F.lit(1)).alias("n"))


def differing_pairs(counts: DataFrame) -> DataFrame:
    """Pairs that only one count has: 'lost' in the recount, or 'gained' by it."""
    return counts.where("first != second").select(
        "region", "idvoto", "idchapa", F.when(F.col("first") == 1, "lost").otherwise("gained").alias("change"))


def recount_comparison(counts: DataFrame) -> DataFrame:
    """First count, recount, and pairs lost and gained, per region and slate."""
    pairs = lambda having: F.sum(F.when(having, F.col("n")).otherwise(0))
    return (counts.groupBy("region", "idchapa", "diretorio")
            .agg(pairs(F.col("first") == 1).alias("first_count"), pairs(F.col("second") == 1).alias("recount"),
                 pairs(F.col("first") > F.col("second")).alias("lost"), pairs(F.col("second") > F.col("first")).alias("gained")))
