"""Results for the public and for auditors: small groups pooled, and every level of detail at once.

Regions and constituencies belong to the counted ballot, contests to the slate, so one
join of selections and ballots gives per-group counts from which the rest follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.ballots import choice_class
from pollcount.functions.voters import region_of
from pollcount.operators.joins import deal_out
from pollcount.operators.lineage import cut_lineage
from pollcount.operators.regions import LISTED, tag_listed
from pollcount.plans.tally import PLACEHOLDER_NUMBERS, real_slates

#: Fewer ballots than this could tell how single voters voted.
SECRET_BELOW = 10


def _ballots(votoapurado: DataFrame) -> DataFrame:
    return votoapurado.select(F.col("id").alias("idvoto"), region_of(F.col("infoeleitor")).alias("region"), "eleicao")


def release_groups(votoapurado: DataFrame, k: int = SECRET_BELOW) -> DataFrame:
    """``region, eleicao, pooled, ballots``: where each group of counted ballots is published.

    Groups of one region and constituency with fewer than ``k`` ballots are pooled within
    their constituency.  A pool that is still too small takes in the smallest other group;
    where there is none, it is left out.  ``ballots`` is the size of the group or its pool.
    """
    groups = _ballots(votoapurado).groupBy("region", "eleicao").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < k
    pools = groups.groupBy(F.col("eleicao").alias("_eleicao")).agg(
        F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).alias("_pool"),
        F.min(F.when(~small, F.struct("n", F.col("region").isNull().alias("unknown"), "region"))).alias("_next"))
    joins = F.col("_pool").between(1, k - 1) & F.col("region").eqNullSafe(F.col("_next.region"))
    return (groups.join(pools, F.col("eleicao").eqNullSafe(F.col("_eleicao")))
            .withColumn("pooled", small | F.coalesce(joins & F.col("_next").isNotNull(), F.lit(False)))
            .withColumn("ballots", F.when(~F.col("pooled"), F.col("n")).when(F.col("_pool") >= k, F.col("_pool")).otherwise(F.col("_pool") + F.col("_next.n")))
            .where(F.col("ballots") >= k).select("region", "eleicao", "pooled", "ballots"))


def public_results_release(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame, k: int = SECRET_BELOW) -> DataFrame:
    """Votes per region, constituency and slate, with groups of fewer than ``k`` ballots pooled.

    One row per published group or pool and slate with a vote; a pool has no region.
    """
    known = chapa.select(F.col("id").alias("idchapa"))
    counts = (selections.where(F.col("id").isNotNull()).select("idvoto", "idchapa").join(known, "idchapa", "left_semi")
              .join(_ballots(votoapurado), "idvoto").groupBy("region", "eleicao", "idchapa").agg(F.count(F.lit(1)).alias("n")))
    groups = release_groups(votoapurado, k).select(F.col("region").alias("_region"), F.col("eleicao").alias("_eleicao"), "pooled", "ballots")
    placed = counts.join(groups, F.col("region").eqNullSafe(F.col("_region")) & F.col("eleicao").eqNullSafe(F.col("_eleicao")))
    return (placed.groupBy("pooled", F.when(~F.col("pooled"), F.col("region")).alias("region"), "eleicao", "idchapa", "ballots")
            .agg(F.sum("n").alias("votes")).select("pooled", "region", "eleicao", "idchapa", "ballots", "votes"))


def results_cube(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Votes, valid votes and ballots at twelve levels, from one slate in one region to the whole nation.

    ``all_regions`` and ``all_constituencies`` mark totals, so that real NULLs stay apart
    from them.  A ballot that votes for several slates counts once at each level: its first
    vote overall and in each contest are marked while the ballots are together, which makes
    numbers of ballots as easy to add up as votes.  The twelve levels are then sums over
    one row per region, constituency and slate.
    """
    slates = chapa.select(F.col("id").alias("idchapa"), "diretorio", (~F.col("numero").isin(*PLACEHOLDER_NUMBERS)).alias("_real"))
    votes = selections.where("id is not null and idvoto is not null").select("idvoto", "idchapa").join(slates, "idchapa")
    per_ballot = (deal_out(votes, "idvoto").join(_ballots(votoapurado), "idvoto")
                  .groupBy("idvoto", "region", "eleicao", "diretorio", "idchapa", "_real").agg(F.count(F.lit(1)).alias("n")))
    first = lambda *by: (F.col("idchapa") == F.min("idchapa").over(Window.partitionBy("idvoto", *by))).cast("long")
    base = (per_ballot.withColumns({"_contest": first("diretorio"), "_ballot": first()})
            .groupBy("region", "eleicao", "diretorio", "idchapa")
            .agg(F.sum("n").alias("votes"), F.sum(F.when(F.col("_real"), F.col("n")).otherwise(0)).alias("valid"), F.count(F.lit(1)).alias("_slate"),
                 F.sum("_contest").alias("_contest"), F.sum("_ballot").alias("_ballot")))

    columns = ["region", "eleicao", "diretorio", "idchapa"]
    sets = [[*place, *what] for place in ([], ["region"], ["eleicao"], ["region", "eleicao"]) for what in ([], ["diretorio"], ["diretorio", "idchapa"])]
    total = lambda c: F.grouping(c) == 1
    level = F.when(~total("idchapa"), "slate").when(~total("diretorio"), "contest").otherwise("all")
    ballots = F.when(level == "slate", F.sum("_slate")).when(level == "contest", F.sum("_contest")).otherwise(F.sum("_ballot"))
    cube = base.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        total("region").alias("all_regions"), total("eleicao").alias("all_constituencies"), level.alias("level"),
        F.sum("votes").alias("votes"), F.sum("valid").alias("valid"), ballots.alias("ballots"))
    return cube.select("all_regions", "all_constituencies", "level", *columns, "votes", "valid", "ballots").where("votes is not null")


def anonymous_ballot_records(selections: DataFrame, votoapurado: DataFrame, uf: DataFrame) -> DataFrame:
    """Every counted ballot without anything that leads back to its voter: eleicao, region, choice, slates.

    Regions that aren't listed are hidden, as a misspelt one could single a voter out.
    Records are in the order of their own contents, and equal ones in a random order, so
    their places tell nothing about ids or times.
    """
    chosen = (selections.where("id is not null and idchapa is not null and idvoto is not null")
              .groupBy("idvoto").agg(F.array_sort(F.collect_list("idchapa")).alias("slates")))
    ballots = votoapurado.select(F.col("id").alias("idvoto"), "eleicao", region_of(F.col("infoeleitor")).alias("region"), choice_class(F.col("voto")).alias("choice"))
    records = tag_listed(ballots, uf, F.col("region"), how="left").join(chosen, "idvoto", "left").select(
        "eleicao", F.col(LISTED).alias("region"), "choice", F.coalesce("slates", F.array().cast("array<bigint>")).alias("slates"))
    return records.orderBy(*records.columns, F.rand())


def slate_combinations(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """How often real slates of two contests are chosen on one ballot, against what chance would give (``lift`` 1).

    Counts are over the ballots of a constituency that vote in both contests.  There are
    few different ways to fill in a ballot, so equal ballots are counted before any slates
    are paired.
    """
    slates = real_slates(chapa).where(F.col("diretorio").isNotNull()).select(F.col("id").alias("idchapa"), "diretorio")
    filled = (selections.where(F.col("id").isNotNull()).select("idvoto", "idchapa").join(slates, "idchapa")
              .join(votoapurado.select(F.col("id").alias("idvoto"), "eleicao"), "idvoto")
              .groupBy("idvoto", "eleicao").agg(F.array_sort(F.collect_set(F.struct("diretorio", "idchapa"))).alias("votes"))
              .groupBy("eleicao", "votes").agg(F.count(F.lit(1)).alias("n")))
    contests = F.array_distinct(F.transform("votes", lambda v: v["diretorio"]))
    of = lambda contest: F.transform(F.filter("votes", lambda v: v["diretorio"] == F.col(contest)), lambda v: v["idchapa"])
    both = (filled.withColumn("contest_a", F.explode(contests)).withColumn("contest_b", F.explode(contests)).where("contest_a < contest_b")
            .select("eleicao", "contest_a", "contest_b", "n", of("contest_a").alias("a"), of("contest_b").alias("b")))
    # A NULL slate stands for any: ballots of the pair of contests, votes of one slate, and votes of two together.
    none = F.array(F.lit(None).cast("long"))
    pair = ["eleicao", "contest_a", "contest_b"]
    cells = cut_lineage(both.withColumn("slate_a", F.explode(F.concat("a", none))).withColumn("slate_b", F.explode(F.concat("b", none)))
                        .groupBy(*pair, "slate_a", "slate_b").agg(F.sum("n").alias("n")))

    def joined(left: DataFrame, right: DataFrame, how: str, *more: str) -> DataFrame:
        other = right.select([F.col(c).alias(f"_{c}") if c in (*pair, *more) else F.col(c) for c in right.columns])
        same = F.col("eleicao").eqNullSafe(F.col("_eleicao"))
        for c in (*pair[1:], *more):
            same = same & (F.col(c) == F.col(f"_{c}"))
        return left.join(other, same, how).select(*left.columns, *[c for c in right.columns if c not in (*pair, *more)])

    ballots = cells.where("slate_a is null and slate_b is null").select(*pair, F.col("n").alias("ballots"))
    one = cells.where("slate_a is not null and slate_b is null").select(*pair, "slate_a", F.col("n").alias("votes_a"))
    other = cells.where("slate_a is null and slate_b is not null").select(*pair, "slate_b", F.col("n").alias("votes_b"))
    together = cells.where("slate_a is not null and slate_b is not null").select(*pair, "slate_a", "slate_b", F.col("n").alias("together"))
    rows = joined(joined(joined(ballots, one, "inner"), other, "inner"), together, "left", "slate_a", "slate_b")
    found = F.coalesce("together", F.lit(0))
    return rows.select("eleicao", "slate_a", "slate_b", "ballots", "votes_a", "votes_b", found.alias("together"),
                       (found.cast("double") * F.col("ballots") / (F.col("votes_a").cast("double") * F.col("votes_b"))).alias("lift"))
