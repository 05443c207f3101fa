"""A risk-limiting audit: checking ballots by hand until the winners are confirmed.

Ballots are drawn at random and read again by hand.  For each seat and each other slate a
test follows how the hand count differs from the reported one.  It bets against the other
slate being level or ahead; were that true, the stake would hardly ever grow to 1 / risk
limit, so once it has, the slate is ruled out.  When all others are, the winner is
confirmed.  If that never happens all ballots are read, and the hand count decides.

Stakes are settled after rounds of drawn ballots.  Within a round only the number of
ballots with each difference matters, not their order: drawing without replacement, the
expected product of non-negative factors is at most that of as many independent draws.
So Spark only counts differences per round, and the test runs on a few numbers per seat.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.operators.lineage import cut_lineage
from pollcount.operators.ranking import number_rows
from pollcount.plans.counting import compared_pairs
from pollcount.plans.tally import real_slates

#: Share of the stake that is bet at most, as a multiple of the mean if both slates were level.
_BET, _SAFE = 1.8, 0.9


def round_ends(ballots: int) -> list[int]:
    """How many ballots have been drawn after each round: single ballots first, then a tenth more each time."""
    ends = [0]
    while ends[-1] < ballots:
        ends.append(min(ballots, ends[-1] + 1 + ends[-1] // 10))
    return ends[1:]


def ruled_out(ballots: int, lead: int, differences: dict[int, dict[int, int]], risk_limit: float) -> int | None:
    """Ballots drawn until another slate, reported ``lead`` votes behind, is ruled out; None if none but a full count can tell.

    ``differences[round][d]`` counts ballots of a round that reported d votes too many for
    the winner's lead over the slate, from -2 to 2.
    """
    scale = 2 - lead / ballots  # a ballot's value (1 - d / 2) / scale is above 1/2 on average if the winner is ahead
    drawn, seen, stake = 0, 0.0, 0.0
    for i, end in enumerate(round_ends(ballots)):
        level = (ballots / 2 - seen) / (ballots - drawn)  # mean of the ballots left if both slates were level
        if level < 0:
            return drawn
        bet = min(_BET, _SAFE / level) if level else _BET
        counts = dict(differences.get(i, {}))
        counts[0] = end - drawn - sum(n for d, n in counts.items() if d)
        for d, n in counts.items():
            value = (1 - d / 2) / scale
            stake += n * log(1 + bet * (value - level))
            seen += n * value
        drawn = end
        if stake >= -log(risk_limit):
            return drawn if drawn < ballots else None
    return None


def confirm(ballots: int, winner: tuple[int, int], others: Sequence[tuple[int, int, list[tuple[int, int, int]]]], risk_limit: float) -> tuple[int, bool]:
    """Ballots checked and whether the winner is confirmed.

    ``winner`` has its reported and hand votes; each of the ``others`` too, with (round,
    difference, ballots) for those where the counts differ.
    """
    checked = 0
    for reported, _, found in others:
        by_round: dict[int, dict[int, int]] = {}
        for i, d, n in found:
            by_round.setdefault(i, {})[d] = n
        needed = ruled_out(ballots, winner[0] - reported, by_round, risk_limit)
        checked = max(checked, inf if needed is None else needed)
    if checked < ballots:
        return int(checked), True
    return ballots, all(winner[1] > hand for _, hand, _ in others)


def risk_limiting_audit(selections: DataFrame, recount: DataFrame, votoapurado: DataFrame, chapa: DataFrame,
                        risk_limit: float = 0.05, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """One row per constituency and contest with its winner and how it was confirmed, and the ballots drawn.

    ``recount`` is what a reading by hand finds on each ballot.  A wrong winner is confirmed
    for at most a share ``risk_limit`` of seeds; a right one always is, in the end by a full
    count.  All contests of a constituency share the order in which its ballots are drawn.
    """
    slates = real_slates(chapa).where(F.col("diretorio").isNotNull())
    pairs = compared_pairs(selections, recount, votoapurado, slates).where(F.col("eleicao").isNotNull())
    differing = F.when(F.col("first") != F.col("second"), F.col("idvoto")).alias("idvoto")
    counts = cut_lineage(pairs.groupBy("eleicao", "diretorio", "idchapa", differing, "first", "second").agg(F.count(F.lit(1)).alias("n")))  # agreeing ballots in one row

    ballots = votoapurado.where(F.col("eleicao").isNotNull())
    draws = cut_lineage(number_rows(ballots.select("eleicao", F.xxhash64(F.lit(seed), "id").alias("_order"), F.col("id").alias("idvoto")), ["eleicao"], ["_order", "idvoto"], "draw")
                        .select("eleicao", "idvoto", "draw"))
    sizes = draws.groupBy("eleicao").agg(F.count(F.lit(1)).alias("ballots"))

    votes = counts.groupBy("eleicao", "diretorio", "idchapa").agg(F.sum(F.col("n") * F.col("first")).alias("reported"), F.sum(F.col("n") * F.col("second")).alias("hand"))
    best = F.max_by(F.struct("idchapa", "reported", "hand"), F.struct("reported", -F.col("idchapa"))).alias("winner")
    seats = votes.groupBy("eleicao", "diretorio").agg(best).where("winner.reported > 0").join(sizes, "eleicao")
    others = (seats.join(slates.select(F.col("id").alias("idchapa"), "diretorio"), "diretorio").where("idchapa != winner.idchapa")
              .join(votes, ["eleicao", "diretorio", "idchapa"], "left").select("eleicao", "diretorio", "idchapa", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reported", "hand")]))

    # Seats and slates are few and constituencies are large, so ballots stay where they are in joins with them.
    # Each ballot's difference for the winner's lead over every other slate of the contest.
    ends = F.lit(round_ends((sizes.agg(F.max("ballots")).first()[0] or 0)))
    changed = (counts.where(F.col("idvoto").isNotNull()).groupBy("eleicao", "diretorio", "idvoto")
               .agg(F.map_from_entries(F.collect_list(F.struct("idchapa", (F.col("first") - F.col("second")).alias("d")))).alias("d")).join(draws, ["eleicao", "idvoto"]))
    of = lambda slate: F.coalesce(F.try_element_at("d", slate), F.lit(0))
    differences = (changed.join(F.broadcast(seats.select("eleicao", "diretorio", F.col("winner.idchapa").alias("_winner"))), ["eleicao", "diretorio"])
                   .join(F.broadcast(others.select("eleicao", "diretorio", "idchapa")), ["eleicao", "diretorio"])
                   .groupBy("eleicao", "diretorio", "idchapa", F.size(F.filter(ends, lambda e: e < F.col("draw"))).alias("round"), (of(F.col("_winner")) - of(F.col("idchapa"))).alias("d"))
                   .agg(F.count(F.lit(1)).alias("n")).where("d != 0")
                   .groupBy("eleicao", "diretorio", "idchapa").agg(F.collect_list(F.struct("round", "d", "n")).alias("found")))
    tested = (others.join(differences, ["eleicao", "diretorio", "idchapa"], "left").groupBy("eleicao", "diretorio")
              .agg(F.max("reported").alias("next"), F.collect_list(F.struct("reported", "hand", F.coalesce("found", F.array().cast("array<struct<round:int,d:int,n:bigint>>")).alias("found"))).alias("others")))

    decide = F.udf(lambda n, winner, slates: confirm(n, (winner[1], winner[2]), slates or [], risk_limit), "checked long, confirmed boolean")
    rows = cut_lineage(seats.join(tested, ["eleicao", "diretorio"], "left").withColumn("_audit", decide("ballots", "winner", "others")).select(
        "eleicao", "diretorio", "ballots", F.col("winner.idchapa").alias("winner"), (F.col("winner.reported") - F.coalesce("next", F.lit(0))).alias("margin"),
        "_audit.checked", "_audit.confirmed"))
    drawn = (draws.join(F.broadcast(rows.select("eleicao", "diretorio", "checked")), "eleicao").where(F.col("draw") <= F.col("checked"))
             .select("eleicao", "diretorio", "draw", "idvoto").orderBy("eleicao", "diretorio", "draw"))
    return rows, drawn
