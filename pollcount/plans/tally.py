"""Slate tallies and seat winners.

A vote is a selection row (``votoapuradoporchapa``) with a non-NULL id;
repeated rows count each time.  Placeholder slates - ballot numbers 0
(blank) and 99 (void), and a NULL number - never win.

The slate table holds one row per slate.  Joins to it carry no hint: the
planner broadcasts it while its size estimate stays under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution does the
same from the measured size of a derived side), and falls back to a
shuffle join beyond that, so no table is broadcast unchecked.

Tallies that depend on the counted ballot (its constituency ``eleicao`` or
its region) join selections to ``votoapurado`` on the ballot id: the one
shuffle join of two fact tables, done once per report after the slate
filter has dropped the selections of other contests.  Everything after that runs on per-slate counts.

Ties go to the lowest slate id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.members import ALTERNATE, HOLDER, array_length, element_field
from pollcount.functions.numbers import rate_pct
from pollcount.functions.voters import region_of
from pollcount.operators.joins import deal_out
from pollcount.operators.ranking import competition_rank, top_one, top_per_group
from pollcount.operators.regions import LISTED, tag_listed
from pollcount.operators.scalars import attach_row

# Ballot numbers of the blank and void placeholder slates.
PLACEHOLDER_NUMBERS = (0, 99)

# Contests (chapa.diretorio).
TWO_PERSON, OMBUDSMAN, BENEFITS = 0, 1, 2

# Constituencies (votoapurado.eleicao) of the two-person contest.
BENEFICIARIES, ACTIVE = 0, 1


def real_slates(chapa: DataFrame) -> DataFrame:
    """Slates that can win: ballot number present and not a placeholder."""
    return chapa.where(F.col("numero").isNotNull() & ~F.col("numero").isin(*PLACEHOLDER_NUMBERS))


def _slate_ids(chapa: DataFrame) -> DataFrame:
    return chapa.select(F.col("id").alias("idchapa"), "diretorio")


def _on_ballots(selections: DataFrame, votoapurado: DataFrame, *ballot_cols: str) -> DataFrame:
    """Selections whose ballot is a counted ballot, with ``ballot_cols`` of it."""
    ballots = votoapurado.select(F.col("id").alias("idvoto"), *ballot_cols)
    return selections.join(ballots, "idvoto")


def slate_holders(chapa: DataFrame) -> DataFrame:
    """Every slate with the holder (element 0) and alternate (element 1) of its member list."""
    p = F.col("participantes")
    return chapa.select(
        "id", "nome", "diretorio", "numero",
        element_field(p, HOLDER, "nome").alias("titular_nome"),
        element_field(p, HOLDER, "cargo").alias("titular_cargo"),
        element_field(p, ALTERNATE, "nome").alias("suplente_nome"),
        element_field(p, ALTERNATE, "cargo").alias("suplente_cargo"),
        array_length(p).alias("members"))


def slate_member_rows(chapa: DataFrame) -> DataFrame:
    """One row per member listed on each slate (``idchapa, position, nome, cargo``)."""
    from pollcount.functions.members import members_array
    exploded = chapa.select(F.col("id").alias("idchapa"),
                            F.posexplode(members_array(F.col("participantes"))).alias("position", "m"))
    return exploded.select("idchapa", F.col("position").cast("int"), "m.nome", "m.cargo")


def _constituency_counts(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """``idchapa, eleicao, votes`` for real two-person slates on counted ballots."""
    contest = real_slates(chapa).where(F.col("diretorio") == TWO_PERSON)
    picked = selections.join(_slate_ids(contest), "idchapa").select("id", "idchapa", "idvoto")
    return (_on_ballots(picked, votoapurado, "eleicao")
            .groupBy("idchapa", "eleicao").agg(F.count("id").alias("votes")))


def _with_names(df: DataFrame, chapa: DataFrame) -> DataFrame:
    names = chapa.select(F.col("id").alias("idchapa"), "nome")
    return df.join(names, "idchapa")


def tally_by_constituency(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Votes per real two-person slate and ballot constituency.

    ``assistido`` counts ballots of constituency 0, ``participante`` of 1 and
    ``total`` all votes of the row; a NULL constituency forms its own row.
    """
    counts = _constituency_counts(selections, votoapurado, chapa)
    e = F.col("eleicao")
    return _with_names(counts, chapa).select(
        "idchapa", "nome", "eleicao",
        F.when(e == BENEFICIARIES, F.col("votes")).otherwise(F.lit(0)).alias("assistido"),
        F.when(e == ACTIVE, F.col("votes")).otherwise(F.lit(0)).alias("participante"),
        F.col("votes").alias("total"))


def _crosstab_counts(counts: DataFrame) -> DataFrame:
    e = F.col("eleicao")
    return counts.groupBy("idchapa").agg(
        F.sum(F.when(e == BENEFICIARIES, F.col("votes")).otherwise(F.lit(0))).alias("assistido"),
        F.sum(F.when(e == ACTIVE, F.col("votes")).otherwise(F.lit(0))).alias("participante"),
        F.sum("votes").alias("total"))


def tally_crosstab(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """One row per real two-person slate: votes per constituency and the total
    over every counted ballot, stray constituency codes included."""
    counts = _crosstab_counts(_constituency_counts(selections, votoapurado, chapa))
    return _with_names(counts, chapa).select("idchapa", "nome", "assistido", "participante", "total")


def _contest_counts(selections: DataFrame, chapa: DataFrame) -> DataFrame:
    """``diretorio, idchapa, votes`` per real slate, ballots not checked.

    Selections are counted per slate id first; only the per-slate counts
    meet the slate table.
    """
    per_slate = selections.groupBy("idchapa").agg(F.count("id").alias("votes"))
    return per_slate.join(_slate_ids(real_slates(chapa)), "idchapa")


def contest_winners(selections: DataFrame, chapa: DataFrame) -> DataFrame:
    """Most-voted real slate of each contest, counting every selection."""
    winners = top_per_group(_contest_counts(selections, chapa), ["diretorio"], "votes")
    return (_with_names(winners, chapa)
            .select("diretorio", "idchapa", "nome", F.col("votes").alias("total")))


def _constituency_winners(counts: DataFrame) -> DataFrame:
    in_two = counts.where(F.col("eleicao").isin(BENEFICIARIES, ACTIVE))
    return top_per_group(in_two, ["eleicao"], "votes")


def constituency_winners(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Most-voted real two-person slate within each of the two constituencies."""
    winners = _constituency_winners(_constituency_counts(selections, votoapurado, chapa))
    return (_with_names(winners, chapa)
            .select("eleicao", "idchapa", "nome", F.col("votes").alias("total")))


def _best(measure: str, eligible: Column) -> Column:
    """``(idchapa, total)`` of the row with the largest ``measure`` among eligible rows."""
    order = F.when(eligible, F.struct(F.col(measure), -F.col("idchapa")))
    return F.max_by(F.struct("idchapa", F.col(measure).alias("total")), order)


def _two_person_seats(counts: DataFrame) -> DataFrame:
    """One row with ``participante``, ``assistido`` and ``dupla`` winners.

    Each is a struct ``(idchapa, total)``, NULL when there is none.  The
    per-slate counts are read once: constituency winners are window
    aggregates over the few slate rows, so the best remaining slate is
    found in the same pass without joining the tally to itself.  A missing
    constituency winner leaves ``dupla`` NULL.
    """
    e = F.col("eleicao")
    slates = counts.groupBy("idchapa").agg(
        F.sum(F.when(e == BENEFICIARIES, F.col("votes")).otherwise(F.lit(0))).alias("assistido"),
        F.sum(F.when(e == ACTIVE, F.col("votes")).otherwise(F.lit(0))).alias("participante"),
        F.sum("votes").alias("total"),
        (F.count_if(e == BENEFICIARIES) > 0).alias("_in0"),
        (F.count_if(e == ACTIVE) > 0).alias("_in1"))
    every_slate = Window.partitionBy(F.lit(1))  # one row per two-person slate
    ranked = (slates
              .withColumn("_w0", _best("assistido", F.col("_in0")).over(every_slate)["idchapa"])
              .withColumn("_w1", _best("participante", F.col("_in1")).over(every_slate)["idchapa"]))
    rest = (F.col("idchapa") != F.col("_w0")) & (F.col("idchapa") != F.col("_w1"))
    return ranked.agg(_best("participante", F.col("_in1")).alias("participante"),
                      _best("assistido", F.col("_in0")).alias("assistido"),
                      _best("total", rest).alias("dupla"))


def _best_remaining(counts: DataFrame) -> DataFrame:
    """``idchapa, total`` of the best slate that won neither constituency (or no row)."""
    seats = _two_person_seats(counts)
    return seats.where(F.col("dupla").isNotNull()).select("dupla.idchapa", "dupla.total")


def best_remaining_slate(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Third two-person seat: the highest total among slates that won neither constituency."""
    best = _best_remaining(_constituency_counts(selections, votoapurado, chapa))
    return _with_names(best, chapa).select("idchapa", "nome", "total")


def _seat_counts(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame,
                 seats: Sequence[tuple[str, int, int]]) -> DataFrame:
    """``seat, idchapa, votes`` for seats given as (name, constituency, contest).

    One pass over the selections and one join to the counted ballots serve
    every seat.
    """
    contests = sorted({c for _, _, c in seats})
    slates = real_slates(chapa).where(F.col("diretorio").isin(*contests))
    picked = selections.join(_slate_ids(slates), "idchapa").select("id", "idchapa", "idvoto", "diretorio")
    constituencies = sorted({e for _, e, _ in seats})
    ballots = votoapurado.where(F.col("eleicao").isin(*constituencies))
    joined = _on_ballots(picked, ballots, "eleicao")
    seat = F.lit(None).cast("string")
    for name, e, c in reversed(list(seats)):
        seat = F.when((F.col("eleicao") == e) & (F.col("diretorio") == c), F.lit(name)).otherwise(seat)
    return (joined.withColumn("seat", seat).where(F.col("seat").isNotNull())
            .groupBy("seat", "idchapa").agg(F.count("id").alias("votes")))


def _winner_details(winners: DataFrame, chapa: DataFrame) -> DataFrame:
    holders = (slate_holders(chapa).select(
        F.col("id").alias("idchapa"), "nome", "titular_nome", "titular_cargo",
        "suplente_nome", "suplente_cargo"))
    return winners.join(holders, "idchapa")


WINNER_FIELDS = ["idchapa", "nome", "titular_nome", "titular_cargo", "suplente_nome",
                 "suplente_cargo", "total"]


def seat_winner(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame,
                constituency: int = BENEFICIARIES, contest: int = TWO_PERSON) -> DataFrame:
    """Winner of one contest counting only one constituency's ballots, with holder and alternate."""
    counts = _seat_counts(selections, votoapurado, chapa, [("seat", constituency, contest)])
    best = top_one(counts.select("idchapa", F.col("votes").alias("total")), "total")
    return _winner_details(best, chapa).select(*WINNER_FIELDS)


def _wide_row(seat_rows: DataFrame, layout: Sequence[tuple[str, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Lay one row per seat side by side as a single row.

    ``layout`` lists (seat, [(field, output column), ...]).  The row is
    dropped unless every seat has a winner.
    """
    picks = [F.first(F.when(F.col("seat") == seat, F.struct(*[F.col(f).alias(o) for f, o in fields])),
                     ignorenulls=True).alias(seat)
             for seat, fields in layout]
    row = seat_rows.agg(*picks)
    present = [F.col(seat).isNotNull() for seat, _ in layout]
    cond = present[0]
    for p in present[1:]:
        cond = cond & p
    return row.where(cond).select(*[F.col(f"{seat}.{o}") for seat, fields in layout for _, o in fields])


def council_winners(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Winners of the two fiscal-council seats, each counted on its own constituency.

    ``ativos_``: contest 0 on constituency-0 ballots; ``assistidos_``: contest 1
    on constituency-1 ballots.  One row, or none if a seat has no votes at all.
    """
    seats = [("ativos", 0, 0), ("assistidos", 1, 1)]
    counts = _seat_counts(selections, votoapurado, chapa, seats)
    best = top_per_group(counts, ["seat"], "votes").withColumnRenamed("votes", "total")
    rows = _winner_details(best, chapa)
    fields = [("nome", "chapa_nome"), ("titular_nome", "titular_nome"), ("titular_cargo", "titular_cargo"),
              ("suplente_nome", "suplente_nome"), ("suplente_cargo", "suplente_cargo"), ("total", "total")]
    layout = [(seat, [(f, f"{seat}_{o}") for f, o in fields]) for seat, _, _ in seats]
    return _wide_row(rows, layout)


def five_seat_winners(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """One wide row with the winners of five seats.

    ``participante_`` and ``assistido_``: two-person slates winning
    constituency 1 and 0; ``dupla_``: the best remaining two-person slate
    over every counted ballot; ``seguridade_`` (contest 2) and
    ``ouvidoria_`` (contest 1): most selections, ballot not checked.
    """
    seats = _two_person_seats(_constituency_counts(selections, votoapurado, chapa))
    two_person = (seats.select(F.explode(F.array(*[
        F.struct(F.lit(seat).alias("seat"), F.col(f"{seat}.idchapa").alias("idchapa"),
                 F.col(f"{seat}.total").alias("total"))
        for seat in ("participante", "assistido", "dupla")])).alias("s"))
        .select("s.*").where(F.col("idchapa").isNotNull()))
    contest = (top_per_group(_contest_counts(selections, chapa)
                             .where(F.col("diretorio").isin(OMBUDSMAN, BENEFITS)), ["diretorio"], "votes")
               .select(F.when(F.col("diretorio") == BENEFITS, F.lit("seguridade"))
                       .otherwise(F.lit("ouvidoria")).alias("seat"),
                       "idchapa", F.col("votes").alias("total")))
    rows = _winner_details(two_person.unionByName(contest), chapa)
    two = [("idchapa", "idchapa"), ("nome", "chapa"), ("titular_nome", "titular_nome"),
           ("titular_cargo", "titular_cargo"), ("suplente_nome", "suplente_nome"),
           ("suplente_cargo", "suplente_cargo"), ("total", "quantidade")]
    one = [f for f in two if not f[0].startswith("suplente")]
    layout = [(seat, [(f, f"{seat}_{o}") for f, o in fields])
              for seat, fields in [("participante", two), ("assistido", two), ("dupla", two),
                                   ("seguridade", one), ("ouvidoria", one)]]
    return _wide_row(rows, layout)


def _counted_votes_per_slate(selections: DataFrame, votoapurado: DataFrame) -> DataFrame:
    """``idchapa, votes_counted``: votes whose ballot is a counted ballot."""
    on_ballot = selections.join(votoapurado.select(F.col("id").alias("idvoto")), "idvoto", "left_semi")
    return on_ballot.groupBy("idchapa").agg(F.count("id").alias("votes_counted"))


def full_slate_tally(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Every slate with its votes in total and on counted ballots (0 when none)."""
    total = selections.groupBy("idchapa").agg(F.count("id").alias("votes"))
    counted = _counted_votes_per_slate(selections, votoapurado)
    out = (chapa.select("id", "nome", "diretorio", "numero")
           .join(total.withColumnRenamed("idchapa", "id"), "id", "left")
           .join(counted.withColumnRenamed("idchapa", "id"), "id", "left"))
    return out.select("id", "nome", "diretorio", "numero",
                      F.coalesce("votes", F.lit(0)).alias("votes"),
                      F.coalesce("votes_counted", F.lit(0)).alias("votes_counted"))


def _real_slate_votes(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Every real slate with its votes on counted ballots, 0 when none."""
    counted = _counted_votes_per_slate(selections, votoapurado).withColumnRenamed("idchapa", "id")
    return (real_slates(chapa).select("id", "nome", "diretorio")
            .join(counted, "id", "left")
            .withColumn("votes", F.coalesce("votes_counted", F.lit(0)).cast("long"))
            .drop("votes_counted"))


def slate_rank_by_contest(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Rank and vote share of every real slate within its contest."""
    votes = _real_slate_votes(selections, votoapurado, chapa)
    contest_total = F.sum("votes").over(Window.partitionBy("diretorio"))
    return votes.select("diretorio", "id", "nome", "votes",
                        rate_pct(F.col("votes"), contest_total).alias("share"),
                        competition_rank(["diretorio"], "votes").alias("rank"))


def winning_margin(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Per contest: the winner's votes, the runner-up's votes and the margin."""
    votes = _real_slate_votes(selections, votoapurado, chapa)
    order = Window.partitionBy("diretorio").orderBy(F.desc("votes"), F.asc("id"))
    ranked = votes.withColumn("_pos", F.row_number().over(order))
    per_contest = ranked.groupBy("diretorio").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("id"))).alias("winner_id"),
        F.max(F.when(F.col("_pos") == 1, F.col("votes"))).alias("winner_votes"),
        F.coalesce(F.max(F.when(F.col("_pos") == 2, F.col("votes"))), F.lit(0)).cast("long")
        .alias("runner_up_votes"),
        F.sum("votes").alias("_total"))
    per_contest = per_contest.withColumn("margin", F.col("winner_votes") - F.col("runner_up_votes"))
    return per_contest.select("diretorio", "winner_id", "winner_votes", "runner_up_votes", "margin",
                              rate_pct(F.col("margin"), F.col("_total")).alias("margin_share"))


def _regional_votes(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame,
                    slates: DataFrame) -> DataFrame:
    picked = selections.join(_slate_ids(slates), "idchapa").select("id", "idchapa", "idvoto", "diretorio")
    ballots = votoapurado.select(F.col("id").alias("idvoto"), region_of(F.col("infoeleitor")).alias("region"))
    return picked.join(ballots, "idvoto")


def regional_slate_tally(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Votes per slate in each region found on counted ballots, placeholders and
    unlisted regions included."""
    votes = _regional_votes(selections, votoapurado, chapa, chapa)
    return (votes.groupBy("region", "idchapa", "diretorio").agg(F.count("id").alias("votes"))
            .where(F.col("votes") > 0)
            .select("region", "idchapa", "diretorio", "votes"))


def regional_winner_map(uf: DataFrame, selections: DataFrame, votoapurado: DataFrame,
                        chapa: DataFrame) -> DataFrame:
    """Leading real slate of each contest in each listed region, with its share
    of that region's real-slate votes."""
    votes = _regional_votes(selections, votoapurado, chapa, real_slates(chapa))
    listed = tag_listed(votes, uf, F.col("region"))
    counts = (listed.groupBy(F.col("_listed_uf").alias("uf"), "diretorio", "idchapa")
              .agg(F.count("id").alias("votes")).where(F.col("votes") > 0))
    winner = F.max_by(F.struct("idchapa", "votes"), F.struct("votes", -F.col("idchapa"))).alias("_top")
    return (counts.groupBy("uf", "diretorio").agg(winner, F.sum("votes").alias("_all"))
            .select("uf", "diretorio", "_top.idchapa", "_top.votes",
                    (F.col("_top.votes").cast("double") / F.col("_all").cast("double") * F.lit(100.0)).alias("share")))


def contest_participation(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Per contest: counted ballots that take part in it or skip it, and
    selections of its blank and void placeholders."""
    per_contest = selections.where(F.col("idvoto").isNotNull()).join(_slate_ids(chapa), "idchapa").select("idvoto", "diretorio")
    ballot_ids = votoapurado.select(F.col("id").alias("idvoto"))
    on_ballot = deal_out(per_contest, "idvoto").join(ballot_ids, "idvoto")  # a semi join would be moved before the dealing
    with_ballots = (on_ballot.distinct()
                    .groupBy("diretorio").agg(F.count(F.lit(1)).alias("ballots_with")))
    slates = chapa.select(F.col("id").alias("idchapa"), "diretorio", "numero")
    placeholders = (selections.groupBy("idchapa").agg(F.count("id").alias("n"))
                    .join(slates, "idchapa")
                    .groupBy("diretorio")
                    .agg(F.sum(F.when(F.col("numero") == 0, F.col("n")).otherwise(F.lit(0))).alias("blank"),
                         F.sum(F.when(F.col("numero") == 99, F.col("n")).otherwise(F.lit(0))).alias("void")))
    contests = chapa.select("diretorio").distinct()
    n_ballots = votoapurado.agg(F.count(F.lit(1)).alias("_ballots"))
    out = contests
    for counted in (with_ballots, placeholders):  # a NULL contest is a contest too
        counted = counted.withColumnRenamed("diretorio", "_contest")
        out = out.join(counted, F.col("diretorio").eqNullSafe(F.col("_contest")), "left").drop("_contest")
    out = attach_row(out, n_ballots)
    with_b = F.coalesce("ballots_with", F.lit(0)).cast("long")
    return out.select("diretorio", with_b.alias("ballots_with"),
                      (F.col("_ballots") - with_b).alias("ballots_without"),
                      F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
                      F.coalesce("void", F.lit(0)).cast("long").alias("void"))


def _sample_flag(ballot_id: Column, fraction: float, seed: int) -> Column:
    """Each ballot enters the sample independently with probability ``fraction``.

    The draw is a hash of the ballot id and the seed, so it is the same on
    every run and after any task is recomputed.
    """
    scale = 1_000_000
    return F.pmod(F.xxhash64(ballot_id, F.lit(seed)), F.lit(scale)) < F.lit(int(round(fraction * scale)))


def sample_audit_tally(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame,
                       fraction: float = 0.05, seed: int = 2026) -> DataFrame:
    """Estimate each two-person slate's share from a random sample of counted
    ballots and set it beside the share in the full count."""
    contest = real_slates(chapa).where(F.col("diretorio") == TWO_PERSON)
    picked = selections.join(_slate_ids(contest), "idchapa").select("id", "idchapa", "idvoto")
    ballots = votoapurado.select(F.col("id").alias("idvoto"),
                                 _sample_flag(F.col("id"), fraction, seed).alias("sampled"))
    counts = (picked.join(ballots, "idvoto").groupBy("idchapa")
              .agg(F.count("id").alias("votes"),
                   F.count(F.when(F.col("sampled"), F.col("id"))).alias("sample_votes"))
              .where(F.col("votes") > 0))
    w = Window.partitionBy(F.lit(1))  # one row per two-person slate
    return counts.select(
        "idchapa",
        (F.col("votes") / F.sum("votes").over(w) * F.lit(100.0)).alias("reported_share"),
        "sample_votes",
        rate_pct(F.col("sample_votes"), F.sum("sample_votes").over(w)).alias("est_share"))


def regional_constituency_shares(uf: DataFrame, selections: DataFrame, votoapurado: DataFrame,
                                 chapa: DataFrame) -> DataFrame:
    """Votes of each real two-person slate per listed region and ballot
    constituency, with its share of that region and constituency's votes
    for real two-person slates.

    Shows where each constituency's winner drew its votes.  Selections meet
    ballots in the one fact-to-fact join; the shares are a window over the
    per-slate counts of each (region, constituency), a few rows each.
    """
    contest = real_slates(chapa).where(F.col("diretorio") == TWO_PERSON)
    picked = selections.join(_slate_ids(contest), "idchapa").select("id", "idchapa", "idvoto")
    ballots = votoapurado.select(F.col("id").alias("idvoto"), "eleicao",
                                 region_of(F.col("infoeleitor")).alias("region"))
    votes = tag_listed(picked.join(ballots, "idvoto"), uf, F.col("region"))
    counts = (votes.groupBy(F.col(LISTED).alias("uf"), "eleicao", "idchapa")
              .agg(F.count("id").alias("votes")).where(F.col("votes") > 0))
    total = F.sum("votes").over(Window.partitionBy("uf", "eleicao"))
    return counts.select("uf", "eleicao", "idchapa", "votes",
                         (F.col("votes") / total * F.lit(100.0)).alias("share"))
