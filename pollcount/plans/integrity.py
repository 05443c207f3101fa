"""Data-quality audits of the voter roll, the ballots and the selections.

These results find the dirt an election table can carry - missing or
malformed voter info, unknown payloads, orphan and repeated selections,
double votes, ballots cast outside the polling window - and the merges that
repair it.  Joins that keep rows with a NULL key handle those rows apart,
so NULL keys never pile up in one shuffle partition; per-key counts are
aggregated before any join so a hot key is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.ballots import PAYLOAD_PROBLEMS, choice_class, payload_problem
from pollcount.functions.voters import code_of, field_count, optional_field, region_of, segment_of
from pollcount.operators.joins import deal_out, left_join
from pollcount.operators.regions import LISTED, tag_listed
from pollcount.operators.scalars import attach_row
from pollcount.plans.tally import real_slates

# Voter info classes, in the order they are tested.
VOTER_INFO_PROBLEMS = ("null", "no_region", "ok", "fixable", "unlisted")

# Selection problems; a row may have several.
SELECTION_PROBLEMS = ("no_id", "no_ballot", "no_slate")


def class_counts(counts: DataFrame, classes: Sequence[str], label: str, measure: str) -> DataFrame:
    """Turn a one-row frame with one count column per class into one row per class."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in classes)
    return counts.selectExpr(f"stack({len(classes)}, {pairs}) as ({label}, {measure})")


def voter_info_fields(eleitor: DataFrame) -> DataFrame:
    """Each voter's info text split into code, region and segment."""
    info = F.col("infoeleitor")
    return eleitor.select("id", optional_field(info, 1).alias("code"),
                          optional_field(info, 2).alias("region"),
                          optional_field(info, 3).alias("segment"),
                          field_count(info).alias("field_count"))


def voter_info_audit(eleitor: DataFrame, uf: DataFrame) -> DataFrame:
    """Voters counted by the state of their info text (one row per class)."""
    info = F.col("infoeleitor")
    voters = eleitor.select(info, region_of(info).alias("region"))
    trimmed = F.upper(F.regexp_replace(F.col("region"), r"^\s+|\s+$", ""))
    fixed = uf.select(F.col("uf").alias("_fixed"))
    tagged = (tag_listed(voters, uf, F.col("region"), how="left")
              .join(fixed, trimmed == F.col("_fixed"), "left"))
    cls = (F.when(info.isNull(), "null")
           .when(F.col("region") == "", "no_region")
           .when(F.col(LISTED).isNotNull(), "ok")
           .when(F.col("_fixed").isNotNull(), "fixable")
           .otherwise("unlisted"))
    counts = tagged.select(cls.alias("c")).agg(
        *[F.count_if(F.col("c") == name).alias(name) for name in VOTER_INFO_PROBLEMS])
    return class_counts(counts, VOTER_INFO_PROBLEMS, "problem", "voters")


def ballot_choice_class(votoapurado: DataFrame) -> DataFrame:
    """Every counted ballot with its region, constituency and choice class."""
    return votoapurado.select("id", "eleicao", region_of(F.col("infoeleitor")).alias("region"),
                              choice_class(F.col("voto")).alias("choice"))


def ballot_payload_audit(votoapurado: DataFrame) -> DataFrame:
    """Counted ballots by payload shape; every class is listed, 0 allowed."""
    cls = payload_problem(F.col("voto"))
    counts = votoapurado.select(cls.alias("c")).agg(
        *[F.count_if(F.col("c") == name).alias(name) for name in PAYLOAD_PROBLEMS])
    return class_counts(counts, PAYLOAD_PROBLEMS, "problem", "ballots")


def orphan_selections(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Selection rows lacking an id, a counted ballot or a known slate.

    ``no_ballot`` is all rows minus the rows whose ballot exists, so the
    rows with a NULL ballot id never enter a join.
    """
    slates = chapa.select(F.col("id").alias("_slate"))
    flags = (selections.join(slates, F.col("idchapa") == F.col("_slate"), "left")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count_if(F.col("id").isNull()).alias("no_id"),
                  F.count_if(F.col("_slate").isNull()).alias("no_slate")))
    with_ballot = (selections.select("idvoto")
                   .join(votoapurado.select(F.col("id").alias("idvoto")), "idvoto", "left_semi")
                   .agg(F.count(F.lit(1)).alias("_on_ballot")))
    counts = attach_row(flags, with_ballot).withColumn("no_ballot", F.col("_rows") - F.col("_on_ballot"))
    return class_counts(counts, SELECTION_PROBLEMS, "problem", "selections")


def repeated_selection_rows(selections: DataFrame) -> DataFrame:
    """Selection ids on two or more rows, with copies and distinct contents.

    Rows are dealt out by id and a share of its contents, counted there, and only these
    counts are brought together by id: no task holds all contents of a hot id.
    """
    share = F.pmod(F.xxhash64("idchapa", "idvoto"), F.lit(16)).alias("_share")
    rows = deal_out(selections.where(F.col("id").isNotNull()).select("id", "idchapa", "idvoto", share), "id", "_share")
    contents = rows.groupBy("id", "_share", "idchapa", "idvoto").agg(F.count(F.lit(1)).alias("n"))
    shares = contents.groupBy("id", "_share").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents"))
    per_id = deal_out(shares, "id").groupBy("id").agg(F.sum("n").alias("copies"), F.sum("contents").alias("variants"))
    return per_id.where(F.col("copies") >= 2)


def selections_dedup(selections: DataFrame, *derived: str) -> DataFrame:
    """The selection table with exact repeated rows collapsed to one.

    ``derived`` names columns to keep that follow from the others.
    """
    return selections.select("id", "idchapa", "idvoto", *derived).distinct()


def conflicting_selections(selections: DataFrame) -> DataFrame:
    """Each different selection that has an id, with ``_conflict`` true if its id has other contents too.

    Rows are dealt out by id and a share of its contents and stay there.  Only what each
    share found is brought together by id, at most 16 rows for any id: contents differ
    within a share if a column isn't constant, and always between shares.
    """
    share = F.xxhash64("idchapa", "idvoto").bitwiseAND(15).alias("_share")
    rows = deal_out(selections.where(F.col("id").isNotNull()).select("id", "idchapa", "idvoto", share), "id", "_share")
    varies = lambda c: F.coalesce((F.min(c) != F.max(c)) | (F.count(c).between(1, F.count(F.lit(1)) - 1)), F.lit(False))
    shares = deal_out(rows.groupBy("id", "_share").agg((varies("idchapa") | varies("idvoto")).alias("_varies")), "id")
    of_id = Window.partitionBy("id")
    conflicts = (shares.withColumn("_conflict", F.max("_varies").over(of_id) | (F.count(F.lit(1)).over(of_id) > 1))
                 .where("_conflict"))
    return selections_dedup(rows, "_share").join(conflicts.drop("_varies"), ["id", "_share"], "left").drop("_share")


def judged_selections(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Each different selection once, with its ballot and slate and the reasons that make it bad.

    Reasons are 'no_id', 'id_conflict' (another row has the same id but another ballot or
    slate), 'no_ballot' and 'no_slate'.
    """
    ballots = votoapurado.select(F.col("id").alias("idvoto"), "eleicao", region_of(F.col("infoeleitor")).alias("region"), F.lit(True).alias("_counted"))
    slates = chapa.select(F.col("id").alias("idchapa"), "diretorio", "numero", F.lit(True).alias("_known"))
    without_id = selections_dedup(selections.where(F.col("id").isNull())).withColumn("_conflict", F.lit(None).cast("boolean"))
    rows = conflicting_selections(selections).unionByName(without_id)
    rows = left_join(left_join(rows, ballots, ["idvoto"]), slates, ["idchapa"])
    reasons = {"no_id": F.col("id").isNull(), "id_conflict": F.col("_conflict"), "no_ballot": F.col("_counted").isNull(), "no_slate": F.col("_known").isNull()}
    return rows.select("id", "idvoto", "idchapa", "eleicao", "region", "diretorio", "numero",
                       F.array_compact(F.array(*[F.when(found, name) for name, found in reasons.items()])).alias("reasons"))


def disputed_ballots(votoapurado: DataFrame, eleitor: DataFrame) -> DataFrame:
    """``idvoto, eleicao, disputed`` for every counted ballot, by its voter.

    Disputed are ballots without voter info, with a code that no voter or a barred one
    has, and those that share a code.  Codes are counted over both tables at once, with
    partial counts; only the suspicious ones, normally few, are joined back.
    """
    code = code_of(F.col("infoeleitor")).alias("code")
    codes = (votoapurado.select(code, F.lit(1).alias("ballots"), F.lit(0).alias("voters"), F.lit(False).alias("barred"))
             .union(eleitor.select(code, F.lit(0), F.lit(1), F.coalesce("temimpedimento", F.lit(False))))
             .where(F.col("code").isNotNull()).groupBy("code")
             .agg(F.sum("ballots").alias("ballots"), F.sum("voters").alias("voters"), F.max("barred").alias("barred")))
    suspicious = codes.where("ballots > 1 or (ballots = 1 and (voters = 0 or barred))").select("code", F.lit(True).alias("_suspicious"))
    ballots = votoapurado.select(F.col("id").alias("idvoto"), "eleicao", code)
    return left_join(ballots, suspicious, ["code"]).select(
        "idvoto", "eleicao", (F.col("code").isNull() | F.col("_suspicious").isNotNull()).alias("disputed"))


def disputed_ballot_impact(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame, eleitor: DataFrame) -> DataFrame:
    """Whether the leading slates of each constituency and contest change without disputed ballots.

    A ballot that votes for several slates of one contest is disputed too.  Votes meet
    their ballots in one join; its partitioning serves finding such ballots, after which
    there are only counts per slate.
    """
    slates = real_slates(chapa).select(F.col("id").alias("idchapa"), "diretorio")
    votes = selections.where("id is not null and idvoto is not null").select("idvoto", "idchapa").join(slates, "idchapa")
    votes = (deal_out(votes, "idvoto").join(disputed_ballots(votoapurado, eleitor), "idvoto")
             .groupBy("idvoto", "eleicao", "disputed", "diretorio", "idchapa").agg(F.count(F.lit(1)).alias("n")))
    slates_chosen = F.count(F.lit(1)).over(Window.partitionBy("idvoto", "diretorio"))
    overvoted = F.max("_chosen").over(Window.partitionBy("idvoto")) > 1
    judged = votes.withColumn("_chosen", slates_chosen).withColumn("disputed", F.col("disputed") | overvoted)
    per_slate = judged.groupBy("eleicao", "diretorio", "idchapa").agg(
        F.sum("n").alias("votes"), F.sum(F.when(~F.col("disputed"), F.col("n")).otherwise(0)).alias("clean"))

    def leaders(measure: str):
        """Ids of the slates with the most votes, of which there must be one."""
        most = F.greatest(F.array_max(F.transform("slates", lambda s: s[measure])), F.lit(1))
        return F.array_sort(F.transform(F.filter("slates", lambda s: s[measure] == most), lambda s: s["idchapa"]))

    seats = per_slate.groupBy("eleicao", "diretorio").agg(  # one element per slate of the contest
        F.sum("votes").alias("votes"), F.sum(F.col("votes") - F.col("clean")).alias("disputed"), F.collect_list(F.struct("idchapa", "votes", "clean")).alias("slates"))
    seats = seats.select("eleicao", "diretorio", "votes", "disputed", leaders("votes").alias("leaders"), leaders("clean").alias("leaders_undisputed"))
    return seats.withColumn("changed", F.col("leaders") != F.col("leaders_undisputed"))


def overvoted_ballots(selections: DataFrame, votoapurado: DataFrame, chapa: DataFrame) -> DataFrame:
    """Counted ballots selecting more than one slate in the same contest."""
    slates = chapa.select(F.col("id").alias("idchapa"), "diretorio")
    picked = (selections.join(slates, "idchapa").select("idvoto", "diretorio", "idchapa")
              .join(votoapurado.select(F.col("id").alias("idvoto")), "idvoto", "left_semi"))
    # One shuffle on (ballot, contest).  The set of slates is merged map-side and
    # never holds more than the slates of one contest.
    return (picked.groupBy("idvoto", "diretorio").agg(F.size(F.collect_set("idchapa")).cast("long").alias("slates"))
            .where(F.col("slates") > 1))


def double_votes(voto: DataFrame) -> DataFrame:
    """Voter codes with two or more cast ballots, with first and last casting time."""
    ballots = voto.where(F.col("infoeleitor").isNotNull()).select(
        code_of(F.col("infoeleitor")).alias("code"), "datavoto")
    return (ballots.groupBy("code")
            .agg(F.count(F.lit(1)).alias("ballots"), F.min("datavoto").alias("first_at"),
                 F.max("datavoto").alias("last_at"))
            .where(F.col("ballots") >= 2))


def cast_without_voter(voto: DataFrame, eleitor: DataFrame) -> DataFrame:
    """Cast ballots whose voter code is not on the roll (NULL info included).

    Ballots without info text never enter the join.  Roll codes are made
    distinct first (merged map-side), so a code shared by many voters is one
    row on the roll side; a code held by many ballots is split across tasks
    by adaptive skew-join handling.
    """
    info = F.col("infoeleitor")
    cols = ["id", "infoeleitor", "datavoto"]
    roll = eleitor.where(info.isNotNull()).select(code_of(info).alias("code")).distinct()
    missing = (voto.where(info.isNotNull()).withColumn("code", code_of(info))
               .join(roll, "code", "left_anti").select(*cols))
    return missing.unionByName(voto.where(info.isNull()).select(*cols))


def late_ballots(voto: DataFrame, parametro_eleicao: DataFrame) -> DataFrame:
    """Cast ballots timed outside every polling window, marked early or late."""
    windows = parametro_eleicao.select("datainicioeleicao", "datafimeleicao")
    timed = voto.where(F.col("datavoto").isNotNull()).select("id", "datavoto")
    inside = ((F.col("datavoto") >= F.col("datainicioeleicao"))
              & (F.col("datavoto") <= F.col("datafimeleicao")))
    outside = timed.join(windows, inside, "left_anti")
    first_open = parametro_eleicao.agg(F.min("datainicioeleicao").alias("_open"))
    return (attach_row(outside, first_open)
            .select("id", "datavoto",
                    F.when(F.col("datavoto") < F.col("_open"), F.lit("early"))
                    .otherwise(F.lit("late")).alias("status")))


def voted_flag_reconciliation(uf: DataFrame, eleitor: DataFrame, voto: DataFrame) -> DataFrame:
    """Per listed region: voters flagged as voted against voters who cast a ballot.

    Flagged voters and cast ballots meet in one union.  Codes are nearly
    unique, so their rows are dealt out by code once; counts per region and
    whether the code also appears on the other side are found there.  Codes on
    more than about one row in a thousand, at most 100 of them, are counted
    where they are read, so that no task gets all rows of a hot code.
    """
    info = F.col("infoeleitor")
    keyed = [code_of(info).alias("code"), region_of(info).alias("region")]
    flagged = eleitor.where(F.col("votou") & info.isNotNull()).select(*keyed, F.lit(True).alias("on_roll"))
    cast = voto.where(info.isNotNull()).select(*keyed, F.lit(False).alias("on_roll"))
    rows = flagged.unionByName(cast)
    is_common = F.array_contains(rows.agg(F.expr("approx_top_k(code, 100, 1000).item")).scalar(), F.col("code"))

    def per_code(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("code", "region").agg(F.count_if("on_roll").alias("flagged"), F.count_if(~F.col("on_roll")).alias("ballots"))
        of_code = Window.partitionBy("code")
        return counts.select("region", "flagged", "ballots", (F.max("flagged").over(of_code) > 0).alias("_on_roll"),
                             (F.max("ballots").over(of_code) > 0).alias("_on_ballot"))

    both = per_code(deal_out(rows.where(~is_common), "code")).unionByName(per_code(rows.where(is_common)))
    ballot = F.col("ballots") > 0
    counts = (tag_listed(both, uf, F.col("region")).groupBy(F.col(LISTED).alias("uf"))
              .agg(F.sum("flagged").alias("flagged"),
                   F.sum(F.when(~F.col("_on_ballot"), F.col("flagged"))).alias("flagged_no_ballot"),
                   F.count_if(ballot).alias("cast_codes"),
                   F.count_if(ballot & ~F.col("_on_roll")).alias("cast_not_flagged")))
    names = ["flagged", "flagged_no_ballot", "cast_codes", "cast_not_flagged"]
    return (uf.select("uf").join(counts, "uf", "left")
            .select("uf", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]))


def voter_flag_merge(eleitor: DataFrame, voto: DataFrame) -> DataFrame:
    """The voter roll with every voter who has a cast ballot marked as voted.

    Voters without info text keep their flag and never enter the join.
    """
    info = F.col("infoeleitor")
    ballot_codes = (voto.where(info.isNotNull()).select(code_of(info).alias("code")).distinct()
                    .withColumn("_cast", F.lit(True)))
    with_info = eleitor.where(info.isNotNull()).withColumn("code", code_of(info))
    merged = (with_info.join(ballot_codes, "code", "left")
              .select("id", "infoeleitor", "temimpedimento",
                      F.when(F.col("_cast"), F.lit(True)).otherwise(F.col("votou")).alias("votou")))
    return merged.unionByName(eleitor.where(info.isNull()).select("id", "infoeleitor", "temimpedimento", "votou"))


def segment_turnout(eleitor: DataFrame, voto: DataFrame) -> DataFrame:
    """Voters, eligible voters, flagged voters and cast ballots per voter segment.

    Both tables are aggregated by segment first; the few segment rows are
    then merged with a union and a second aggregation, which groups the
    NULL segment like any other value.
    """
    seg = segment_of(F.col("infoeleitor")).alias("segment")
    roll = eleitor.groupBy(seg).agg(
        F.count(F.lit(1)).alias("voters"), F.count_if(~F.col("temimpedimento")).alias("eligible"),
        F.count_if(F.col("votou")).alias("voted"), F.lit(0).cast("long").alias("cast"))
    cast = voto.groupBy(seg).agg(
        F.lit(0).cast("long").alias("voters"), F.lit(0).cast("long").alias("eligible"),
        F.lit(0).cast("long").alias("voted"), F.count(F.lit(1)).alias("cast"))
    return (roll.unionByName(cast).groupBy("segment")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("voters", "eligible", "voted", "cast")]))


def repeated_ballot_receipts(votoapurado: DataFrame) -> DataFrame:
    """Counted-ballot payloads (with a receipt) found on two or more ballots."""
    with_receipt = votoapurado.where(F.length("voto") > 6).select(
        "voto", region_of(F.col("infoeleitor")).alias("region"))
    per_region = with_receipt.groupBy("voto", "region").agg(F.count(F.lit(1)).alias("n"))
    return (per_region.groupBy("voto")
            .agg(F.sum("n").cast("long").alias("ballots"), F.count("region").alias("regions"))
            .where(F.col("ballots") >= 2))
