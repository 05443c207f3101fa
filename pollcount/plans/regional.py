"""Turnout and vote counts by region, and the national figures built on them.

A voter's or ballot's region is the second comma field of its
``infoeleitor`` text, compared exactly with the codes of the region table.
Each fact table is scanned once per report: rows are matched to the small
region table on the map side (see ``pollcount.operators.regions``) and
counted with partial aggregation, so the shuffle carries at most one row per region per task.
National figures are then computed from the few regional rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.ballots import CHOICE_CLASSES, choice_class
from pollcount.functions.numbers import rate_pct, share_pct, strict_pct
from pollcount.functions.text import display_time, wall_clock
from pollcount.functions.voters import region_of, segment_of
from pollcount.operators.regions import (
    LISTED, counts_per_listed_region, listed_codes, per_listed_region, tag_listed,
)
from pollcount.operators.scalars import attach_row

# Output columns of the regional results report, in order.
REGIONAL_RESULTS_COLUMNS = [
    "estado", "aptos", "percentage", "percentagetc1", "percentagetc2", "percenttb",
    "percenttn", "percentvaltc1", "percentvaltc2", "chapa1", "chapa2", "branco", "nulo",
    "inicio", "fim", "total_aptos", "total_votos", "percentual_participacao", "dataatual",
    "tc1", "tc2", "tbranco", "tnulo", "total_validos",
]


def _unbarred() -> Column:
    # NOT NULL is NULL, and count_if counts only true: NULL flags count nowhere.
    return ~F.col("temimpedimento")


def _choice_counts(cls: Column) -> list[Column]:
    return [F.count_if(cls == name).alias(name) for name in ("chapa1", "chapa2", "branco", "nulo")]


def _everything() -> Window:
    # A window over a whole frame; used only on frames of one row per listed region.
    return Window.partitionBy(F.lit(1))


def _eligible(eleitor: DataFrame) -> tuple[str, DataFrame, Column]:
    return "aptos", eleitor.where(_unbarred()).select("infoeleitor"), region_of(F.col("infoeleitor"))


def _cast(voto: DataFrame) -> tuple[str, DataFrame, Column]:
    return "cast", voto.select("infoeleitor"), region_of(F.col("infoeleitor"))


def eligible_by_region(uf: DataFrame, eleitor: DataFrame) -> DataFrame:
    """Unbarred voters per listed region (``uf, aptos``), 0 for a region without any."""
    return counts_per_listed_region(uf, [_eligible(eleitor)])


def cast_by_region(uf: DataFrame, voto: DataFrame) -> DataFrame:
    """Cast ballots per listed region (``uf, cast``); repeat ballots count each time."""
    return counts_per_listed_region(uf, [_cast(voto)])


def choices_by_region(uf: DataFrame, votoapurado: DataFrame) -> DataFrame:
    """Counted ballots per listed region split into slate 1, slate 2, blank and void."""
    ballots = votoapurado.select("infoeleitor", choice_class(F.col("voto")).alias("choice"))
    return per_listed_region(uf, ballots, region_of(F.col("infoeleitor")),
                             _choice_counts(F.col("choice")))


def electorate_totals(eleitor: DataFrame) -> DataFrame:
    """One row: unbarred voters and voters flagged as voted, over every region."""
    return eleitor.agg(F.count_if(_unbarred()).alias("total_aptos"),
                       F.count_if(F.col("votou")).alias("total_votos"))


_REGION_COUNTS = ["_listed", "aptos", "voted", "cast", *CHOICE_CLASSES]


def _region_count_rows(uf: DataFrame, eleitor: DataFrame, voto: DataFrame,
                       votoapurado: DataFrame) -> DataFrame:
    """``_listed_uf`` and one 0/1 indicator per count, from every source.

    The region table contributes one ``_listed`` row per code, so a listed
    region without facts still appears; voters of unlisted regions keep
    ``_listed_uf`` NULL, as they count in the national totals only.
    """
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    def rows(df: DataFrame, **given: Column) -> DataFrame:
        return df.select(F.col(LISTED), *[given.get(n, F.lit(0)).alias(n) for n in _REGION_COUNTS])

    info = F.col("infoeleitor")
    roll = tag_listed(eleitor.where(_unbarred() | F.col("votou")).select("infoeleitor", "temimpedimento", "votou"),
                      uf, region_of(info), how="left")
    ballots = votoapurado.select("infoeleitor", choice_class(F.col("voto")).alias("choice"))
    return (rows(listed_codes(uf), _listed=F.lit(1))
            .unionByName(rows(roll, aptos=flag(_unbarred()), voted=flag(F.col("votou"))))
            .unionByName(rows(tag_listed(voto.select("infoeleitor"), uf, region_of(info)), cast=F.lit(1)))
            .unionByName(rows(tag_listed(ballots, uf, region_of(info)),
                              **{name: flag(F.col("choice") == name) for name in CHOICE_CLASSES})))


def _share_columns() -> list[Column]:
    return [
        share_pct(F.col("tc1"), F.col("total_votos")).alias("percentagetc1"),
        share_pct(F.col("tc2"), F.col("total_votos")).alias("percentagetc2"),
        share_pct(F.col("tbranco"), F.col("total_votos")).alias("percenttb"),
        share_pct(F.col("tnulo"), F.col("total_votos")).alias("percenttn"),
        share_pct(F.col("tc1"), F.col("total_validos")).alias("percentvaltc1"),
        share_pct(F.col("tc2"), F.col("total_validos")).alias("percentvaltc2"),
        strict_pct(F.col("total_votos"), F.col("total_aptos")).alias("percentual_participacao"),
    ]


def national_vote_shares(uf: DataFrame, eleitor: DataFrame, votoapurado: DataFrame) -> DataFrame:
    """One row: national choice totals over listed regions, shares of those who
    voted and of valid votes, and national turnout."""
    choices = choices_by_region(uf, votoapurado).agg(
        F.sum("chapa1").alias("tc1"), F.sum("chapa2").alias("tc2"),
        F.sum("branco").alias("tbranco"), F.sum("nulo").alias("tnulo"))
    both = attach_row(choices, electorate_totals(eleitor))
    both = both.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in both.columns])
    both = both.withColumn("total_validos", F.col("tc1") + F.col("tc2"))
    return both.select("tc1", "tc2", "tbranco", "tnulo", "total_validos", "total_aptos",
                       "total_votos", *_share_columns())


def regional_turnout(uf: DataFrame, eleitor: DataFrame, voto: DataFrame) -> DataFrame:
    """Cast ballots as a percentage of each listed region's unbarred voters."""
    joined = counts_per_listed_region(uf, [_eligible(eleitor), _cast(voto)])
    return joined.select("uf", "aptos", "cast",
                         share_pct(F.col("cast"), F.col("aptos")).alias("percentage"))


def election_period(parametro_eleicao: DataFrame) -> DataFrame:
    """Opening and closing time of each settings row as display text."""
    return parametro_eleicao.select(
        "id",
        display_time(F.col("datainicioeleicao")).alias("inicio"),
        display_time(F.col("datafimeleicao")).alias("fim"))


def regional_results(uf: DataFrame, eleitor: DataFrame, voto: DataFrame, votoapurado: DataFrame,
                     parametro_eleicao: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The regional results report.

    One row per listed region and settings row: eligible voters, turnout and
    choice counts, with national totals, vote shares, the polling period and
    the report time (``as_of``, default now) repeated on every row.

    Each fact table is scanned once and all of them feed one aggregation
    by region, so the report needs a single shuffle of partial counts.
    Voters of unlisted regions stay in one extra row (region NULL);
    national totals are window sums over these few rows, and the extra row
    is dropped last.
    """
    counts = (_region_count_rows(uf, eleitor, voto, votoapurado)
              .groupBy(LISTED).agg(*[F.sum(n).cast("long").alias(n) for n in _REGION_COUNTS]))
    frame = counts.select(F.when(F.col("_listed") > 0, F.col(LISTED)).alias("estado"),
                          *[c for c in _REGION_COUNTS if c != "_listed"])
    w = _everything()
    frame = (frame
             .withColumn("total_aptos", F.sum("aptos").over(w))
             .withColumn("total_votos", F.sum("voted").over(w))
             .withColumn("tc1", F.sum("chapa1").over(w))
             .withColumn("tc2", F.sum("chapa2").over(w))
             .withColumn("tbranco", F.sum("branco").over(w))
             .withColumn("tnulo", F.sum("nulo").over(w))
             .withColumn("total_validos", F.col("tc1") + F.col("tc2"))
             .where(F.col("estado").isNotNull()))
    # The report has a row per region and settings row; both are dimension tables.
    rows = (frame.crossJoin(election_period(parametro_eleicao).drop("id"))
            .withColumn("dataatual", display_time(wall_clock(as_of)))
            .withColumn("percentage", share_pct(F.col("cast"), F.col("aptos"))))
    rows = rows.select(*rows.columns, *_share_columns())
    return rows.select(*REGIONAL_RESULTS_COLUMNS).orderBy("estado")


def abstention_by_region(uf: DataFrame, eleitor: DataFrame) -> DataFrame:
    """Per listed region: unbarred voters, those flagged as voted, and abstention."""
    voters = eleitor.where(_unbarred()).select("infoeleitor", "votou")
    counts = per_listed_region(uf, voters, region_of(F.col("infoeleitor")),
                               [F.count(F.lit(1)).alias("eligible"),
                                F.count_if(F.col("votou")).alias("voted")])
    counts = counts.withColumn("abstained", F.col("eligible") - F.col("voted"))
    return counts.withColumn("abstention_rate", rate_pct(F.col("abstained"), F.col("eligible")))


def barred_voters_by_region(eleitor: DataFrame) -> DataFrame:
    """Voter counts by barring flag for every region text on the roll, listed or not.

    Voters without info text form the NULL region; voters without a second
    field the region ``''``.
    """
    return (eleitor.groupBy(region_of(F.col("infoeleitor")).alias("region"))
            .agg(F.count(F.lit(1)).alias("voters"),
                 F.count_if(F.col("temimpedimento")).alias("barred"),
                 F.count_if(_unbarred()).alias("unbarred"),
                 F.count_if(F.col("temimpedimento").isNull()).alias("unknown")))


def blank_void_rates_by_region(uf: DataFrame, votoapurado: DataFrame) -> DataFrame:
    """Blank and void ballots as a share of each listed region's counted ballots."""
    ballots = votoapurado.select("infoeleitor", choice_class(F.col("voto")).alias("choice"))
    counts = per_listed_region(uf, ballots, region_of(F.col("infoeleitor")),
                               [F.count(F.lit(1)).alias("counted"),
                                F.count_if(F.col("choice") == "branco").alias("branco"),
                                F.count_if(F.col("choice") == "nulo").alias("nulo")])
    return counts.select("uf", "counted", "branco", "nulo",
                         rate_pct(F.col("branco"), F.col("counted")).alias("blank_rate"),
                         rate_pct(F.col("nulo"), F.col("counted")).alias("void_rate"))


def counting_gap_by_region(uf: DataFrame, voto: DataFrame, votoapurado: DataFrame) -> DataFrame:
    """Per listed region: cast ballots, counted ballots and the gap between them."""
    counted = ("counted", votoapurado.select("infoeleitor"), region_of(F.col("infoeleitor")))
    both = counts_per_listed_region(uf, [_cast(voto), counted])
    return both.withColumn("gap", F.col("cast") - F.col("counted"))


def turnout_by_segment_and_region(uf: DataFrame, eleitor: DataFrame, voto: DataFrame) -> DataFrame:
    """Per listed region and voter segment: voters, unbarred voters, voters
    flagged as voted, cast ballots, and cast ballots as a share of the
    unbarred voters (0 when there are none).

    The segment is the third field of the info text (NULL when absent).
    Roll and ballots feed one union and one aggregation, so each table is
    scanned once and the shuffle carries partial counts per (region,
    segment) only; a pair appears when it has voters or ballots.
    """
    info = F.col("infoeleitor")

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    roll = eleitor.select("infoeleitor", F.lit(1).alias("voter"), flag(_unbarred()).alias("eligible"),
                          flag(F.col("votou")).alias("voted"), F.lit(0).alias("cast"))
    ballots = voto.select("infoeleitor", F.lit(0).alias("voter"), F.lit(0).alias("eligible"),
                          F.lit(0).alias("voted"), F.lit(1).alias("cast"))
    tagged = tag_listed(roll.unionByName(ballots), uf, region_of(info))
    counts = (tagged.groupBy(F.col(LISTED).alias("uf"), segment_of(info).alias("segment"))
              .agg(F.sum("voter").cast("long").alias("voters"), F.sum("eligible").cast("long").alias("eligible"),
                   F.sum("voted").cast("long").alias("voted"), F.sum("cast").cast("long").alias("cast")))
    return counts.withColumn("turnout", rate_pct(F.col("cast"), F.col("eligible")))
