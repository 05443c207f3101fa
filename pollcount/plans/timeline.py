"""Turnout over time: hourly counts, running totals, peaks, forecasts and bursts.

Cast ballots are counted per listed region and clock hour (or minute) of
``datavoto``, wall clock as stored.  The number of distinct hours and
minutes grows with the length of the election, not with the number of
ballots, so the per-period frames these results rank and compare are small;
every scan of ``voto`` ends in a partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.numbers import rate_pct, share_pct
from pollcount.functions.text import clock_hour, clock_minute, wall_clock
from pollcount.functions.voters import code_of, region_of
from pollcount.operators.ranking import competition_rank
from pollcount.operators.regions import LISTED, counts_per_listed_region, per_listed_region, tag_listed
from pollcount.operators.scalars import attach_row


def _hour(ts: Column) -> Column:
    return clock_hour(ts)


def _timed_listed(uf: DataFrame, voto: DataFrame) -> DataFrame:
    timed = voto.where(F.col("datavoto").isNotNull()).select("infoeleitor", "datavoto")
    return (tag_listed(timed, uf, region_of(F.col("infoeleitor")))
            .select(F.col(LISTED).alias("uf"), "datavoto"))


def hourly_turnout(uf: DataFrame, voto: DataFrame) -> DataFrame:
    """Cast ballots per listed region and clock hour (hours with ballots only)."""
    return (_timed_listed(uf, voto).groupBy("uf", _hour(F.col("datavoto")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("cast")))


def cumulative_turnout(voto: DataFrame, eleitor: DataFrame) -> DataFrame:
    """National running total of cast ballots by clock hour, as a share of unbarred voters."""
    hourly = (voto.where(F.col("datavoto").isNotNull())
              .groupBy(_hour(F.col("datavoto")).alias("hour")).agg(F.count(F.lit(1)).alias("cast")))
    eligible = eleitor.agg(F.count_if(~F.col("temimpedimento")).alias("_aptos"))
    running = Window.partitionBy(F.lit(1)).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running_totals = hourly.withColumn("cumulative", F.sum("cast").over(running).cast("long"))
    return (attach_row(running_totals, eligible)
            .select("hour", "cast", "cumulative",
                    share_pct(F.col("cumulative"), F.col("_aptos")).alias("share")))


def peak_voting_hours(uf: DataFrame, voto: DataFrame, top: int = 3) -> DataFrame:
    """The busiest casting hours of each listed region (rank <= ``top``, ties kept)."""
    ranked = hourly_turnout(uf, voto).withColumn("rank", competition_rank(["uf"], "cast"))
    return ranked.where(F.col("rank") <= top)


def approx_voting_time_quantiles(uf: DataFrame, voto: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of casting time per listed region.

    ``percentile_approx`` keeps a mergeable sketch per region, so the
    regions are summarised in one aggregation without sorting the ballots.
    """
    q = F.percentile_approx("datavoto", [0.5, 0.9], accuracy)
    return (_timed_listed(uf, voto).groupBy("uf")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("uf", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_voters_by_region(uf: DataFrame, voto: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct voter codes among each listed region's cast ballots.

    A HyperLogLog++ sketch per region (relative standard deviation ``rsd``)
    replaces an exact distinct count, which would shuffle every code.
    """
    info = F.col("infoeleitor")
    ballots = voto.where(info.isNotNull()).select(info)
    return per_listed_region(uf, ballots, region_of(info),
                             [F.count(F.lit(1)).alias("exact_ballots"),
                              F.approx_count_distinct(code_of(info), rsd).alias("voters")])


def polling_gaps(uf: DataFrame, voto: DataFrame, parametro_eleicao: DataFrame, minutes: int = 60) -> DataFrame:
    """Times of ``minutes`` or more in which a listed region cast no ballots although the polls were open.

    Opening and closing count as if a ballot were cast, so a region without any has one gap.
    The polling time is cut into slots as long as the shortest gap.  No gap fits between two
    ballots of one slot, so its first and last ballot stand for all: partial counts shrink
    any region to two times per slot before anything is sorted.
    """
    valid = parametro_eleicao.where(F.col("datafimeleicao") >= F.col("datainicioeleicao"))
    polls = valid.agg(F.collect_list(F.struct(F.col("id").alias("election"), F.col("datainicioeleicao").alias("opening"), F.col("datafimeleicao").alias("closing")))).scalar()
    ends = uf.select("uf", F.explode(polls).alias("p")).select("uf", "p", F.explode(F.array("p.opening", "p.closing")).alias("at"))
    cast = (_timed_listed(uf, voto).select("uf", F.col("datavoto").alias("at"), polls.alias("_polls"))
            .select("uf", "at", F.explode(F.filter("_polls", lambda p: F.col("at").between(p["opening"], p["closing"]))).alias("p")))
    elapsed = lambda start, end: (end - start).cast("decimal(20,6)")  # seconds, whatever the clocks of the session's zone do
    slots = (ends.unionByName(cast).groupBy("p.election", "uf", F.floor(elapsed(F.col("p.opening"), F.col("at")) / (60 * minutes)).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy("election", "uf").orderBy("slot"))
    gaps = slots.select("election", "uf", before.alias("gap_start"), F.col("first").alias("gap_end"))
    length = elapsed(F.col("gap_start"), F.col("gap_end"))
    return gaps.where(length >= 60 * minutes).withColumn("minutes", (length * 1000000).cast("double") / 60000000)


def seconds(name: str) -> Column:
    """Seconds since the epoch of a wall-clock timestamp column."""
    return F.unix_timestamp(F.col(name).cast("timestamp"))


def _clock(ts: Column) -> Column:
    """Seconds since midnight of a timestamp."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _polling_window(parametro_eleicao: DataFrame) -> DataFrame:
    return parametro_eleicao.agg(F.min("datainicioeleicao").alias("_open"),
                                 F.max("datafimeleicao").alias("_close"))


def turnout_forecast(uf: DataFrame, eleitor: DataFrame, voto: DataFrame, parametro_eleicao: DataFrame,
                     cutoff: dt.datetime | None = None, recent_hours: int = 3) -> DataFrame:
    """Forecast each listed region's final turnout from the ballots cast up to ``cutoff``.

    Only ballots cast by the cutoff are used to forecast.  The region's
    ballots per clock hour on the last full day before the cutoff form a
    daily profile; the profile is carried over every remaining hour up to
    the close of the polls, scaled day by day by the national ratio of the
    cutoff day's ballots so far to the last full day's ballots by the same
    time of day.  Before a full day has
    been seen, the region's pace in the last ``recent_hours`` is carried
    over the remaining hours instead.  The default cutoff is the middle of
    the polling window.  The final count over the whole table is set beside
    the forecast so that it can be judged (``error_pct``).
    """
    window = _polling_window(parametro_eleicao)
    cut = (wall_clock(cutoff) if cutoff is not None else
           F.timestamp_seconds(((seconds("_open") + seconds("_close")) / 2).cast("long")).cast("timestamp_ntz"))
    bounds = (window.select("_open", "_close", cut.alias("_cutoff"))
              .withColumn("_last_day", F.date_sub(F.to_date("_cutoff"), 1)))
    timed = attach_row(_timed_listed(uf, voto), bounds)
    recent_start = F.col("_cutoff") - F.make_dt_interval(hours=F.lit(recent_hours))
    day, at = F.to_date("_hour"), F.col("datavoto")
    hourly = (timed.groupBy("uf", _hour(at).alias("_hour"), (at <= F.col("_cutoff")).alias("_seen"), (at > recent_start).alias("_late"),
                            (_clock(at) <= _clock(F.col("_cutoff"))).alias("_same_part"), "_cutoff", "_last_day").agg(F.count(F.lit(1)).alias("_n")))
    n = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    seen = F.col("_seen")
    counts = hourly.groupBy("uf").agg(
        n(seen).alias("cast_at_cutoff"), n(seen & F.col("_late")).alias("_recent"), F.sum("_n").alias("final_cast"),
        n(seen & (day == F.col("_last_day")) & F.col("_same_part")).alias("_yesterday"), n(seen & (day == F.to_date("_cutoff"))).alias("_today"),
        F.collect_list(F.when(day == F.col("_last_day"), F.struct(F.hour("_hour").alias("h"), F.col("_n").alias("n")))).alias("_profile"))  # a few numbers per hour
    nation = Window.partitionBy(F.lit(1))  # one row per listed region
    yesterday, today = F.sum("_yesterday").over(nation), F.sum("_today").over(nation)
    decline = F.when(yesterday > 0, today / yesterday).otherwise(F.lit(1.0))
    first_slot = F.date_trunc("hour", F.col("_cutoff").cast("timestamp")) + F.expr("INTERVAL 1 HOUR")
    close = F.col("_close").cast("timestamp")
    hours_left = F.when(first_slot <= close, F.sequence(first_slot, close, F.expr("INTERVAL 1 HOUR"))).otherwise(F.array().cast("array<timestamp>"))
    slots = bounds.select(F.transform(hours_left, lambda t: F.struct(F.hour(t).alias("h"), F.datediff(F.to_date(t), F.col("_last_day")).alias("ahead")))).scalar()
    add = lambda total, x: total + x
    per_hour = lambda h: F.aggregate(F.filter("_profile", lambda p: p["h"] == h), F.lit(0).cast("long"), lambda total, p: total + p["n"])
    expected = F.aggregate(F.transform("_slots", lambda s: per_hour(s["h"]) * F.pow(F.col("_decline"), s["ahead"])), F.lit(0.0), add)
    counts = counts.withColumn("_slots", slots).withColumn("_decline", decline).withColumn("_rest", expected).withColumn("_profiled", F.size("_profile") > 0)
    remaining_hours = F.greatest(F.lit(0.0), (seconds("_close") - seconds("_cutoff")) / 3600.0)
    aptos = counts_per_listed_region(uf, [("aptos", eleitor.where(~F.col("temimpedimento")).select("infoeleitor"),
                                           region_of(F.col("infoeleitor")))])
    out = attach_row(aptos.join(counts, "uf", "left"), bounds.select("_cutoff", "_close"))
    pace = F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(float(recent_hours)) * remaining_hours
    rest = F.when(F.col("_profiled"), F.coalesce(F.col("_rest"), F.lit(0.0))).otherwise(pace)
    seen_n = F.coalesce(F.col("cast_at_cutoff"), F.lit(0)).cast("long")
    final_n = F.coalesce(F.col("final_cast"), F.lit(0)).cast("long")
    forecast = F.round(seen_n + rest).cast("long")
    return out.select(
        "uf", "aptos", seen_n.alias("cast_at_cutoff"), forecast.alias("forecast_cast"),
        rate_pct(forecast, F.col("aptos")).alias("forecast_turnout"),
        final_n.alias("final_cast"),
        rate_pct(final_n, F.col("aptos")).alias("final_turnout"),
        rate_pct(F.abs(forecast - final_n), final_n).alias("error_pct"))


def voting_burst_anomalies(uf: DataFrame, voto: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Regions and minutes whose casting rate departs sharply from the usual one.

    The usual rate of a minute is the median of the region's minutes in the
    same clock hour of the same day, minutes without ballots included; a busy
    first day is thus compared with itself.  The spread comes from the data:
    the median distance from that rate over the region's hour, and at least
    what counts of that size vary by chance.  A minute is flagged when it is
    more than ``threshold`` such spreads above the usual rate, however few or
    many ballots the region has.
    """
    minute = clock_minute(F.col("datavoto")).alias("minute")
    per_minute = _timed_listed(uf, voto).groupBy("uf", minute).agg(F.count(F.lit(1)).alias("cast"))
    hours = (per_minute.groupBy("uf", clock_hour(F.col("minute")).alias("_hour"))
             .agg(F.collect_list(F.struct("minute", "cast")).alias("_minutes")))  # 60 at most
    counts = F.array_sort(F.concat(F.transform("_minutes", lambda m: m["cast"]), F.array_repeat(F.lit(0).cast("long"), 60 - F.size("_minutes"))))
    middle = lambda values: (F.get(values, F.lit(29)) + F.get(values, F.lit(30))) / 2.0
    usual = hours.withColumn("expected", middle(counts)).withColumn(
        "_spread", F.greatest(1.4826 * middle(F.array_sort(F.transform(counts, lambda c: F.abs(c - F.col("expected"))))),
                              F.sqrt(F.col("expected") + 1)))
    scored = (usual.select("uf", F.explode("_minutes").alias("m"), "expected", "_spread")
              .select("uf", "m.minute", "m.cast", "expected", ((F.col("m.cast") - F.col("expected")) / F.col("_spread")).alias("z_score")))
    return scored.where(F.col("z_score") > threshold)
