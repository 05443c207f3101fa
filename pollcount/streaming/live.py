"""Live counts while ballots and selections arrive as streams.

Each job reads an election table as a file stream (new files are new
rows), keeps its progress and state in a checkpoint folder, and writes its
result so that a stop and restart neither loses nor repeats rows.  The
functions here run a stream until it has caught up with the files present
(``availableNow``) and return the result table; in production the same
queries run with a processing-time trigger.

Stateful steps keep state per key: per region and per slate for the
running counts, per selection id for deduplication.  The deduplication
state grows with the number of distinct selection ids; on a cluster run it
with the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollcount.functions.ballots import choice_class
from pollcount.functions.text import wall_clock
from pollcount.functions.voters import region_of
from pollcount.operators.joins import deal_out
from pollcount.operators.regions import LISTED, tag_listed
from pollcount.operators.scalars import attach_row
from pollcount.sources import fresh_dir, read_stream, read_table
from pollcount.sources.schemas import TABLES
from pollcount.streaming.sinks import BatchFolders, run_until_caught_up

_RUNNING_TURNOUT = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("cast", T.LongType()),
    T.StructField("last_at", T.TimestampNTZType()),
])


def _start(df: DataFrame, out_dir: str, name: str, handler, mode: str = "append"):
    return (df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .foreachBatch(handler)
            .trigger(availableNow=True)
            .start())


def running_turnout(voto_stream: DataFrame, uf: DataFrame) -> DataFrame:
    """Streaming counts of cast ballots and the latest casting time per listed region."""
    tagged = tag_listed(voto_stream.select("infoeleitor", "datavoto"), uf, region_of(F.col("infoeleitor")))
    return (tagged.groupBy(F.col(LISTED).alias("uf"))
            .agg(F.count(F.lit(1)).alias("cast"), F.max("datavoto").alias("last_at")))


def live_turnout_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a running count of cast ballots per listed region as ballots stream in.

    Each micro-batch appends the regions whose counts changed to a change
    table; the current result is the latest change per region.
    """
    out_dir = out_dir or fresh_dir(spark, "live-turnout")
    uf = read_table(spark, data_dir, "uf")
    changes = BatchFolders(f"{out_dir}/changes", _RUNNING_TURNOUT)
    counts = running_turnout(read_stream(spark, data_dir, "voto", max_files_per_trigger), uf)
    run_until_caught_up(_start(counts, out_dir, "live-turnout", changes.write, mode="update"))
    current = changes.latest(spark, ["uf"])
    return (uf.select("uf").join(current, "uf", "left")
            .select("uf", F.coalesce("cast", F.lit(0)).cast("long").alias("cast"), "last_at"))


_SLATE_VOTES = T.StructType([
    T.StructField("idchapa", T.LongType()),
    T.StructField("votes", T.LongType()),
])


def live_slate_tally_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running vote counts per slate from the selection stream.

    A replayed selection (same id for the same slate) counts once: seen
    (slate, selection id) pairs are kept in the stream's state across
    batches and restarts.  Slates not in the slate table get a NULL contest.
    """
    out_dir = out_dir or fresh_dir(spark, "live-slate-tally")
    selections = read_stream(spark, data_dir, "votoapuradoporchapa", max_files_per_trigger)
    counts = (selections.where(F.col("id").isNotNull() & F.col("idchapa").isNotNull())
              .dropDuplicates(["idchapa", "id"])
              .groupBy("idchapa").agg(F.count(F.lit(1)).alias("votes")))
    changes = BatchFolders(f"{out_dir}/changes", _SLATE_VOTES)
    run_until_caught_up(_start(counts, out_dir, "live-slate-tally", changes.write, mode="update"))
    slates = read_table(spark, data_dir, "chapa").select(F.col("id").alias("idchapa"), "diretorio")
    return changes.latest(spark, ["idchapa"]).join(slates, "idchapa", "left").select("idchapa", "diretorio", "votes")


_WINDOW_TURNOUT = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("cast", T.LongType()),
])


def windowed_turnout_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            lateness: str = "1 hour", window: str = "15 minutes", stray_days: int = 1,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Cast ballots per listed region in event-time windows of casting time.

    Every batch writes the windows it changed, so the last windows of the
    election are there without a later ballot to close them.  A window is
    closed, and its state forgotten, once the latest casting time seen minus
    ``lateness`` passes its end; ballots arriving later than that are dropped.
    Times more than ``stray_days`` outside the polling window are clock faults:
    they go to the table ``strays`` in ``out_dir``, with ballots that have no
    time, so that none of them closes windows for the others.
    Columns: ``uf, window_start, window_end, cast``.
    """
    out_dir = out_dir or fresh_dir(spark, "windowed-turnout")
    uf = read_table(spark, data_dir, "uf")
    polls = read_table(spark, data_dir, "parametro_eleicao").agg(F.min("datainicioeleicao").alias("a"), F.max("datafimeleicao").alias("b")).first()
    margin = dt.timedelta(days=stray_days)
    usable = F.col("datavoto").isNotNull()
    if polls.a is not None and polls.b is not None:
        usable = usable & F.col("datavoto").between(wall_clock(polls.a - margin), wall_clock(polls.b + margin))
    strays = BatchFolders(f"{out_dir}/strays", TABLES["voto"])
    run_until_caught_up(_start(read_stream(spark, data_dir, "voto", max_files_per_trigger).where(~usable), out_dir, "stray-ballots", strays.write))
    ballots = read_stream(spark, data_dir, "voto", max_files_per_trigger).where(usable)
    ballots = ballots.withColumn("event_time", F.col("datavoto").cast("timestamp")).withWatermark("event_time", lateness)
    tagged = tag_listed(ballots, uf, region_of(F.col("infoeleitor")))
    counts = (tagged.groupBy(F.col(LISTED).alias("uf"), F.window("event_time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("cast"))
              .select("uf", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "cast"))
    changes = BatchFolders(f"{out_dir}/windows", _WINDOW_TURNOUT)
    run_until_caught_up(_start(counts, out_dir, "windowed-turnout", changes.write, mode="update"))
    return changes.latest(spark, ["uf", "window_start", "window_end"])


def _windows(parametro_eleicao: DataFrame) -> DataFrame:
    return parametro_eleicao.select("datainicioeleicao", "datafimeleicao")


def classify_cast_ballots(batch: DataFrame, parametro_eleicao: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cast ballots into (accepted, quarantined with a reason).

    A ballot is accepted when its time lies in some polling window (both
    ends included).  Others are quarantined as 'no_time' (NULL time),
    'early' (before the earliest opening) or 'late'.
    """
    inside = ((F.col("datavoto") >= F.col("datainicioeleicao"))
              & (F.col("datavoto") <= F.col("datafimeleicao")))
    accepted = batch.join(_windows(parametro_eleicao), inside, "left_semi")
    outside = batch.join(_windows(parametro_eleicao), inside, "left_anti")
    first_open = parametro_eleicao.agg(F.min("datainicioeleicao").alias("_open"))
    reason = (F.when(F.col("datavoto").isNull(), F.lit("no_time"))
              .when(F.col("datavoto") < F.col("_open"), F.lit("early"))
              .otherwise(F.lit("late")))
    quarantined = attach_row(outside, first_open).select("id", "infoeleitor", "datavoto", reason.alias("reason"))
    return accepted, quarantined


_VOTO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("infoeleitor", T.StringType()),
    T.StructField("datavoto", T.TimestampNTZType()),
])
_QUARANTINED_VOTO = T.StructType(_VOTO.fields + [T.StructField("reason", T.StringType())])


def late_ballot_quarantine_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed cast ballots outside the polling window (or without a
    time) to a quarantine table and the rest to an accepted table.

    Returns the quarantine after the stream has caught up.
    """
    out_dir = out_dir or fresh_dir(spark, "ballot-quarantine")
    settings = read_table(spark, data_dir, "parametro_eleicao")
    accepted_table = BatchFolders(f"{out_dir}/accepted", _VOTO)
    quarantine_table = BatchFolders(f"{out_dir}/quarantine", _QUARANTINED_VOTO)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, quarantined = classify_cast_ballots(batch, settings)
        accepted_table.write(accepted, batch_id)
        quarantine_table.write(quarantined, batch_id)
        batch.unpersist()

    stream = read_stream(spark, data_dir, "voto", max_files_per_trigger)
    run_until_caught_up(_start(stream, out_dir, "ballot-quarantine", route))
    return quarantine_table.rows(spark)


_VOTOAPURADO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("eleicao", T.IntegerType()),
    T.StructField("voto", T.StringType()),
    T.StructField("infoeleitor", T.StringType()),
])

# Constituency codes a counted ballot may carry.
CONSTITUENCIES = (0, 1)


def counted_ballot_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest streamed counted ballots into a ballot table, quarantining rows
    without a payload or with an unknown constituency.

    Returns the ballot table after the stream has caught up.
    """
    out_dir = out_dir or fresh_dir(spark, "ballot-ingest")
    ballots = BatchFolders(f"{out_dir}/ballots", _VOTOAPURADO)
    quarantine = BatchFolders(f"{out_dir}/quarantine", _VOTOAPURADO)
    ok = F.col("voto").isNotNull() & F.col("eleicao").isNotNull() & F.col("eleicao").isin(*CONSTITUENCIES)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_ok", F.coalesce(ok, F.lit(False))).persist()
        ballots.write(batch.where(F.col("_ok")), batch_id)
        quarantine.write(batch.where(~F.col("_ok")), batch_id)
        batch.unpersist()

    stream = read_stream(spark, data_dir, "votoapurado", max_files_per_trigger)
    run_until_caught_up(_start(stream, out_dir, "ballot-ingest", ingest))
    return ballots.rows(spark)


_SELECTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idchapa", T.LongType()),
    T.StructField("idvoto", T.LongType()),
])


# Batches of up to so many selections are grouped where they are read: any task can hold them.
SMALL_BATCH = 1_000_000


def first_new_selections(batch: DataFrame, seen_ids: DataFrame, common_ids: Sequence[int] | None = None) -> DataFrame:
    """Rows of a batch to keep: for each id not seen before, its first row in
    arrival order; rows with a NULL id pass through.

    ``batch`` carries the arrival order in ``_order`` (a struct that sorts
    by file time, file name and row position).  ``common_ids`` are given for
    a large batch.  Its other ids are nearly unique, so their rows are dealt
    out before they are grouped; those of common ids would all go to one task.
    """
    def first(rows: DataFrame) -> DataFrame:
        found = (rows.groupBy("id").agg(F.min_by(F.struct("idchapa", "idvoto"), F.col("_order")).alias("_row"))
                 .select("id", "_row.idchapa", "_row.idvoto"))
        return found.join(seen_ids, "id", "left_anti")

    keyed = batch.where(F.col("id").isNotNull())
    if common_ids is None:
        fresh = first(keyed)
    else:
        is_common = F.col("id").isin(*common_ids)
        fresh = first(deal_out(keyed.where(~is_common), "id"))
        if common_ids:
            fresh = fresh.unionByName(first(keyed.where(is_common)))
    return fresh.unionByName(batch.where(F.col("id").isNull()).select("id", "idchapa", "idvoto"))


def selection_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop replayed selection rows from the selection stream, keeping the
    first row of each selection id in arrival order.

    The output table is append-only and doubles as the memory of seen ids:
    each batch is checked against the ids written by earlier batches, so
    restarts and replays keep one row per id.  The check reads only stored
    ids within the batch's id range; with ids that grow over time, Parquet
    statistics let the scan skip the files of earlier ranges.  A batch is read
    from its files again for each step: kept in memory with the place of every
    row, it would be many times their size.
    """
    out_dir = out_dir or fresh_dir(spark, "selection-dedup")
    table = BatchFolders(f"{out_dir}/selections", _SELECTION)
    stream = read_stream(spark, data_dir, "votoapuradoporchapa", max_files_per_trigger)
    ordered = stream.withColumn("_order", F.struct(F.col("_metadata.file_modification_time"),
                                                   F.col("_metadata.file_path"),
                                                   F.col("_metadata.row_index")))

    def dedup(batch: DataFrame, batch_id: int) -> None:
        # Common are ids on more than about one row in a thousand, at most 100 of them.
        low, high, rows, common = batch.agg(F.min("id"), F.max("id"), F.count("id"), F.expr("approx_top_k(id, 100, 1000).item")).first()
        seen = table.read(spark, before=batch_id).where(F.col("id").isNotNull()).select("id")
        if low is not None:
            # Only ids in the batch's range can match; the range is pushed into
            # the Parquet scan, so files of earlier id ranges are skipped.
            seen = seen.where(F.col("id").between(low, high))
        common_ids = [i for i in common if i is not None] if rows > SMALL_BATCH else None
        table.write(first_new_selections(batch, seen, common_ids), batch_id)

    run_until_caught_up(_start(ordered, out_dir, "selection-dedup", dedup))
    return table.rows(spark)


_OPEN_BALLOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("infoeleitor", T.StringType()),
    T.StructField("datavoto", T.TimestampNTZType()),
    T.StructField("counted_at", T.TimestampNTZType()),
])


def still_open(events: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Ballots not known to have been counted in time, each with its earliest counting time so far.

    ``events`` has the same columns: what was open before, and new rows of either table.
    Log rows whose ballot hasn't arrived wait here too.
    """
    merged = events.groupBy("id").agg(F.max("infoeleitor").alias("infoeleitor"), F.max("datavoto").alias("datavoto"), F.min("counted_at").alias("counted_at"))
    in_time = F.col("counted_at") <= F.col("datavoto") + F.lit(limit)
    return merged.where(~F.coalesce(in_time, F.lit(False)))


def overdue_ballots_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           limit: dt.timedelta = dt.timedelta(hours=2), max_files_per_trigger: int | None = None) -> DataFrame:
    """Cast ballots that were not counted within ``limit``: id, infoeleitor, datavoto, due.

    Cast and counted ballots arrive as two streams, in any order.  Each batch merges its
    rows with the ballots still open and writes those that remain, so what is kept and
    read again grows with the backlog and not with the election.  Ballots cast last count
    as overdue until the log says otherwise.
    """
    out_dir = out_dir or fresh_dir(spark, "overdue-ballots")
    table = BatchFolders(f"{out_dir}/open-ballots", _OPEN_BALLOTS)
    none = F.lit(None).cast("timestamp_ntz")
    cast = (read_stream(spark, data_dir, "voto", max_files_per_trigger).where(F.col("datavoto").isNotNull())
            .select("id", "infoeleitor", "datavoto", none.alias("counted_at")))
    counted = (read_stream(spark, data_dir, "apuracao", max_files_per_trigger).where(F.col("idcedula").isNotNull() & F.col("dataapuracao").isNotNull())
               .select(F.col("idcedula").alias("id"), F.lit(None).cast("string").alias("infoeleitor"), none.alias("datavoto"), F.col("dataapuracao").alias("counted_at")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(still_open(table.version(spark, before=batch_id).unionByName(batch), limit), batch_id)

    run_until_caught_up(_start(cast.unionByName(counted), out_dir, "overdue-ballots", merge))
    return (table.version(spark).where(F.col("datavoto").isNotNull())
            .select("id", "infoeleitor", "datavoto", (F.col("datavoto") + F.lit(limit)).alias("due")))


_REGION_COUNTS = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("cast", T.LongType()),
    T.StructField("chapa1", T.LongType()),
    T.StructField("chapa2", T.LongType()),
    T.StructField("branco", T.LongType()),
    T.StructField("nulo", T.LongType()),
])
_COUNTS = ["cast", "chapa1", "chapa2", "branco", "nulo"]


def apply_ballot_batch(stored: DataFrame, batch: DataFrame, uf: DataFrame) -> DataFrame:
    """Stored per-region counts plus the counts of one batch of ballots.

    ``batch`` rows carry ``infoeleitor``, ``cast`` (1 for a cast ballot) and
    ``choice`` (the class of a counted ballot, NULL otherwise).
    """
    delta = (tag_listed(batch, uf, region_of(F.col("infoeleitor")))
             .groupBy(F.col(LISTED).alias("uf"))
             .agg(F.sum("cast").alias("cast"),
                  *[F.count_if(F.col("choice") == c).alias(c) for c in _COUNTS[1:]]))
    both = stored.select("uf", *_COUNTS).unionByName(delta.select("uf", *_COUNTS))
    totals = both.groupBy("uf").agg(*[F.sum(c).cast("long").alias(c) for c in _COUNTS])
    return (uf.select("uf").join(totals, "uf", "left")
            .select("uf", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS]))


def regional_results_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-region cast and choice counts current as ballots arrive in batches.

    Cast and counted ballots stream in together.  Each micro-batch adds its
    counts to the stored counts and writes a new version of the count
    table, named by the batch; a replayed batch rewrites its own version
    from the one before, so no batch is applied twice.  Returns the latest
    version.
    """
    out_dir = out_dir or fresh_dir(spark, "regional-counts")
    uf = read_table(spark, data_dir, "uf")
    versions = BatchFolders(f"{out_dir}/counts", _REGION_COUNTS)
    cast = (read_stream(spark, data_dir, "voto", max_files_per_trigger)
            .select("infoeleitor", F.lit(1).alias("cast"), F.lit(None).cast("string").alias("choice")))
    counted = (read_stream(spark, data_dir, "votoapurado", max_files_per_trigger)
               .select("infoeleitor", F.lit(0).alias("cast"), choice_class(F.col("voto")).alias("choice")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions.write(apply_ballot_batch(versions.version(spark, before=batch_id), batch, uf), batch_id)

    run_until_caught_up(_start(cast.unionByName(counted), out_dir, "regional-counts", apply))
    return (uf.select("uf").join(versions.version(spark), "uf", "left")
            .select("uf", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS]))
