"""Entry points: one function per report, taking ``(spark, data_dir)``.

Each function reads the election tables under ``data_dir`` (one Parquet
file or folder per table, or ``catalog:<database>`` for the tables saved
by ``pollcount.sources.layout.save_bucketed_tables``) and returns the
report as a DataFrame; nothing runs until an action is called.  Jobs that write (table loads, exports,
streams) write under a new folder of the shared working folder
(``spark.checkpoint.dir``) unless a target is given, and return what they
wrote, read back.

Run one from the command line with::

    python -m pollcount.jobs regional_results /data/election
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from pollcount.operators.lineage import cut_lineage
from pollcount.plans import audit, counting, integrity, regional, registrations, release, slates, tally, timeline
from pollcount.sources import ElectionTables, fresh_dir, read_version, save_new_table, save_version, write_new_files
from pollcount.sources.layout import CatalogTables
from pollcount.streaming.live import (
    counted_ballot_ingest_stream,
    late_ballot_quarantine_stream,
    live_slate_tally_stream,
    live_turnout_stream,
    overdue_ballots_stream,
    regional_results_incremental,
    selection_dedup_stream,
    windowed_turnout_stream,
)

__all__ = [
    "counted_ballot_ingest_stream", "late_ballot_quarantine_stream", "live_slate_tally_stream",
    "live_turnout_stream", "overdue_ballots_stream", "regional_results_incremental", "selection_dedup_stream",
    "windowed_turnout_stream",
]

# Photo link given to every member of an imported slate when none is passed.
DEFAULT_PHOTO = "sem-foto.png"


# Columns of the bad selections that ``vote_table_build`` sets apart.
QUARANTINE = "id long, idvoto long, idchapa long, reasons array<string>"

# Prefix of a ``data_dir`` naming a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"


def _t(spark: SparkSession, data_dir: str) -> ElectionTables | CatalogTables:
    if data_dir.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, data_dir[len(CATALOG_PREFIX):])
    return ElectionTables(spark, data_dir)


# Regional turnout and results

def eligible_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.eligible_by_region(t.uf, t.eleitor)


def cast_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.cast_by_region(t.uf, t.voto)


def choices_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.choices_by_region(t.uf, t.votoapurado)


def electorate_totals(spark, data_dir):
    return regional.electorate_totals(_t(spark, data_dir).eleitor)


def national_vote_shares(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.national_vote_shares(t.uf, t.eleitor, t.votoapurado)


def regional_turnout(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.regional_turnout(t.uf, t.eleitor, t.voto)


def election_period(spark, data_dir):
    return regional.election_period(_t(spark, data_dir).parametro_eleicao)


def regional_results(spark, data_dir, as_of: dt.datetime | None = None):
    t = _t(spark, data_dir)
    return regional.regional_results(t.uf, t.eleitor, t.voto, t.votoapurado, t.parametro_eleicao, as_of)


def abstention_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.abstention_by_region(t.uf, t.eleitor)


def barred_voters_by_region(spark, data_dir):
    return regional.barred_voters_by_region(_t(spark, data_dir).eleitor)


def blank_void_rates_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.blank_void_rates_by_region(t.uf, t.votoapurado)


def counting_gap_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.counting_gap_by_region(t.uf, t.voto, t.votoapurado)


def turnout_by_segment_and_region(spark, data_dir):
    t = _t(spark, data_dir)
    return regional.turnout_by_segment_and_region(t.uf, t.eleitor, t.voto)


# Tallies and winners

def tally_by_constituency(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.tally_by_constituency(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def tally_crosstab(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.tally_crosstab(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def contest_winners(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.contest_winners(t.votoapuradoporchapa, t.chapa)


def constituency_winners(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.constituency_winners(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def best_remaining_slate(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.best_remaining_slate(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def seat_winner(spark, data_dir, constituency: int = 0, contest: int = 0):
    t = _t(spark, data_dir)
    return tally.seat_winner(t.votoapuradoporchapa, t.votoapurado, t.chapa, constituency, contest)


def council_winners(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.council_winners(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def five_seat_winners(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.five_seat_winners(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def slate_holders(spark, data_dir):
    return tally.slate_holders(_t(spark, data_dir).chapa)


def slate_member_rows(spark, data_dir):
    return tally.slate_member_rows(_t(spark, data_dir).chapa)


def full_slate_tally(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.full_slate_tally(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def slate_rank_by_contest(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.slate_rank_by_contest(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def winning_margin(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.winning_margin(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def regional_slate_tally(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.regional_slate_tally(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def regional_winner_map(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.regional_winner_map(t.uf, t.votoapuradoporchapa, t.votoapurado, t.chapa)


def contest_participation(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.contest_participation(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def sample_audit_tally(spark, data_dir, fraction: float = 0.05, seed: int = 2026):
    t = _t(spark, data_dir)
    return tally.sample_audit_tally(t.votoapuradoporchapa, t.votoapurado, t.chapa, fraction, seed)


def regional_constituency_shares(spark, data_dir):
    t = _t(spark, data_dir)
    return tally.regional_constituency_shares(t.uf, t.votoapuradoporchapa, t.votoapurado, t.chapa)


# Audits of the roll, the ballots and the selections

def voter_info_audit(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.voter_info_audit(t.eleitor, t.uf)


def voter_info_fields(spark, data_dir):
    return integrity.voter_info_fields(_t(spark, data_dir).eleitor)


def ballot_choice_class(spark, data_dir):
    return integrity.ballot_choice_class(_t(spark, data_dir).votoapurado)


def ballot_payload_audit(spark, data_dir):
    return integrity.ballot_payload_audit(_t(spark, data_dir).votoapurado)


def orphan_selections(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.orphan_selections(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def repeated_selection_rows(spark, data_dir):
    return integrity.repeated_selection_rows(_t(spark, data_dir).votoapuradoporchapa)


def selections_dedup(spark, data_dir, target: str | None = None):
    """Write the deduplicated selections as the new version of the table at ``target`` and read them back."""
    rows = integrity.selections_dedup(_t(spark, data_dir).votoapuradoporchapa)
    return save_version(rows, target or fresh_dir(spark, "selections-dedup"))


def overvoted_ballots(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.overvoted_ballots(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def double_votes(spark, data_dir):
    return integrity.double_votes(_t(spark, data_dir).voto)


def cast_without_voter(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.cast_without_voter(t.voto, t.eleitor)


def late_ballots(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.late_ballots(t.voto, t.parametro_eleicao)


def voted_flag_reconciliation(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.voted_flag_reconciliation(t.uf, t.eleitor, t.voto)


def voter_flag_merge(spark, data_dir, target: str | None = None):
    """Write the merged voter roll as the new version of the table at ``target`` and read it back."""
    t = _t(spark, data_dir)
    return save_version(integrity.voter_flag_merge(t.eleitor, t.voto), target or fresh_dir(spark, "voter-roll"))


def segment_turnout(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.segment_turnout(t.eleitor, t.voto)


def repeated_ballot_receipts(spark, data_dir):
    return integrity.repeated_ballot_receipts(_t(spark, data_dir).votoapurado)


def voter_roll_partitioned_export(spark, data_dir, target: str | None = None):
    """Export the roll to one folder per region text and count what each folder received."""
    from pollcount.plans.exports import export_voter_roll
    target = target or fresh_dir(spark, "voter-roll-by-region")
    return export_voter_roll(_t(spark, data_dir).eleitor, target)


# Registrations and candidates

def candidate_roster(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.candidate_roster(t.inscricao, t.inscrito)


def candidate_document_links(spark, data_dir):
    return registrations.candidate_document_links(_t(spark, data_dir).inscrito)


def roster_document_gaps(spark, data_dir):
    return registrations.roster_document_gaps(_t(spark, data_dir).inscrito)


def registrations_without_candidates(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.registrations_without_candidates(t.inscricao, t.inscrito)


def orphan_candidates(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.orphan_candidates(t.inscricao, t.inscrito)


def candidate_name_variants(spark, data_dir):
    return registrations.candidate_name_variants(_t(spark, data_dir).inscrito)


def candidate_on_multiple_slates(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.candidate_on_multiple_slates(t.inscricao, t.inscrito)


def registration_summary_by_regional(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.registration_summary_by_regional(t.inscricao, t.inscrito)


def staged_registered_match(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.staged_registered_match(t.conferir, t.inscrito)


def candidate_identity_clusters(spark, data_dir):
    return registrations.candidate_identity_clusters(_t(spark, data_dir).inscrito)


def fuzzy_candidate_match(spark, data_dir):
    from pollcount.plans.matching import fuzzy_candidate_match as match
    t = _t(spark, data_dir)
    return match(t.conferir, t.inscrito)


# Staged slates

def _save_prepared(spark, prepared: DataFrame, database: str | None) -> DataFrame:
    """Save prepared slates as the new table ``conferir_tratada``; without a database, in one made for this run."""
    if database is None:
        location = fresh_dir(spark, "slate-import")
        database = "pollcount_" + location.rsplit("-", 1)[-1]
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    name = f"{database}.conferir_tratada"
    save_new_table(prepared, name)
    return spark.table(name)


def slate_import(spark, data_dir, photo: str = DEFAULT_PHOTO, database: str | None = None):
    """Save the prepared slates as the new table ``conferir_tratada`` and read it back.

    Fails without writing if the table already exists in ``database``.
    Without a database, a new one is created for this run in the shared
    working folder.
    """
    return _save_prepared(spark, slates.slate_import(_t(spark, data_dir).conferir, photo), database)


def slate_import_ordered(spark, data_dir, photo: str = DEFAULT_PHOTO, database: str | None = None):
    """As ``slate_import``, with the slates numbered as in the earlier slate table."""
    t = _t(spark, data_dir)
    return _save_prepared(spark, slates.slate_import_ordered(t.conferir, t.chapa_anterior, photo), database)


def slate_import_diff(spark, data_dir):
    t = _t(spark, data_dir)
    return slates.slate_import_diff(t.conferir, t.chapa_anterior)


def counting_progress(spark, data_dir):
    t = _t(spark, data_dir)
    return counting.counting_progress(t.uf, t.voto, t.apuracao)


def recount_comparison(spark, data_dir, target: str | None = None):
    """Write every differing pair of ballot and slate to ``target`` (a new folder) and return the counts."""
    t = _t(spark, data_dir)
    compared = counting.compared_pairs(t.votoapuradoporchapa, t.recontagem, t.votoapurado, t.chapa)
    counts = cut_lineage(counting.pair_counts(compared))
    write_new_files(counting.differing_pairs(counts), target or fresh_dir(spark, "recount-differences"))
    return counting.recount_comparison(counts)


def public_results_release(spark, data_dir, k: int = release.SECRET_BELOW):
    t = _t(spark, data_dir)
    return release.public_results_release(t.votoapuradoporchapa, t.votoapurado, t.chapa, k)


def results_cube(spark, data_dir):
    t = _t(spark, data_dir)
    return release.results_cube(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def anonymous_ballot_records(spark, data_dir, target: str | None = None):
    """Write the records in an order that tells nothing about voters, and read them back."""
    t = _t(spark, data_dir)
    return save_version(release.anonymous_ballot_records(t.votoapuradoporchapa, t.votoapurado, t.uf), target or fresh_dir(spark, "ballot-records"))


def slate_combinations(spark, data_dir):
    t = _t(spark, data_dir)
    return release.slate_combinations(t.votoapuradoporchapa, t.votoapurado, t.chapa)


def disputed_ballot_impact(spark, data_dir):
    t = _t(spark, data_dir)
    return integrity.disputed_ballot_impact(t.votoapuradoporchapa, t.votoapurado, t.chapa, t.eleitor)


def vote_table_build(spark, data_dir, target: str | None = None):
    """Write the clean vote table and the quarantine of bad selections under ``target``; return the votes.

    Selections are judged once for both tables.  A rerun replaces both by new versions.
    """
    t = _t(spark, data_dir)
    target = target or fresh_dir(spark, "vote-table")
    judged = cut_lineage(integrity.judged_selections(t.votoapuradoporchapa, t.votoapurado, t.chapa))
    save_version(judged.where("size(reasons) > 0").select("id", "idvoto", "idchapa", "reasons"), f"{target}/quarantine")
    return save_version(judged.where("size(reasons) = 0").drop("reasons"), f"{target}/votes")


def staged_candidate_photos(spark, data_dir):
    t = _t(spark, data_dir)
    return registrations.staged_candidate_photos(t.conferir_inscrito, t.inscricao, t.inscrito)


def risk_limiting_audit(spark, data_dir, target: str | None = None, risk_limit: float = 0.05, seed: int = 1):
    """Write the ballots drawn for each seat, in the order of drawing, and return the outcome of the audit."""
    t = _t(spark, data_dir)
    rows, drawn = audit.risk_limiting_audit(t.votoapuradoporchapa, t.recontagem, t.votoapurado, t.chapa, risk_limit, seed)
    save_version(drawn, target or fresh_dir(spark, "drawn-ballots"))
    return rows


def staged_slate_checks(spark, data_dir):
    return slates.staged_slate_checks(_t(spark, data_dir).conferir)


def staged_rows_validation(spark, data_dir, target: str | None = None):
    """Write flagged staged rows to a quarantine folder and the rest to an
    accepted folder under ``target``; return the quarantine."""
    judged = cut_lineage(slates.judged_rows(_t(spark, data_dir).conferir))
    target = target or fresh_dir(spark, "staged-rows")
    write_new_files(slates.staged_rows_validation(judged), f"{target}/quarantine")
    write_new_files(slates.staged_rows_accepted(judged), f"{target}/accepted")
    return spark.read.parquet(f"{target}/quarantine")


def slate_table_load(spark, data_dir, target: str | None = None):
    """Write the slate table merged with the staged slates to ``target`` and read it back; a rerun replaces it by a new version."""
    t = _t(spark, data_dir)
    return save_version(slates.slate_table_load(t.chapa, t.conferir), target or fresh_dir(spark, "slate-table"))


# Turnout over time

def hourly_turnout(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.hourly_turnout(t.uf, t.voto)


def cumulative_turnout(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.cumulative_turnout(t.voto, t.eleitor)


def peak_voting_hours(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.peak_voting_hours(t.uf, t.voto)


def approx_voting_time_quantiles(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.approx_voting_time_quantiles(t.uf, t.voto)


def approx_distinct_voters_by_region(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.approx_distinct_voters_by_region(t.uf, t.voto)


def polling_gaps(spark, data_dir, minutes: int = 60):
    t = _t(spark, data_dir)
    return timeline.polling_gaps(t.uf, t.voto, t.parametro_eleicao, minutes)


def turnout_forecast(spark, data_dir, cutoff: dt.datetime | None = None):
    t = _t(spark, data_dir)
    return timeline.turnout_forecast(t.uf, t.eleitor, t.voto, t.parametro_eleicao, cutoff)


def voting_burst_anomalies(spark, data_dir):
    t = _t(spark, data_dir)
    return timeline.voting_burst_anomalies(t.uf, t.voto)


def main(argv: list[str]) -> None:
    """``python -m pollcount.jobs <report> <data_dir> [output_dir]``: show or save a report."""
    if len(argv) < 2:
        raise SystemExit("usage: python -m pollcount.jobs <report> <data_dir> [output_dir]")
    name, data_dir = argv[0], argv[1]
    job = globals().get(name)
    if job is None or name.startswith("_") or name == "main":
        raise SystemExit(f"unknown report {name!r}")
    spark = SparkSession.builder.appName(f"pollcount {name}").getOrCreate()
    df: DataFrame = job(spark, data_dir)
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
