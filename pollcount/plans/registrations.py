"""Slate registrations and their registered candidates.

``inscricao`` holds slate registrations (with a JSON ``regional``) and
``inscrito`` the candidates of each registration (with a JSON list of
document links: photo, identity document, CV).  These results list the
candidates, find gaps and orphans, and spot the same person entered more
than once.  Names are compared through ``name_key`` (trimmed, single
spaced, upper-cased; accents kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcount.functions.members import CV, PHOTO, documents_array, element_field, object_field
from pollcount.functions.text import capitals, name_key, plain_name_key
from pollcount.operators.components import connected_components
from pollcount.operators.joins import left_join


def _photo(doc):
    return element_field(doc, PHOTO, "url")


def _cv(doc):
    return element_field(doc, CV, "url")


def candidate_roster(inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Registered candidates with regional, upper-cased name, role, photo and CV links.

    Rows are deduplicated on (registration, raw name, role, role order,
    photo, CV, regional) and sorted by registration id, then role order
    with NULLs last.  Names differing only in case stay separate rows.
    """
    registrations = inscricao.select(F.col("id").alias("inscricaoid"),
                                     object_field(F.col("regional"), "name").alias("diretorio"))
    docs = F.col("documentos")
    candidates = inscrito.select("inscricaoid", "nome", "cargo_nome", "cargo_ordem",
                                 _photo(docs).alias("foto"), _cv(docs).alias("curriculo"))
    rows = candidates.join(registrations, "inscricaoid").distinct()
    return (rows.orderBy(F.asc("inscricaoid"), F.asc_nulls_last("cargo_ordem"))
            .select("diretorio", capitals(F.col("nome")).alias("candidato"), "cargo_nome", "cargo_ordem",
                    "foto", "curriculo"))


def candidate_document_links(inscrito: DataFrame) -> DataFrame:
    """One row per document link of each registered candidate (``id, position, url``)."""
    exploded = inscrito.select("id", F.posexplode(documents_array(F.col("documentos"))).alias("position", "d"))
    return exploded.select("id", F.col("position").cast("int"), F.col("d.url").alias("url"))


def roster_document_gaps(inscrito: DataFrame) -> DataFrame:
    """Registered candidates missing a photo or a CV link."""
    docs = F.col("documentos")
    flagged = inscrito.select("id", "inscricaoid", "nome",
                              _photo(docs).isNull().alias("missing_photo"),
                              _cv(docs).isNull().alias("missing_cv"))
    return flagged.where(F.col("missing_photo") | F.col("missing_cv"))


def registrations_without_candidates(inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Slate registrations that no registered candidate points to."""
    pointed = inscrito.select(F.col("inscricaoid").alias("id"))
    return inscricao.select("id", "nome", "regional").join(pointed, "id", "left_anti")


def orphan_candidates(inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Registered candidates whose registration does not exist (or is NULL)."""
    cols = ["id", "inscricaoid", "nome", "cargo_nome"]
    known = inscricao.select(F.col("id").alias("inscricaoid"))
    dangling = inscrito.where(F.col("inscricaoid").isNotNull()).select(*cols).join(known, "inscricaoid", "left_anti")
    return dangling.select(*cols).unionByName(inscrito.where(F.col("inscricaoid").isNull()).select(*cols))


def candidate_name_variants(inscrito: DataFrame) -> DataFrame:
    """Candidates entered more than once in one registration under names that
    differ only in case or spacing."""
    named = inscrito.where(F.col("nome").isNotNull() & F.col("inscricaoid").isNotNull())
    spellings = (named.groupBy("inscricaoid", name_key(F.col("nome")).alias("name_key"), "nome")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy("inscricaoid", "name_key")
            .agg(F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("spellings"))
            .where(F.col("entries") >= 2))


def candidate_on_multiple_slates(inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Candidate names found on two or more existing slate registrations."""
    known = inscricao.select(F.col("id").alias("inscricaoid"))
    named = inscrito.where(F.col("nome").isNotNull()).join(known, "inscricaoid", "left_semi")
    per_slate = (named.groupBy(name_key(F.col("nome")).alias("name_key"), "inscricaoid")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_slate.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("registrations"), F.sum("n").cast("long").alias("entries"))
            .where(F.col("registrations") >= 2))


def registration_summary_by_regional(inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Per regional name: registrations, their candidates, and candidates with a CV link."""
    regs = inscricao.select("id", object_field(F.col("regional"), "name").alias("regional_name"))
    per_reg = (inscrito.select(F.col("inscricaoid").alias("id"),
                               _cv(F.col("documentos")).isNotNull().alias("has_cv"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("candidates"),
                                  F.count_if(F.col("has_cv")).alias("with_cv")))
    joined = regs.join(per_reg, "id", "left")
    return (joined.groupBy("regional_name")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.coalesce(F.sum("candidates"), F.lit(0)).cast("long").alias("candidates"),
                 F.coalesce(F.sum("with_cv"), F.lit(0)).cast("long").alias("with_cv")))


def staged_registered_match(conferir: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Staged candidate names matched to registered names, ignoring case and spacing."""
    staged = (conferir.where(F.col("nome_do_candidato").isNotNull())
              .groupBy(name_key(F.col("nome_do_candidato")).alias("name_key"))
              .agg(F.count(F.lit(1)).alias("staged")))
    registered = (inscrito.where(F.col("nome").isNotNull())
                  .groupBy(name_key(F.col("nome")).alias("name_key"))
                  .agg(F.count(F.lit(1)).alias("registered")))
    return (staged.join(registered, "name_key", "left")
            .select("name_key", "staged", F.coalesce("registered", F.lit(0)).cast("long").alias("registered")))


def staged_candidate_photos(staged: DataFrame, inscricao: DataFrame, inscrito: DataFrame) -> DataFrame:
    """Every staged row with the photo and CV link of its registered candidate.

    Candidates are the same if their names and those of their slates agree but for
    accents, case and spacing; blank names match nothing.  ``registered`` counts the
    matching registered rows; each link comes from the latest of them that has one.
    Registered rows are combined per pair of names first, so a name entered many times
    meets the staged rows once.
    """
    slates = inscricao.select(F.col("id").alias("inscricaoid"), plain_name_key(F.col("nome")).alias("_slate"))
    docs = inscrito.select("id", "inscricaoid", plain_name_key(F.col("nome")).alias("_name"), _photo(F.col("documentos")).alias("url"), _cv(F.col("documentos")).alias("cv"))
    latest = lambda link: F.max_by(link, F.when(F.col(link).isNotNull(), F.col("id")))
    registered = (docs.where(F.col("_name").isNotNull()).join(slates.where(F.col("_slate").isNotNull()), "inscricaoid")
                  .groupBy("_name", "_slate").agg(F.count(F.lit(1)).alias("registered"), latest("url").alias("foto"), latest("cv").alias("curriculo")))
    keyed = staged.withColumns({"_name": plain_name_key(F.col("nome_do_candidato")), "_slate": plain_name_key(F.col("nome_da_chapa"))})
    return left_join(keyed, registered, ["_name", "_slate"]).select(
        *staged.columns, F.coalesce("registered", F.lit(0)).cast("long").alias("registered"), "foto", "curriculo")


def candidate_identity_clusters(inscrito: DataFrame) -> DataFrame:
    """Registered candidate rows linked by normalised name or shared photo link.

    Clusters are connected components, taken transitively; ``cluster_id`` is
    the smallest row id of the cluster and ``cluster_size`` its row count.
    """
    nodes = inscrito.select(F.col("id").alias("node"), "nome", "documentos")
    by_name = nodes.where(F.col("nome").isNotNull()).select(
        "node", F.concat(F.lit("n:"), name_key(F.col("nome"))).alias("key"))
    by_photo = (nodes.select("node", _photo(F.col("documentos")).alias("url"))
                .where(F.col("url").isNotNull())
                .select("node", F.concat(F.lit("p:"), F.col("url")).alias("key")))
    labels = connected_components(by_name.unionByName(by_photo))
    every = (inscrito.select(F.col("id").alias("node"))
             .join(labels, "node", "left")
             .select(F.col("node").alias("id"), F.coalesce("component", "node").alias("cluster_id")))
    sizes = every.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return every.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
