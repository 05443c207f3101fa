"""Staged slates: checks, import into prepared slates, and loading into the slate table.

``conferir`` holds candidates staged from a spreadsheet: contest code,
slate name, position, candidate name and role.  A prepared slate is one
group of exact (contest, slate name) with its members as a JSON array and a
number within the contest.

Members are counted per exact staged row before they are collected, so a
slate whose rows are copied many times collects one entry per distinct
member, never one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcount.functions.members import members_array
from pollcount.operators.ranking import number_rows
from pollcount.operators.scalars import attach_row

GROUP = ["codigo", "nome_da_chapa"]
STAGED = ["codigo", "nome_da_chapa", "ordem", "nome_do_candidato", "cargo"]

# Row problems of staged candidates.
STAGED_PROBLEMS = ("no_contest", "no_slate", "no_position", "no_candidate", "no_role",
                   "repeated", "position_clash")


def _member_array(member: Column) -> Column:
    """JSON array text of collected ``(m, n)`` pairs, each member ``n`` times.

    Members are ordered by position (NULLs last), then name and role, so
    element 0 is the first position.
    """
    entries = F.collect_list(F.struct(
        F.col("ordem").isNull().alias("_null_pos"), F.col("ordem").alias("_pos"),
        F.col("nome_do_candidato").alias("_name"), F.col("cargo").alias("_role"),
        member.alias("m"), F.col("n")))
    ordered = F.array_sort(entries)
    repeated = F.flatten(F.transform(ordered, lambda e: F.array_repeat(e["m"], e["n"].cast("int"))))
    return F.to_json(repeated, {"ignoreNullFields": "false"})


def _distinct_members(conferir: DataFrame) -> DataFrame:
    return conferir.groupBy(*STAGED).agg(F.count(F.lit(1)).alias("n"))


def _numbered(slates: DataFrame) -> DataFrame:
    """Number slates 1..n within each contest, ordered by slate name; only their keys are sorted."""
    numbers = number_rows(slates.select(*GROUP), ["codigo"], ["nome_da_chapa"], "numero")
    return _null_safe_join(slates, numbers, GROUP)


def _with_photo(conferir: DataFrame, photo: str) -> DataFrame:
    """One row per exact (contest, slate name) with its members as a JSON array."""
    member = F.struct(F.col("ordem").alias("index"), F.col("nome_do_candidato").alias("nome"),
                      F.col("cargo"), F.lit(photo).alias("foto"))
    return _distinct_members(conferir).groupBy(*GROUP).agg(_member_array(member).alias("participantes"))


def _prepared(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("codigo").alias("diretorio"), "nome_da_chapa", "participantes",
                           F.col("numero").alias("ordem"), "numero")


def slate_import(conferir: DataFrame, photo: str) -> DataFrame:
    """Prepared slates: one row per exact (contest, slate name).

    ``participantes`` is a JSON array with one object per staged row
    (repeated rows kept), with keys ``index`` (position), ``nome``, ``cargo``
    and ``foto`` (``photo`` for every member); NULLs are written as JSON
    null.  ``ordem`` and ``numero`` number the slates 1..n within each
    contest, by slate name.
    """
    return _prepared(_numbered(_with_photo(conferir, photo)))


def slate_import_ordered(conferir: DataFrame, order: DataFrame, photo: str) -> DataFrame:
    """Prepared slates as in ``slate_import``, numbered so that they match the ballot.

    ``order`` has ``diretorio``, ``nome`` and ``numero``.  Slates to which it
    gives a number come first, by the lowest one given, then the others; ties
    go by slate name, NULL last.  Names match exactly, NULLs included, and
    slates that are not staged are ignored.
    """
    given = (order.where(F.col("numero").isNotNull()).groupBy(F.col("diretorio").alias("codigo"), F.col("nome").alias("nome_da_chapa"))
             .agg(F.min("numero").alias("_given")))
    keys = _null_safe_join(conferir.select(*GROUP).distinct(), given, GROUP)
    keys = keys.select(*GROUP, F.col("_given").isNull().alias("_late"), "_given", F.col("nome_da_chapa").isNull().alias("_unnamed"))
    numbers = number_rows(keys, ["codigo"], ["_late", "_given", "_unnamed", "nome_da_chapa"], "numero").select(*GROUP, "numero")
    return _prepared(_null_safe_join(_with_photo(conferir, photo), numbers, GROUP))


def slate_import_diff(conferir: DataFrame, current: DataFrame) -> DataFrame:
    """Members that loading the staged slates would add, drop or move.

    ``current`` is the slate table.  A staged slate and the slates with the same
    contest and name are compared member by member, by exact name; a name given
    more than once counts at its first place.  A position is one more than the
    other names placed before it.  ``new_slate`` tells that the slate table has
    no slate of that name.
    """
    old_slates = current.select(F.col("diretorio").alias("codigo"), F.col("nome").alias("nome_da_chapa"), "participantes")
    staged = (conferir.where(F.col("nome_do_candidato").isNotNull())
              .groupBy(*GROUP, F.col("nome_do_candidato").alias("nome")).agg(F.min("ordem").alias("_place")))
    listed = (old_slates.select(*GROUP, F.posexplode(members_array(F.col("participantes"))).alias("_at", "_member"))
              .where(F.col("_member.nome").isNotNull())
              .groupBy(*GROUP, F.col("_member.nome").alias("nome")).agg(F.min("_at").alias("_place")))

    def position(members: DataFrame, name: str) -> DataFrame:
        before = F.rank().over(Window.partitionBy(*GROUP).orderBy(F.asc_nulls_last("_place"))).cast("int")
        return members.select(*GROUP, "nome", before.alias(name))

    both = (position(listed, "old_position").unionByName(position(staged, "new_position"), allowMissingColumns=True)
            .groupBy(*GROUP, "nome").agg(F.max("old_position").alias("old_position"), F.max("new_position").alias("new_position")))
    slates = (conferir.select(*GROUP, F.lit(1).alias("_staged"), F.lit(0).alias("_listed"))
              .union(old_slates.select(*GROUP, F.lit(0), F.lit(1)))
              .groupBy(*GROUP).agg(F.max("_staged").alias("_staged"), F.max("_listed").alias("_listed")))
    change = (F.when(F.col("old_position").isNull(), "added").when(F.col("new_position").isNull(), "dropped")
              .when(F.col("old_position") != F.col("new_position"), "moved"))
    return (_null_safe_join(both, slates, GROUP).withColumn("change", change)
            .where((F.col("_staged") == 1) & F.col("change").isNotNull())
            .select(F.col("codigo").alias("diretorio"), "nome_da_chapa", "nome", "change", "old_position", "new_position",
                    (F.col("_listed") == 0).alias("new_slate")))


def staged_slate_checks(conferir: DataFrame) -> DataFrame:
    """Per staged slate: members, distinct candidates, holders, alternates,
    members without a role and positions used more than once."""
    per_position = (conferir.groupBy(*GROUP, "ordem")
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.count_if(F.col("cargo") == "Titular").alias("_holders"),
                         F.count_if(F.col("cargo") == "Suplente").alias("_alternates"),
                         F.count_if(F.col("cargo").isNull()).alias("_no_role")))
    counts = per_position.groupBy(*GROUP).agg(
        F.sum("_rows").cast("long").alias("members"),
        F.sum("_holders").cast("long").alias("holders"),
        F.sum("_alternates").cast("long").alias("alternates"),
        F.sum("_no_role").cast("long").alias("no_role"),
        F.count_if(F.col("ordem").isNotNull() & (F.col("_rows") >= 2)).alias("repeated_positions"))
    names = (conferir.where(F.col("nome_do_candidato").isNotNull())
             .select(*GROUP, "nome_do_candidato").distinct()
             .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("candidates")))
    joined = counts.join(names, [counts[c].eqNullSafe(names[c]) for c in GROUP], "left")
    return joined.select(*[counts[c] for c in GROUP], "members",
                         F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                         "holders", "alternates", "no_role", "repeated_positions")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, "left").select(left["*"], *[c for c in right.columns if c not in keys])


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def judged_rows(conferir: DataFrame) -> DataFrame:
    """Each distinct staged row with its number of copies and its problems.

    ``repeated``: another row has the same five values; ``position_clash``:
    another row of the same slate and position names a different candidate.
    Copies are counted first, so a row repeated many times is judged once.
    """
    distinct = conferir.groupBy(*STAGED).agg(F.count(F.lit(1)).alias("_copies"))
    place = Window.partitionBy(*GROUP, "ordem")
    other_name = F.struct("nome_do_candidato")
    rows = distinct.withColumn("_clash", F.col("ordem").isNotNull() & (F.min(other_name).over(place) != F.max(other_name).over(place)))
    checks = [
        (F.col("codigo").isNull(), "no_contest"),
        (_blank(F.col("nome_da_chapa")), "no_slate"),
        (F.col("ordem").isNull(), "no_position"),
        (_blank(F.col("nome_do_candidato")), "no_candidate"),
        (F.col("cargo").isNull(), "no_role"),
        (F.col("_copies") > 1, "repeated"),
        (F.col("_clash"), "position_clash"),
    ]
    problems = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]),
                                     lambda p: p.isNotNull()))
    return rows.select(*STAGED, "_copies", problems.alias("problems"))


def _each_copy(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def staged_rows_validation(judged: DataFrame) -> DataFrame:
    """Staged rows with at least one problem, each with its sorted problem names."""
    return _each_copy(judged.where(F.size("problems") > 0))


def staged_rows_accepted(judged: DataFrame) -> DataFrame:
    """Staged rows without any problem, unchanged."""
    return _each_copy(judged.where(F.size("problems") == 0)).select(*STAGED)


def slate_table_load(chapa: DataFrame, conferir: DataFrame) -> DataFrame:
    """The slate table after merging the slates prepared from staged rows.

    A prepared slate whose (contest, name) matches a slate exactly, NULLs
    included, updates
    its number and member list; the others are added with new ids above the
    largest existing id, numbered by contest and name so reruns give the
    same ids.  Member lists hold ``{nome, cargo}`` per staged row in
    position order.
    """
    member = F.struct(F.col("nome_do_candidato").alias("nome"), F.col("cargo"))
    prepared = _numbered(_distinct_members(conferir).groupBy(*GROUP)
                         .agg(_member_array(member).alias("participantes")))
    prepared = prepared.select(F.col("codigo").alias("p_diretorio"), F.col("nome_da_chapa").alias("p_nome"),
                               F.col("numero").cast("int").alias("p_numero"),
                               F.col("participantes").alias("p_participantes"))
    match = F.col("diretorio").eqNullSafe(F.col("p_diretorio")) & F.col("nome").eqNullSafe(F.col("p_nome"))
    staged = F.col("_staged").isNotNull()
    updated = (chapa.join(prepared.withColumn("_staged", F.lit(True)), match, "left")
               .select("id", "nome", "diretorio",
                       F.when(staged, F.col("p_numero")).otherwise(F.col("numero")).alias("numero"),
                       F.when(staged, F.col("p_participantes")).otherwise(F.col("participantes")).alias("participantes")))
    added = prepared.join(chapa, match, "left_anti")
    top_id = chapa.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    keys = ["p_diretorio", "p_nome"]
    places = number_rows(added.select(*keys), [], keys, "_place")
    new_rows = (attach_row(_null_safe_join(added, places, keys), top_id)
                .select((F.col("_top") + F.col("_place")).cast("long").alias("id"),
                        F.col("p_nome").alias("nome"), F.col("p_diretorio").alias("diretorio"),
                        F.col("p_numero").alias("numero"), F.col("p_participantes").alias("participantes")))
    return updated.unionByName(new_rows)
