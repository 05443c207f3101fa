"""Credentials in texts, through a ledger of what has been scanned already.

Every distinct text is a blob named by its SHA-256 digest.  The ledger keeps a row for
each blob and version of the rules with the spans found, so a text that comes back under
another path or in a later crawl is never scanned again, and a changed rule scans each
blob once more for that rule alone.  Findings are joined back to all rows by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.spans import match_spans


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)

RULES = BASE_RULES + MORE_RULES

LEDGER = "blob string, rule string, kind string, spans array<struct<start:bigint,end:bigint>>"


def blob_of(text: Column) -> Column:
    """The name of a text; a null text is the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows (blob, rule, kind, spans) for pairs of text and rule that ``ledger`` lacks.

    ``versions`` has a column text and any others; every distinct text is scanned once.
    A pair without findings gets no row of its own: a row with a null kind says that the
    blob was scanned under the versions listed in ``rule``.
    """
    blobs = (versions.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.any_value("text").alias("text")))
    every = F.array(*[F.lit(r.version) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("todo", every)
    else:
        done = ledger.where("kind is null").groupBy("blob").agg(F.flatten(F.collect_set(F.split("rule", " "))).alias("done"))
        blobs = (blobs.join(done, "blob", "left").withColumn("todo", F.array_except(every, F.coalesce("done", F.array().cast("array<string>"))))
                 .where(F.size("todo") > 0))

    def found(rule: Rule) -> Column:
        spans = F.filter(match_spans(F.col("text"), rule.pattern, rule.group), lambda s: F.length(s["value"]) >= rule.least)
        spans = F.when(F.array_contains("todo", rule.version), spans)
        return F.struct(F.lit(rule.version).alias("rule"), F.lit(rule.kind).alias("kind"),
                        F.transform(spans, lambda s: F.struct(s["start"], s["end"])).alias("spans"))

    scanned = F.struct(F.array_join("todo", " ").alias("rule"), F.lit(None).cast("string").alias("kind"),
                       F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))
    rows = F.filter(F.array(*[found(r) for r in rules]), lambda x: F.size(x["spans"]) > 0)
    return blobs.select("blob", F.explode(F.concat(F.array(scanned), rows)).alias("x")).select("blob", "x.rule", "x.kind", "x.spans")


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` with secrets: all spans (start, place of the kind in ``rules``, kind, end), in order.

    A text without any, or without text, has an empty array.
    """
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    by_blob = (ledger.where(F.col("kind").isNotNull() & F.col("rule").isin([r.version for r in rules]))
               .select("blob", "kind", F.explode("spans").alias("s")).distinct()
               .groupBy(F.col("blob").alias("_blob"))
               .agg(F.array_sort(F.collect_list(F.struct("s.start", order[F.col("kind")].alias("place"), "kind", "s.end"))).alias("secrets")))
    return (versions.drop("secrets", "_blob").withColumn("_blob", blob_of(F.col("text"))).join(by_blob, "_blob", "left").drop("_blob")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(by_blob.schema["secrets"].dataType))))
