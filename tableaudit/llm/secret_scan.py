"""Secret scans with a ledger: each distinct text meets each version of a rule once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.common import cut, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose group `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # a run of hex digits is one match; shorter runs would all be dropped
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\x00-\x20/:@]++:[^\x00-\x20/@]++@", version=2),
)


def blob_key(text: Column) -> Column:
    """The content address of a text."""
    return F.unhex(F.sha2(text, 256))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Find secrets in the distinct texts of versions (text) that the ledger doesn't cover yet.

    Every historical version of a file is one row, and rows with equal texts are one
    blob. Returns the new findings (blob, kind, rule_version, start, end: code points
    of the match, end exclusive) and the ledger's new rows (blob, kind, rule_version),
    for pairs without findings as well. Append both to their tables; a later call with
    that ledger scans only new texts, and old texts only for new rule versions.
    """
    blobs = versions.select(text_or_empty().alias("text")).select(blob_key(F.col("text")).alias("blob"), "text")
    blobs = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "rule_version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    todo = {r: ~F.array_contains("seen", f"{r.kind}:{r.version}") for r in rules}
    gaps = [F.when(todo[r], F.split("text", r.pattern)).alias(f"gaps_{r.kind}") for r in rules]
    blobs = blobs.select("blob", "text", *gaps)

    def matches(r: Rule) -> Column:
        """Lengths of the text before each match, of the match and of its group."""
        pieces = F.col(f"gaps_{r.kind}")
        whole = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))
        group = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)) if r.group else whole
        lengths = F.zip_with(F.zip_with(F.slice(pieces, 1, F.size(pieces) - 1), whole, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("match"))),
                             group, lambda x, g: F.struct(x["gap"].alias("gap"), x["match"].alias("match"), F.length(g).alias("group")))
        return F.when(F.size(pieces) > 1, lengths).when(pieces.isNotNull(), F.array().cast("array<struct<gap:int,match:int,group:int>>"))

    kinds = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version"), F.lit(r.least).alias("least"),
                               matches(r).alias("matches")) for r in rules))
    scanned = cut(blobs.select("blob", F.explode(kinds).alias("k")).select("blob", "k.*").where("matches is not null"))
    upto = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = scanned.select("blob", "kind", "rule_version", "least", F.posexplode("matches").alias("at", "m"))
    found = found.withColumn("end", F.sum(F.col("m.gap") + F.col("m.match")).over(upto)).where(F.col("m.group") >= F.col("least"))
    found = found.select("blob", "kind", "rule_version", (F.col("end") - F.col("m.match")).alias("start"), "end")
    return found, scanned.select("blob", "kind", "rule_version")


def findings_by_document(docs: DataFrame, findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (start, rank, kind, end), in order of start and then of the rules; empty without findings."""
    rank = F.coalesce(*(F.when(F.col("kind") == r.kind, F.lit(k)) for k, r in enumerate(rules)), F.lit(len(rules)))
    spans = cut(findings.groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")))
    named = docs.select("doc_id", blob_key(text_or_empty()).alias("blob"))
    return named.join(spans, "blob", "left").select("doc_id", F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint>>)")).alias("spans"))
