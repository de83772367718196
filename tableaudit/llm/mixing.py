"""Mixing documents so that the expected tokens of each domain meet target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import SPACE, cut, text_or_empty

#: Character classes whose shares tell the domains apart.
CLASSES = (r"[äöüßÄÖÜ]", r"[éèêçÉÈÊÇ]", r"[ñóíáúÑÓÍÁÚ]", r"[#*$%&|<>!]", r"\p{Lu}", r"[wyWY]", r"[kzKZ]", r"[qxQX]", r"[hH]", r"[uU]")
#: Characters of evidence that a text counts for at most; more would make every membership all or nothing.
EVIDENCE = 200


def character_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, n_tokens (words), and c0, c1, ...: characters of each class and the rest, over the whole text; and the columns `keep`."""
    texts = docs.select("doc_id", *keep, text_or_empty().alias("text"))
    counts = [F.char_length(F.regexp_replace("text", rf"[^{c.strip('[]')}]+", "")).alias(f"c{k}") for k, c in enumerate(CLASSES)]
    out = texts.select("doc_id", *keep, F.size(F.array_remove(F.split("text", SPACE + "+"), "")).cast("long").alias("n_tokens"), F.char_length("text").alias("size"), *counts)
    rest = F.expr(" - ".join(["size", *(f"c{k}" for k in range(len(CLASSES)))]))
    return out.withColumn(f"c{len(CLASSES)}", F.greatest(F.lit(0), rest)).drop("size")


def fit_domains(counts: DataFrame, labelled: DataFrame) -> dict[str, str]:
    """Domains and the SQL of their log-likelihood: a multinomial model of the character classes, fitted on labelled (doc_id, domain).

    Only sums per domain reach the driver. Of several labels of a doc_id the first domain
    counts. Without any labelled document there are no domains.
    """
    n = len(CLASSES) + 1
    sums = [F.sum(f"c{k}").alias(f"c{k}") for k in range(n)]
    fitted = sorted(counts.join(labelled.where("domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain")), "doc_id").groupBy("domain").agg(F.count(F.lit(1)).alias("docs"), *sums).collect())
    total = sum(r["docs"] for r in fitted)
    size = "greatest(1, " + " + ".join(f"c{k}" for k in range(n)) + ")"
    logits = {}
    for r in fitted:
        seen = sum(r[f"c{k}"] for k in range(n)) + n
        terms = " + ".join(f"c{k} * {math.log((r[f'c{k}'] + 1) / seen)!r}D" for k in range(n))
        logits[r["domain"]] = f"{math.log(r['docs'] / total)!r}D + least({size}, {EVIDENCE}) / {size} * ({terms})"
    return logits


def memberships(counts: DataFrame, logits: dict[str, str], *keep: str) -> DataFrame:
    """Per document doc_id, n_tokens and p0, p1, ...: its membership in each domain. Empty texts get the domains' shares. The columns `keep` stay."""
    if not logits:
        return counts.select("doc_id", *keep, "n_tokens")
    scored = counts.selectExpr("doc_id", *keep, "n_tokens", *(f"{x} as l{k}" for k, x in enumerate(logits.values())))
    top = "greatest(" + ", ".join(f"l{k}" for k in range(len(logits))) + ", -1e300D)"
    scored = scored.selectExpr("doc_id", *keep, "n_tokens", *(f"exp(l{k} - {top}) as e{k}" for k in range(len(logits))))
    whole = " + ".join(f"e{k}" for k in range(len(logits)))
    return scored.selectExpr("doc_id", *keep, "n_tokens", *(f"e{k} / ({whole}) as p{k}" for k in range(len(logits))))


def _moved(surplus: list[float]) -> Column:
    """A document's rate after a step against the domains' surpluses."""
    return F.expr(f"greatest(0D, rate - ({' + '.join(f'p{k} * {s!r}D' for k, s in enumerate(surplus))}))")


def document_rates(members: DataFrame, domains: list[str], weights: dict[str, float], steps: int = 30, tolerance: float = 1e-4) -> tuple[DataFrame, list[list[float]]]:
    """members with `rate`, how often each document is to be used; and the surpluses of each step, which give any document its rate.

    Projected-gradient least squares on the domains' token totals: every step moves
    each rate against the domains' surpluses, weighted by its memberships, and cuts it
    off at 0. Relative to the domains' present totals a full step never overshoots, as
    memberships add up to 1. A step is one aggregation, of which a number per domain
    reaches the driver. The targets add up to the most tokens for which no domain has
    to repeat documents; domains without a weight get none.
    """
    names = range(len(domains))
    now = members.agg(*(F.sum(F.col("n_tokens") * F.col(f"p{k}")).alias(f"t{k}") for k in names)).first()
    now = [now[k] or 0.0 for k in names]
    share = [max(0.0, weights.get(d, 0.0)) for d in domains]
    budget = min((n / w for n, w in zip(now, share) if w and n), default=0.0)
    target = [w * budget for w in share]
    members, taken = members.withColumn("rate", F.lit(1.0)), []
    for step in range(1, steps + 1):
        sums = members.agg(*(F.expr(f"sum(n_tokens * p{k} * rate)").alias(f"t{k}") for k in names)).first()
        surplus = [((sums[k] or 0.0) - target[k]) / now[k] if now[k] else 0.0 for k in names]
        if max(map(abs, surplus), default=0.0) < tolerance:
            break
        members = members.withColumn("rate", _moved(surplus))
        taken.append(surplus)
        if step % 5 == 0:
            # the expression would grow with every step
            members = cut(members)
    return cut(members), taken


def _with_copies(rated: DataFrame, domains: list[str], seed: int) -> DataFrame:
    """Rates rounded to copies by a draw on doc_id; without one the draw is on the memberships."""
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("n_tokens", *(f"p{k}" for k in range(len(domains))), F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    draw = F.pmod(drawn, F.lit(1_000_000)) / 1e6
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")))


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], seed: int = 0, **options) -> DataFrame:
    """Rates and copies of every document: doc_id, n_tokens, p0..., domain (the likeliest), rate, copies.

    copies is the rate rounded up or down by a draw on doc_id, so that its mean is the rate;
    without a doc_id the draw is on the memberships. When no document is labelled, each is
    used once and its domain is null.
    """
    counts = cut(character_counts(docs))
    logits = fit_domains(counts, labelled)
    members, domains = memberships(counts, logits), list(logits)
    if not domains:
        return members.select("*", F.lit(1.0).alias("rate"), F.lit(None).cast("string").alias("domain"), F.lit(1).cast("long").alias("copies"))
    rated, _ = document_rates(cut(members), domains, weights, **options)
    likeliest = F.expr("element_at(array({}), cast(array_position(array({}), greatest({}, -1D)) as int))".format(
        ", ".join("'" + d.replace("'", "\\'") + "'" for d in domains), *[", ".join(f"p{k}" for k in range(len(domains)))] * 2))
    return _with_copies(rated.withColumn("domain", likeliest), domains, seed)


def apply_mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], seed: int = 0, **options) -> DataFrame:
    """The documents as often as mix_documents says; every row has a rate of its own, whatever its doc_id is.

    The texts are neither copied nor shuffled: the steps that led to the rates are a few
    numbers, with which a second pass over the texts finds each row's rate again.
    """
    counts = cut(character_counts(docs))
    logits = fit_domains(counts, labelled)
    if not logits:
        return docs
    _, taken = document_rates(cut(memberships(counts, logits)), list(logits), weights, **options)
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rated = memberships(character_counts(rows, "row"), logits, "row").withColumn("rate", F.lit(1.0))
    for surplus in taken:
        rated = rated.withColumn("rate", _moved(surplus))
    # no filter on copies: the planner would move it down and compute the memberships once more for it
    return _with_copies(rated, list(logits), seed).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
