"""Quality rules whose cutoffs carry a proven limit on the good documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import SPACE, cut, text_or_empty

WINDOW = 5

#: Cutoffs tried for each rule, from the most lenient to the strictest; a document above the cutoff goes.
CUTOFFS = {
    "symbol_share": (1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "repeat_share": (0.18, 0.15, 0.12, 0.1, 0.08, 0.05),
    "dup_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
}


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, one row per document.

    Words are runs without SPACE; a null text has none. n_repeat_words counts the
    words inside runs of five words that occur twice or more in the text, the first
    occurrence included; runs are compared by 64-bit hashes of their words' hashes.
    n_dup_lines counts lines with a word that equal an earlier line.
    """
    steps = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_or_empty().alias("text"))
    steps = steps.select("doc_id", "stratum", "text", F.array_remove(F.split("text", SPACE + "+"), "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    steps = steps.select(
        "doc_id", "stratum", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    windows = F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW)))))
    counts = ["doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    steps = steps.select(*counts, windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.select(*counts, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    again = F.filter("ordered", lambda x, k: F.equal_null(F.get("ordered", k - 1)["h"], x["h"]) | F.equal_null(F.get("ordered", k + 1)["h"], x["h"]))
    steps = steps.select(*counts, F.sort_array(F.transform(again, lambda x: x["i"])).alias("starts"))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return steps.select(
        "doc_id", "stratum", *(F.col(c).cast("long").alias(c) for c in counts[2:]),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    return {
        "symbol_share": F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)),
        "repeat_share": F.coalesce(F.try_divide("n_repeat_words", "n_words"), F.lit(0.0)),
        "dup_line_share": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)),
    }


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Natural logarithm of the chance of k or fewer hits in n draws of probability p."""
    odds = math.log(p / (1 - p))
    first = n * math.log1p(-p)

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(term, s["sum"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(s["sum"] - top))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda s: s["sum"])


def choose_cutoffs(measures: DataFrame, labels: DataFrame, false_rejection: float = 0.01, error: float = 0.05,
                   good: str = "quality") -> DataFrame:
    """The strictest proven cutoff of each rule and stratum: stratum, rule, cutoff.

    A cutoff is proven if the exact binomial test on the stratum's labelled good
    documents rejects that it would drop `false_rejection` of them or more. Each
    rule's cutoffs are tested from the most lenient on and the first failure ends the
    sequence, so they share one error level; that level is `error` divided by the
    number of rules and strata. So all cutoffs together hold with a probability of
    1 - error. A stratum with too few labels gets no cutoff and loses nothing.
    """
    held = measures.join(labels.where(F.col(good) == 1).select("doc_id").distinct(), "doc_id")
    rejected = [F.array(*(F.count_if(share > c) for c in CUTOFFS[rule])).alias(rule) for rule, share in _shares().items()]
    counts = cut(held.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *rejected))
    strata = max(1, counts.count())
    cutoffs = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.arrays_zip(
        F.array(*map(F.lit, values)).alias("cutoff"), F.col(rule).alias("k")).alias("tests")) for rule, values in CUTOFFS.items()))).alias("r")
    tests = counts.select("stratum", "n", cutoffs).select(
        "stratum", "n", "r.rule", F.posexplode("r.tests").alias("level", "t"))
    limit = math.log(error / (len(CUTOFFS) * strata))
    proven = (F.col("t.k") < false_rejection * F.col("n")) & (log_binomial_tail(F.col("n"), F.col("t.k"), false_rejection) <= limit)
    tests = tests.select("stratum", "rule", "level", F.col("t.cutoff").alias("cutoff"), proven.alias("proven"))
    return tests.groupBy("stratum", "rule").agg(
        F.sort_array(F.collect_list(F.struct("level", "cutoff", "proven"))).alias("tests")).select(
        "stratum", "rule", F.aggregate("tests", F.struct(F.lit(True).alias("go"), F.lit(None).cast("double").alias("cutoff")),
                                       lambda s, t: F.when(s["go"] & t["proven"], F.struct(F.lit(True).alias("go"), t["cutoff"].alias("cutoff")))
                                       .otherwise(F.struct(F.lit(False).alias("go"), s["cutoff"].alias("cutoff"))),
                                       lambda s: s["cutoff"]).alias("cutoff")).where("cutoff is not null")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """Every document's measures and verdict; options as in choose_cutoffs.

    base_failed: fewer than ten words, or over a fifth of them in repeated runs.
    kept: passes that and its stratum's proven cutoffs. Each stratum with a cutoff
    has hundreds of labelled documents, so the cutoffs sent to all tasks are few.
    """
    measures = cut(measure_texts(docs, stratum))
    cutoffs = choose_cutoffs(measures, labels, **options).groupBy("stratum").pivot("rule", list(CUTOFFS)).agg(F.first("cutoff"))
    cutoffs = cutoffs.select("stratum", *(F.col(rule).alias(f"max_{rule}") for rule in CUTOFFS))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = [F.coalesce(share > F.col(f"max_{rule}"), F.lit(False)) for rule, share in _shares().items()]
    judged = measures.join(F.broadcast(cutoffs), "stratum", "left").withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & ~(over[0] | over[1] | over[2]))


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that judge_quality keeps; those without a doc_id stay."""
    gone = judge_quality(docs, labels, **options).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
