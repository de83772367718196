"""Exact deduplication of texts that differ in white space at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import SPACE, cut, text_or_empty


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def exact_duplicates(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Name for every document the one that stays of its group of equal texts.

    Texts are equal when they are identical without SPACE characters; null counts as
    empty. The text with the most code points stays, of several the smallest doc_id.

    Each task first combines the equal texts that it reads; then groups are combined
    per salt, and the winners of the salts once more. Every step groups by the full
    content beside its digest, and sends one row per text and task at most, so copies
    of one text never meet in one place. Documents then find their group by the
    digest alone; where two contents share a digest, by content as well.

    Returns doc_id, digest, keep_id, group_size and kept, one row per document. Rows
    that repeat a doc_id count each in group_size and are kept or dropped together.
    """
    content = F.regexp_replace(text_or_empty(), SPACE + "+", "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text_or_empty()).alias("size"), content.alias("content"))
    rows = rows.select("doc_id", "size", "content", digest(F.col("content")).alias("digest"))
    # the complement turns the smallest id into the largest without overflow
    best = F.max(F.struct("size", F.bitwise_not("doc_id").alias("turned"))).alias("best")
    salted = rows.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        best, F.count(F.lit(1)).alias("n"))
    groups = cut(salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size")).select(
        "digest", F.bitwise_not(F.col("best.turned")).alias("keep_id"), "group_size"))

    members = rows.select("doc_id", "digest")
    shared = cut(groups.groupBy("digest").count().where("count > 1").select("digest"))
    if shared.isEmpty():
        found = members.join(groups, "digest", "left")
    else:
        contents = groups.join(shared, "digest", "left_semi").join(
            rows.select(F.col("doc_id").alias("keep_id"), "digest", "content"), ["keep_id", "digest"]).distinct()
        found = members.join(shared, "digest", "left_anti").join(groups, "digest").unionByName(
            rows.select("doc_id", "digest", "content").join(contents, ["digest", "content"]).drop("content"))
    return found.select("doc_id", "digest", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"))


def drop_exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = _sha256, **options) -> DataFrame:
    """One row of each group of equal texts, also where rows repeat a doc_id or have none; options as in exact_duplicates."""
    found = cut(exact_duplicates(docs, digest=digest, **options).select("doc_id", "digest", "kept"))
    gone = found.where("not kept").select(F.col("doc_id").alias("_gone_id"), F.col("digest").alias("_gone_digest")).distinct()
    names = docs.columns
    rows = docs.withColumn("_digest", digest(F.regexp_replace(text_or_empty(), SPACE + "+", "")))

    def same(ids: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(ids["_gone_id"]) & (rows["_digest"] == ids["_gone_digest"])

    repeated = cut(found.where("kept").groupBy(F.col("doc_id").alias("_gone_id"), F.col("digest").alias("_gone_digest")).count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return rows.join(gone, same(gone), "left_anti").select(*names)
    once = rows.join(repeated, same(repeated), "left_semi").withColumn("_size", F.char_length(text_or_empty()))
    # of several spellings the one with the most white space stays, as among different ids
    once = once.groupBy("doc_id", "_digest").agg(F.max_by(F.struct(*names), F.struct("_size", F.xxhash64(text_or_empty()))).alias("_row")).select("_row.*")
    gone = gone.unionByName(repeated)
    return rows.join(gone, same(gone), "left_anti").select(*names).unionByName(once)
