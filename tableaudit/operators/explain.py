"""Where violations come from: how often each attribute value occurs among the rows that break a rule."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import comparable_keys, key_text, qcol
from .checks import Rule
from .violations import broken_keys, rule_tests

EXPLANATION = "rule_id string, attribute string, value string, sales bigint, violating_sales bigint, lift double"


@dataclass(frozen=True)
class Lookup:
    """An attribute that another table holds: ``value`` of its row whose ``key`` equals the row's ``column``."""

    attribute: str
    column: str
    table: DataFrame
    key: str
    value: str


def explain_failures(df: DataFrame, key: str, rules: list[Rule], attributes: dict[str, Column], lookups: list[Lookup],
                     parents: Callable[[str], DataFrame | None] | None = None) -> DataFrame:
    """Per broken rule, attribute and value: the rows with that value, those that break the rule, and the lift.

    The lift is the value's share of violating rows over that of the whole table, so a
    value above 1 breaks the rule more often than usual. NULL is a value. Values without
    a violating row are listed too, rules that no row breaks are not.

    The table is read three times for any number of rules. Attributes of other tables are
    counted by their key first and looked up for these counts, not for every row. If a
    key has several rows in such a table, its least value is taken.
    """
    spark = df.sparkSession
    tests = rule_tests(df, rules, qcol(key), parents)
    broken = broken_keys(df, tests, []) if tests.entries else None
    totals = dict(broken.groupBy("_test").agg(F.sum("_n")).collect()) if tests.entries else {}
    if not totals:
        return spark.createDataFrame([], EXPLANATION)

    entries = [F.struct(F.lit(name).alias("attribute"), c.cast("string").alias("value")) for name, c in attributes.items()]
    known = []
    for look in lookups:
        ours, theirs = comparable_keys(df, look.column, look.table, look.key)
        dtype = df.select(ours.alias("k")).schema["k"].dataType
        entries.append(F.struct(F.lit(look.attribute).alias("attribute"), key_text(ours, dtype).alias("value")))
        known.append(look.table.groupBy(F.lit(look.attribute).alias("attribute"), key_text(theirs, dtype).alias("value"))
                     .agg(F.min(qcol(look.value).cast("string")).alias("_found")))
    values = F.array(*entries)

    everywhere = df.select(F.inline(values)).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("sales"))
    everywhere = everywhere.select(F.explode(F.array(*map(F.lit, totals))).alias("_test"), "attribute", "value", "sales",
                                   F.lit(0).cast("bigint").alias("violating_sales"))
    hits = df.select(values.alias("_values"), F.inline(tests.failed)).join(broken, ["_test", "_rk"], "left_semi")
    hits = hits.select("_test", F.inline("_values")).groupBy("_test", "attribute", "value").agg(F.count(F.lit(1)).alias("violating_sales"))
    counts = everywhere.unionByName(hits.withColumn("sales", F.lit(0).cast("bigint")))
    if known:
        looked_up = F.col("attribute").isin([look.attribute for look in lookups])
        counts = counts.join(reduce(DataFrame.unionByName, known), ["attribute", "value"], "left").withColumn(
            "value", F.when(looked_up, F.col("_found")).otherwise(F.col("value")))
    counts = counts.groupBy("_test", "attribute", "value").agg(F.sum("sales").alias("sales"), F.sum("violating_sales").alias("violating_sales"))

    rows = df.count()
    names = spark.createDataFrame([(test, rule_id, totals[test] / rows) for test, rule_id, _ in tests.labels if test in totals],
                                  "_test int, rule_id string, _usual double")
    return counts.join(F.broadcast(names), "_test").select(
        "rule_id", "attribute", "value", "sales", "violating_sales",
        (F.col("violating_sales") / F.col("sales") / F.col("_usual")).alias("lift"))
