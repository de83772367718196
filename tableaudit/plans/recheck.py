"""Bad rows recorded in the past, looked up in today's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import qcol, resolve_column
from ..operators.catalog import audit_rules, normalize_rules, schema_catalog
from ..operators.checks import Rule, rules_from_rows
from ..operators.violations import broken_keys, rule_tests
from ..session import store
from ..sources.tables import Warehouse
from .pipeline import Dataset, parent_resolver


def judge_recorded(table: DataFrame, key: str, rules: list[Rule], parents, recorded: DataFrame) -> tuple[list[str], DataFrame | None]:
    """The rules that can be judged on a table, and for each (rule_id, primary_key) recorded that still has a row whether one breaks the rule.

    Two scans of the table serve all rules: one finds the keys that break them, one the
    rows that were recorded. Each row is judged by the rules it was recorded for only.
    """
    tests = rule_tests(table, rules, qcol(key), parents)
    judged = [rule_id for _, rule_id, _ in tests.labels]
    if not judged:
        return [], None
    names = table.sparkSession.createDataFrame([(rule_id, test) for test, rule_id, _ in tests.labels], "rule_id string, _wanted int")
    wanted = recorded.where("primary_key is not null").select("rule_id", "primary_key").join(F.broadcast(names), "rule_id")
    rows = table.select(qcol(key).cast("string").alias("primary_key"), tests.failed.alias("_failed")).join(wanted, "primary_key")
    own = F.get(F.filter("_failed", lambda e: e["_test"] == F.col("_wanted")), F.lit(0))
    rows = rows.select("rule_id", "primary_key", own["_test"].alias("_test"), own["_rk"].alias("_rk"))
    found = rows.join(broken_keys(table, tests, []), ["_test", "_rk"], "left")
    return judged, found.groupBy("rule_id", "primary_key").agg(F.bool_or(F.col("_n").isNotNull()).alias("open"))


def recheck_bad_rows(wh: Warehouse) -> DataFrame:
    """One row per rule and primary key ever recorded, with what became of it.

    state: open (a row with this key breaks the rule today), fixed (none does), gone (no
    row has the key) or unknown (no key was recorded, or the rule or its table can't be
    used any more). Also the number of runs that recorded it and when they did so first
    and last.
    """
    spark = wh.spark
    registered = wh.read(S.T_DATASETS)
    datasets = [Dataset(*r) for r in registered.select("dataset_name", "object_name", "primary_key_column").collect()]
    tables = {d.object_name: wh.read(d.object_name) for d in datasets if wh.exists(d.object_name)}
    recorded = store(wh.read(S.T_BAD_ROWS).groupBy("rule_id", "primary_key").agg(
        F.count_distinct("run_id").alias("runs"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")), "recorded-rows")
    faulty = audit_rules(wh.read(S.T_RULES), schema_catalog(spark, {n: t.schema for n, t in tables.items()}, registered))
    usable = (normalize_rules(wh.read(S.T_RULES)).join(faulty, "rule_id", "left_anti").where("rule_type != 'SIZE_GREATER_THAN'")
              .join(recorded, "rule_id", "left_semi").orderBy("rule_id").collect())
    parents, judged, found = parent_resolver(wh, datasets), [], []
    for d in datasets:
        rules = rules_from_rows(r for r in usable if r["dataset_name"] == d.name)
        key = resolve_column(tables[d.object_name].columns, d.primary_key) if rules else None
        if key:
            names, states = judge_recorded(tables[d.object_name], key, rules, parents, recorded)
            judged += names
            found += [states] if states else []
    rules = wh.read(S.T_RULES).select("rule_id", "dataset_name").join(
        F.broadcast(spark.createDataFrame([(n, True) for n in judged], "rule_id string, judged boolean")), "rule_id", "left")
    states = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "rule_id string, primary_key string, open boolean")
    rows = recorded.join(rules, "rule_id", "left").join(states, ["rule_id", "primary_key"], "left")
    state = (F.when(F.col("primary_key").isNull() | F.col("judged").isNull(), "unknown").when(F.col("open").isNull(), "gone")
             .when(F.col("open"), "open").otherwise("fixed"))
    return rows.select("dataset_name", "rule_id", "primary_key", state.alias("state"), "runs", "first_seen", "last_seen")
