"""Constraint checks: each rule yields a metric and a Success/Failure status.

:func:`verify_rules` evaluates a whole rule list on one table as a single
plan. Every metric that is a plain aggregate (completeness, extremes, pattern,
domain and bound compliance, size) goes into one shared ``agg``, so the table
is scanned once for all of them. Uniqueness and foreign-key rules need their
key's counts: each distinct key gets one branch that first counts rows per
key value (a partial, map-side aggregation, so a key holding a third of the
table collapses to one row per task before the shuffle) and only then
compares counts or joins the parent's distinct keys. Rules on the same key
share a branch.

With ``group_cols`` the same plan is evaluated per group (per batch date, for
example), which lets many batches be validated in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, as_text, comparable_keys, qcol, resolve_column
from ..functions.vocabulary import DEFAULT_LEVEL, python_type

SUCCESS = "Success"
FAILURE = "Failure"

# Metric name reported for each normalized rule type.
METRIC_NAMES = {
    "COMPLETENESS": "Completeness",
    "UNIQUENESS": "Uniqueness",
    "MIN_VALUE": "Minimum",
    "MAX_VALUE": "Maximum",
    "PATTERN": "PatternMatch",
    "DOMAIN": "Compliance",
    "NON_NEGATIVE": "Compliance",
    "SIZE_GREATER_THAN": "Size",
    "GREATER_OR_EQUAL": "Compliance",
    "LESS_OR_EQUAL": "Compliance",
    "FOREIGN_KEY": "ReferentialIntegrity",
}


@dataclass(frozen=True)
class Rule:
    """One rule. ``rule_type`` may be in any vocabulary; ``column`` of a
    uniqueness rule may list several key columns separated by commas."""

    rule_id: str
    rule_type: str | None
    column: str | None = None
    threshold: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: tuple[str, ...] | None = None
    pattern: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None
    level: str = DEFAULT_LEVEL

    @property
    def normalized_type(self) -> str | None:
        return python_type(self.rule_type)


def rules_from_rows(rows: Iterable) -> list[Rule]:
    """Rules from collected normalized rule rows (see ``normalize_rules``)."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        params = d.get("params") or {}
        allowed = d.get("allowed_values")
        out.append(Rule(
            rule_id=d["rule_id"], rule_type=d.get("rule_type"), column=d.get("column_name"),
            threshold=d.get("threshold"), min_value=d.get("min_value"),
            max_value=d.get("max_value"),
            allowed_values=tuple(allowed) if allowed is not None else None,
            pattern=params.get("pattern"), ref_table=params.get("referenced_table"),
            ref_column=params.get("referenced_column"),
            level=d.get("level") or DEFAULT_LEVEL))
    return out


def _is_nan(x) -> bool:
    return isinstance(x, float) and x != x


def pattern_is_valid(pattern: str) -> bool:
    """Whether a regular expression compiles where the scan will run it, so
    one bad rule fails alone instead of failing the whole scan."""
    try:
        SparkSession.active().sql("SELECT rlike('', :pattern)", args={"pattern": pattern}).collect()
        return True
    except PySparkException:
        return False


@dataclass
class _Spec:
    rule: Rule
    constraint: str
    rule_type: str | None
    column_label: str | None
    metric_name: str | None
    metric_alias: str | None
    passes: Callable[[Column], Column] | None
    fixed_message: str | None = None


class _Plan:
    def __init__(self, df: DataFrame, keys: list[str],
                 parents: Callable[[str], DataFrame | None] | None):
        self.df = df
        self.keys = keys
        self.parents = parents
        self.aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
        self.branches: dict[tuple, tuple[str, DataFrame]] = {}
        self.specs: list[_Spec] = []

    def grouped(self, frame: DataFrame, *aggs: Column) -> DataFrame:
        """Aggregate per group; without groups, one row even for no input."""
        if self.keys:
            return frame.groupBy(*[qcol(k) for k in self.keys]).agg(*aggs)
        return frame.agg(*aggs)

    def agg(self, expr: Column) -> str:
        alias = f"_m{len(self.aggs)}"
        self.aggs.append(expr.alias(alias))
        return alias

    def unique_branch(self, key_cols: tuple[str, ...]) -> str:
        tag = ("unique", key_cols)
        if tag not in self.branches:
            alias = f"_u{len(self.branches)}"
            not_null = F.lit(True)
            for k in key_cols:
                not_null = not_null & qcol(k).isNotNull()
            counts = (self.df.where(not_null)
                      .groupBy(*[qcol(k) for k in self.keys], *[qcol(k) for k in key_cols])
                      .agg(F.count(F.lit(1)).alias("_c")))
            metric = F.try_divide(
                F.coalesce(F.sum(F.when(F.col("_c") == 1, F.col("_c"))), F.lit(0)).cast("double"),
                F.sum("_c").cast("double"))
            self.branches[tag] = (alias, self.grouped(counts, metric.alias(alias)))
        return self.branches[tag][0]

    def fk_branch(self, column: str, parent: DataFrame, parent_column: str) -> str:
        tag = ("fk", column, id(parent), parent_column)
        if tag not in self.branches:
            alias = f"_f{len(self.branches)}"
            ck, pk = comparable_keys(self.df, column, parent, parent_column)
            # Count child rows per key value first: the join then sees each
            # distinct key once, however skewed the child column is.
            child_keys = (self.df.groupBy(*[qcol(k) for k in self.keys], ck.alias("_ck"))
                          .agg(F.count(F.lit(1)).alias("_c")))
            parent_keys = parent.select(pk.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
            joined = child_keys.join(parent_keys, child_keys["_ck"] == parent_keys["_pk"], "left")
            metric = F.try_divide(
                F.coalesce(F.sum(F.when(F.col("_pk").isNotNull(), F.col("_c"))), F.lit(0))
                .cast("double"),
                F.sum("_c").cast("double"))
            self.branches[tag] = (alias, self.grouped(joined, metric.alias(alias)))
        return self.branches[tag][0]

    def add(self, rule, constraint, rtype, label, metric_name, alias, passes, message=None):
        self.specs.append(_Spec(rule, constraint, rtype, label, metric_name, alias, passes,
                                message))

    def fail(self, rule, constraint, rtype, label, metric_name, message):
        self.add(rule, constraint, rtype, label, metric_name, None, None, message)


def _missing(column: str | None) -> str:
    return f"Input data does not include column {column}!"


def _plan_rule(plan: _Plan, rule: Rule) -> None:
    df = plan.df
    cols = df.columns
    rtype = rule.normalized_type
    shown_type = rtype if rtype else rule.rule_type
    rid = rule.rule_id
    if rtype is None:
        plan.fail(rule, rid, shown_type, rule.column, None,
                  f"Unsupported rule type: {rule.rule_type}")
        return
    metric_name = METRIC_NAMES.get(rtype)

    if rtype == "SIZE_GREATER_THAN":
        t = 0.0 if rule.threshold is None or _is_nan(rule.threshold) else rule.threshold
        alias = plan.agg(F.count(F.lit(1)).cast("double"))
        plan.add(rule, rid, rtype, "*", "Size", alias, lambda m, t=t: m > F.lit(t))
        return

    if rtype == "UNIQUENESS":
        wanted = [c.strip() for c in (rule.column or "").split(",") if c.strip()]
        resolved = [resolve_column(cols, c) for c in wanted]
        if not wanted or any(r is None for r in resolved):
            absent = ",".join(w for w, r in zip(wanted, resolved) if r is None) or rule.column
            plan.fail(rule, rid, rtype, rule.column, metric_name, _missing(absent))
            return
        alias = plan.unique_branch(tuple(resolved))
        plan.add(rule, rid, rtype, ",".join(resolved), metric_name, alias,
                 lambda m: m == F.lit(1.0))
        return

    column = resolve_column(cols, rule.column)
    if column is None:
        plan.fail(rule, rid, rtype, rule.column, metric_name, _missing(rule.column))
        return
    c = qcol(column)
    n = F.count(F.lit(1))

    if rtype == "COMPLETENESS":
        t = 1.0 if rule.threshold is None or _is_nan(rule.threshold) else rule.threshold
        alias = plan.agg(F.try_divide(F.count(c).cast("double"), n.cast("double")))
        plan.add(rule, rid, rtype, column, metric_name, alias, lambda m, t=t: m >= F.lit(t))
    elif rtype == "RANGE":
        value = as_double(df, column)
        if rule.min_value is not None:
            alias = plan.agg(F.min(value))
            lo = rule.min_value
            plan.add(rule, rid + "_min", rtype, column, "Minimum", alias,
                     lambda m, lo=lo: m >= F.lit(lo))
        if rule.max_value is not None:
            alias = plan.agg(F.max(value))
            hi = rule.max_value
            plan.add(rule, rid + "_max", rtype, column, "Maximum", alias,
                     lambda m, hi=hi: m <= F.lit(hi))
    elif rtype in ("MIN_VALUE", "MAX_VALUE"):
        value = as_double(df, column)
        if rtype == "MIN_VALUE":
            alias, bound = plan.agg(F.min(value)), rule.min_value
            ok = (lambda m, b=bound: m >= F.lit(b)) if bound is not None else (lambda m: F.lit(False))
        else:
            alias, bound = plan.agg(F.max(value)), rule.max_value
            ok = (lambda m, b=bound: m <= F.lit(b)) if bound is not None else (lambda m: F.lit(False))
        plan.add(rule, rid, rtype, column, metric_name, alias, ok)
    elif rtype == "PATTERN":
        pattern = rule.pattern if rule.pattern is not None else ".*"
        if not pattern_is_valid(pattern):
            plan.fail(rule, rid, rtype, column, metric_name, f"Invalid pattern: {pattern}")
            return
        hits = F.count_if(F.coalesce(as_text(df, column).rlike(pattern), F.lit(False)))
        alias = plan.agg(F.try_divide(hits.cast("double"), n.cast("double")))
        plan.add(rule, rid, rtype, column, metric_name, alias, lambda m: m == F.lit(1.0))
    elif rtype == "DOMAIN":
        values = list(rule.allowed_values or [])
        if not values:
            alias = plan.agg(F.lit(None).cast("double"))
        else:
            ok = F.count_if(c.isNull() | F.coalesce(as_text(df, column).isin(values), F.lit(False)))
            alias = plan.agg(F.try_divide(ok.cast("double"), n.cast("double")))
        plan.add(rule, rid, rtype, column, metric_name, alias, lambda m: m == F.lit(1.0))
    elif rtype in ("NON_NEGATIVE", "GREATER_OR_EQUAL", "LESS_OR_EQUAL"):
        t = 0.0 if rtype == "NON_NEGATIVE" else rule.threshold
        if t is None or _is_nan(t):
            alias = plan.agg(F.lit(None).cast("double"))
        else:
            value = as_double(df, column)
            cmp = value >= F.lit(t) if rtype != "LESS_OR_EQUAL" else value <= F.lit(t)
            ok = F.count_if(c.isNull() | F.coalesce(cmp, F.lit(False)))
            alias = plan.agg(F.try_divide(ok.cast("double"), n.cast("double")))
        plan.add(rule, rid, rtype, column, metric_name, alias, lambda m: m == F.lit(1.0))
    elif rtype == "FOREIGN_KEY":
        parent = plan.parents(rule.ref_table) if (plan.parents and rule.ref_table) else None
        if parent is None:
            plan.fail(rule, rid, rtype, column, metric_name,
                      f"Referenced table {rule.ref_table} is unknown")
            return
        parent_column = resolve_column(parent.columns, rule.ref_column)
        if parent_column is None:
            plan.fail(rule, rid, rtype, column, metric_name,
                      f"Referenced table {rule.ref_table} does not include column "
                      f"{rule.ref_column}!")
            return
        alias = plan.fk_branch(column, parent, parent_column)
        plan.add(rule, rid, rtype, column, metric_name, alias, lambda m: m == F.lit(1.0))


_OUTCOME_TYPE = "array<struct<_i:int,metric_value:double,_ok:boolean,rows:bigint>>"

_SPEC_SCHEMA = ("_i int, rule_id string, constraint string, rule_type string, column_name string, "
                "metric_name string, level string, _fixed string")


def _outcome(i: int, s: _Spec, rows: Column) -> Column:
    """The per-group part of an outcome: metric and pass flag. Everything
    static about the constraint is joined on afterwards by index."""
    if s.metric_alias is None:
        value, ok = F.lit(None).cast("double"), F.lit(False)
    else:
        value = F.col(s.metric_alias).cast("double")
        ok = F.coalesce(s.passes(value), F.lit(False))
    return F.struct(F.lit(i).alias("_i"), value.alias("metric_value"), ok.alias("_ok"),
                    rows.cast("bigint").alias("rows"))


def verify_rules(df: DataFrame, rules: list[Rule],
                 parents: Callable[[str], DataFrame | None] | None = None,
                 group_cols: list[str] | None = None) -> DataFrame:
    """One outcome row per constraint (per group, when grouped).

    Columns: the group columns, then rule_id, constraint, rule_type,
    column_name, metric_name, metric_value, status, message, level and
    ``rows`` (the rows of the table or group). ``parents`` resolves a
    foreign-key rule's referenced table name to a DataFrame, or None when it
    is unknown. Only one-row-per-group aggregates are combined, so the
    result stays as small as the rule list times the number of groups.
    """
    keys = list(group_cols or [])
    plan = _Plan(df, keys, parents)
    for rule in rules:
        _plan_rule(plan, rule)
    key_cols = [qcol(k) for k in keys]
    index = {id(s): i for i, s in enumerate(plan.specs)}

    base = plan.grouped(df, *plan.aggs)
    base_specs = [s for s in plan.specs
                  if s.metric_alias is None or s.metric_alias.startswith(("_m", "_rows"))]
    entries = [_outcome(index[id(s)], s, F.col("_rows")) for s in base_specs]
    array = F.array(*entries) if entries else F.array().cast(_OUTCOME_TYPE)
    out = base.select(*key_cols, F.inline(array))
    for alias, branch in plan.branches.values():
        specs = [s for s in plan.specs if s.metric_alias == alias]
        if keys:
            # Groups whose key columns are all NULL have no branch row; they
            # still get an outcome, with a NULL metric.
            branch = base.select(*key_cols, "_rows").join(branch, keys, "left")
        else:
            branch = branch.withColumn("_rows", F.lit(None).cast("bigint"))
        part = branch.select(*key_cols, F.inline(F.array(
            *[_outcome(index[id(s)], s, F.col("_rows")) for s in specs])))
        out = out.unionByName(part)
    if plan.branches and not keys:
        # The outcome list is one row per constraint, so this window is tiny.
        out = out.withColumn("rows", F.max("rows").over(Window.partitionBy(F.lit(0))))
    meta = df.sparkSession.createDataFrame(
        [(i, s.rule.rule_id, s.constraint, s.rule_type, s.column_label, s.metric_name,
          s.rule.level, s.fixed_message) for i, s in enumerate(plan.specs)], _SPEC_SCHEMA)
    out = out.join(F.broadcast(meta), "_i")
    status = F.when(F.col("_ok"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE))
    message = F.coalesce(F.col("_fixed"), F.when(F.col("_ok"), F.lit("")).otherwise(F.concat(
        F.lit("Value: "), F.coalesce(F.col("metric_value").cast("string"), F.lit("null")),
        F.lit(" does not meet the constraint requirement!"))))
    return out.select(*key_cols, "rule_id", "constraint", "rule_type", "column_name",
                      "metric_name", "metric_value", status.alias("status"),
                      message.alias("message"), "level", "rows")


def check_outcomes(specs: list[tuple[DataFrame, Rule]],
                   parents: Callable[[str], DataFrame | None] | None = None) -> DataFrame:
    """Run rules that may target different tables; rules on the same table share
    one plan. Returns constraint, column_name, metric_name, metric_value, status."""
    by_table: dict[int, tuple[DataFrame, list[Rule]]] = {}
    for df, rule in specs:
        by_table.setdefault(id(df), (df, []))[1].append(rule)
    parts = [verify_rules(df, rules, parents) for df, rules in by_table.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint", "column_name", "metric_name", "metric_value", "status")
