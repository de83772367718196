"""Rule-catalog operators: registry lookups, rule normalization, merging,
auditing, column repair, and rule suggestion and refinement.

All of them take and return DataFrames covering every dataset at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.vocabulary import (finite_or_null, normalized_level, normalized_type)
from .history import base_rule_id, latest_run

DEFAULT_RULESET_SUFFIX = "__DEFAULT"

NORMALIZED_COLUMNS = ["rule_id", "ruleset_id", "dataset_name", "rule_type", "column_name",
                      "level", "threshold", "min_value", "max_value", "allowed_values", "params"]

# Rule content that makes two rules the same rule.
CONTENT = ["rule_type", "_col_upper", "level", "threshold", "_allowed_sorted", "min_value",
           "max_value"]


def active_datasets(datasets: DataFrame) -> DataFrame:
    """Sorted distinct names of datasets whose is_active is true or NULL."""
    return (datasets.where(F.coalesce(F.col("is_active"), F.lit(True)))
            .select("dataset_name").distinct().orderBy("dataset_name"))


def chosen_rulesets(rulesets: DataFrame) -> DataFrame:
    """Per dataset, the active (is_active exactly true) ruleset of greatest
    version, ties to the greater ruleset_id."""
    return (rulesets.where(F.col("is_active") == F.lit(True))
            .groupBy("dataset_name")
            .agg(F.max(F.struct("version", "ruleset_id")).alias("r"))
            .select("dataset_name", F.col("r.ruleset_id").alias("ruleset_id"),
                    F.col("r.version").alias("version")))


def active_rules(rulesets: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw rules of each dataset's chosen ruleset, with its name and version."""
    chosen = chosen_rulesets(rulesets)
    return (rules.drop("dataset_name").join(chosen, "ruleset_id")
            .select("dataset_name", "ruleset_id", "version", "rule_id", "rule_type",
                    "column_name", "level", "threshold", "min_value", "max_value",
                    "allowed_values", "params_json"))


def normalize_rules(rules: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map rule rows of every vocabulary to one form.

    rule_type becomes one of the normalized types (NULL when unknown, with
    ``accepted`` false); level becomes ERROR, WARNING or INFO; NaN and
    infinite numbers become NULL; allowed_values and params_json are parsed
    from JSON (NULL when absent or invalid); column_name is trimmed.
    ``keep`` lists extra input columns to carry along.
    """
    rtype = normalized_type(F.col("rule_type"))
    out = rules.select(
        "rule_id", "ruleset_id", "dataset_name",
        rtype.alias("rule_type"),
        F.trim(F.col("column_name")).alias("column_name"),
        normalized_level(F.col("level")).alias("level"),
        finite_or_null(F.col("threshold")).alias("threshold"),
        finite_or_null(F.col("min_value")).alias("min_value"),
        finite_or_null(F.col("max_value")).alias("max_value"),
        F.from_json(F.col("allowed_values"), "array<string>").alias("allowed_values"),
        F.from_json(F.col("params_json"), "map<string,string>").alias("params"),
        rtype.isNotNull().alias("accepted"),
        *[F.col(c) for c in (keep or [])])
    return out


def _with_content(rules: DataFrame) -> DataFrame:
    return (rules.withColumn("_col_upper", F.upper(F.col("column_name")))
            .withColumn("_allowed_sorted", F.array_sort(F.col("allowed_values"))))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def dedupe_content(rules: DataFrame, by: list[str]) -> DataFrame:
    """Keep one rule per (``by`` columns, content): the earliest created_at
    (NULL last), then the smallest rule_id. An aggregate, not a sort."""
    ranked = _with_content(rules)
    payload = F.struct(*[F.col(c) for c in ranked.columns if c not in by + CONTENT])
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("rule_id"))
    kept = ranked.groupBy(*by, *CONTENT).agg(F.min_by(payload, order).alias("_k"))
    return kept.select(*by, *CONTENT, "_k.*").drop("_col_upper", "_allowed_sorted")


def merge_rules(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates (normalized, with created_at) whose content no existing rule
    of the same dataset has; one per content. Returns normalized columns
    with ruleset_id '<dataset>__DEFAULT'."""
    cand = dedupe_content(candidates, ["dataset_name"])
    cand = _with_content(cand)
    ex = _with_content(existing).select("dataset_name", *CONTENT)
    fresh = cand.join(ex, _null_safe_on(cand, ex, ["dataset_name"] + CONTENT), "left_anti")
    return fresh.select(
        "rule_id", F.concat(F.col("dataset_name"), F.lit(DEFAULT_RULESET_SUFFIX))
        .alias("ruleset_id"),
        *[c for c in NORMALIZED_COLUMNS if c not in ("rule_id", "ruleset_id")])


def default_ruleset_merge(rules: DataFrame) -> DataFrame:
    """For every dataset: the accepted rules of its other rulesets that its
    default ruleset '<dataset>__DEFAULT' lacks."""
    norm = normalize_rules(rules, keep=["created_at"]).where(F.col("accepted"))
    default_id = F.concat(F.col("dataset_name"), F.lit(DEFAULT_RULESET_SUFFIX))
    existing = norm.where(F.col("ruleset_id") == default_id)
    candidates = norm.where(F.col("ruleset_id") != default_id)
    return merge_rules(existing, candidates)


def missing_default_rulesets(rulesets: DataFrame, dataset_names: DataFrame,
                             created_at) -> DataFrame:
    """Ruleset rows '<dataset>__DEFAULT', version 1, active, for the given
    datasets that do not have one yet."""
    have = rulesets.select("ruleset_id")
    wanted = dataset_names.select("dataset_name").distinct().withColumn(
        "ruleset_id", F.concat(F.col("dataset_name"), F.lit(DEFAULT_RULESET_SUFFIX)))
    new = wanted.join(have, "ruleset_id", "left_anti")
    return new.select(
        "ruleset_id", "dataset_name", F.lit(1).alias("version"), F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("prompt_text"),
        F.lit("default ruleset").alias("description"),
        F.lit("tableaudit").alias("created_by"),
        F.lit(created_at).cast("timestamp").alias("created_at"))


def schema_catalog(spark, tables: dict[str, StructType], datasets: DataFrame) -> DataFrame:
    """(dataset_name, columns) for every registered dataset whose table exists.

    ``tables`` maps object names to their schemas (read from table metadata,
    no data). Datasets whose table is missing are absent from the result.
    """
    rows = [(name, [f.name for f in schema.fields]) for name, schema in tables.items()]
    schemas = spark.createDataFrame(rows, "object_name string, columns array<string>")
    return datasets.select("dataset_name", "object_name").join(schemas, "object_name") \
        .select("dataset_name", "columns")


def _column_known(columns: Column, name: Column) -> Column:
    return F.exists(columns, lambda c: F.lower(c) == F.lower(name))


def audit_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (rule_id, problem): unsupported_type, unknown_dataset,
    unknown_column or missing_parameter. Clean rules give no row."""
    norm = normalize_rules(rules)
    joined = norm.join(catalog, "dataset_name", "left")
    t = F.col("rule_type")
    known_dataset = F.col("columns").isNotNull()
    parts = F.filter(F.transform(F.split(F.col("column_name"), ","), lambda x: F.trim(x)),
                     lambda x: x != "")
    all_known = F.coalesce(F.forall(parts, lambda p: _column_known(F.col("columns"), p)),
                           F.lit(False))
    col_known = F.when(t == "UNIQUENESS", all_known & (F.size(parts) > 0)).otherwise(
        F.coalesce(_column_known(F.col("columns"), F.col("column_name")), F.lit(False)))
    params = F.col("params")
    missing = (
        ((t == "RANGE") & F.col("min_value").isNull() & F.col("max_value").isNull())
        | ((t == "MIN_VALUE") & F.col("min_value").isNull())
        | ((t == "MAX_VALUE") & F.col("max_value").isNull())
        | ((t == "DOMAIN") & F.coalesce(F.size(F.col("allowed_values")) <= 0, F.lit(True)))
        | (t.isin("GREATER_OR_EQUAL", "LESS_OR_EQUAL", "SIZE_GREATER_THAN")
           & F.col("threshold").isNull())
        | ((t == "FOREIGN_KEY")
           & (F.try_element_at(params, F.lit("referenced_table")).isNull()
              | F.try_element_at(params, F.lit("referenced_column")).isNull())))
    problems = F.array(
        F.when(~F.col("accepted"), F.lit("unsupported_type")),
        F.when(~known_dataset, F.lit("unknown_dataset")),
        F.when(F.col("accepted") & known_dataset & (t != "SIZE_GREATER_THAN") & ~col_known,
               F.lit("unknown_column")),
        F.when(F.col("accepted") & F.coalesce(missing, F.lit(False)), F.lit("missing_parameter")))
    return (joined.select("rule_id", "dataset_name",
                          F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


def repair_rule_columns(rules: DataFrame, catalog: DataFrame,
                        min_similarity: float = 0.6) -> DataFrame:
    """For rules naming a column their (existing) table lacks, the most
    similar existing column by normalized edit distance; repaired_column is
    it when the similarity reaches ``min_similarity``.

    Each rule is compared with its own table's column list (a schema, so
    bounded in size) inside one row; no rule-by-column pairs are shuffled.
    """
    norm = normalize_rules(rules).where(F.col("column_name").isNotNull())
    joined = norm.join(catalog, "dataset_name")
    unknown = joined.where(~_column_known(F.col("columns"), F.col("column_name")))
    req = F.lower(F.col("column_name"))

    def score(c):
        dist = F.levenshtein(req, F.lower(c))
        longest = F.greatest(F.length(req), F.length(c))
        sim = F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - dist / longest)
        return F.struct((-sim).alias("neg"), c.alias("name"))

    best = F.array_min(F.transform(F.col("columns"), score))
    out = unknown.select("rule_id", F.col("column_name").alias("requested"),
                         best.alias("_b"))
    return out.select(
        "rule_id", "requested", F.col("_b.name").alias("best"),
        (-F.col("_b.neg")).alias("similarity"),
        F.when(-F.col("_b.neg") >= F.lit(min_similarity), F.col("_b.name"))
        .alias("repaired_column"))


def floor2(c: Column) -> Column:
    """A fraction floored to 2 decimals: never above it, and 0.29 stays 0.29."""
    nearest = F.round(c * 100.0) / 100.0
    return F.when(nearest <= c, nearest).otherwise(F.floor(c * 100.0) / 100.0)


def suggest_rules(metrics: DataFrame) -> DataFrame:
    """Candidate rules from each dataset's latest stored profile.

    COMPLETENESS at the observed completeness floored to 2 decimals; RANGE at
    the observed extremes when both exist and are not NaN; UNIQUENESS when a
    complete column's distinct estimate reaches 99% of the table size; and
    SIZE_GREATER_THAN 0 for a non-empty table. A metric stored twice with
    different values is ambiguous and its suggestion is skipped.
    """
    latest_ts = metrics.groupBy("dataset_name").agg(F.max("run_ts").alias("_ts"))
    latest = metrics.join(latest_ts, (metrics["dataset_name"] == latest_ts["dataset_name"])
                          & (metrics["run_ts"] == latest_ts["_ts"]), "left_semi")
    per = (latest.groupBy("dataset_name", "column_name",
                          F.lower(F.col("metric_name")).alias("m"))
           .agg(F.min("metric_value").alias("lo"), F.max("metric_value").alias("hi"),
                F.count_if(F.col("metric_value").isNull()).alias("nulls"),
                F.count(F.lit(1)).alias("n")))
    clear = (F.col("nulls") == 0) & (F.col("lo") == F.col("hi")) | (F.col("nulls") == F.col("n"))
    per = per.withColumn("v", F.when(clear, F.col("lo")))\
             .withColumn("ok", clear)

    def metric(name):
        return F.max(F.when(F.col("m") == name, F.col("v")))

    def unambiguous(name):
        return F.coalesce(F.min(F.when(F.col("m") == name, F.col("ok"))), F.lit(False))

    wide = (per.groupBy("dataset_name", "column_name")
            .agg(metric("completeness").alias("completeness"),
                 unambiguous("completeness").alias("completeness_ok"),
                 metric("minimum").alias("minimum"), unambiguous("minimum").alias("minimum_ok"),
                 metric("maximum").alias("maximum"), unambiguous("maximum").alias("maximum_ok"),
                 metric("approxcountdistinct").alias("distinct"),
                 unambiguous("approxcountdistinct").alias("distinct_ok"),
                 metric("size").alias("size"), unambiguous("size").alias("size_ok")))
    sizes = wide.where(F.col("column_name") == "*").select(
        "dataset_name", F.col("size").alias("table_size"), F.col("size_ok").alias("table_size_ok"))
    cols = wide.where(F.col("column_name") != "*").join(sizes, "dataset_name", "left")
    null_d = F.lit(None).cast("double")

    def suggestion(rtype, cond, threshold, lo, hi, why):
        return F.when(cond, F.struct(F.lit(rtype).alias("rule_type"),
                                     threshold.cast("double").alias("threshold"),
                                     lo.cast("double").alias("min_value"),
                                     hi.cast("double").alias("max_value"),
                                     why.alias("explanation")))

    comp = F.col("completeness")
    has_range = (F.col("minimum_ok") & F.col("maximum_ok") & F.col("minimum").isNotNull()
                 & F.col("maximum").isNotNull() & ~F.isnan("minimum") & ~F.isnan("maximum"))
    is_unique = (F.col("completeness_ok") & F.col("distinct_ok") & F.coalesce(
        F.col("table_size_ok"), F.lit(False)) & (comp == 1.0)
        & (F.col("distinct") >= 0.99 * F.col("table_size")))
    options = F.array(
        suggestion("COMPLETENESS", F.col("completeness_ok") & comp.isNotNull() & ~F.isnan(comp),
                   floor2(comp), null_d, null_d,
                   F.format_string("observed completeness %.4f", comp)),
        suggestion("RANGE", has_range, null_d, F.col("minimum"), F.col("maximum"),
                   F.lit("observed minimum and maximum")),
        suggestion("UNIQUENESS", F.coalesce(is_unique, F.lit(False)), null_d, null_d, null_d,
                   F.lit("complete column with a distinct value per row")))
    col_rules = cols.select("dataset_name", "column_name",
                            F.explode(F.filter(options, lambda o: o.isNotNull())).alias("s"))
    size_rules = sizes.where(F.col("table_size_ok") & (F.col("table_size") > 0)).select(
        "dataset_name", F.lit("*").alias("column_name"),
        F.struct(F.lit("SIZE_GREATER_THAN").alias("rule_type"),
                 F.lit(0.0).alias("threshold"), null_d.alias("min_value"),
                 null_d.alias("max_value"), F.lit("table is not empty").alias("explanation"))
        .alias("s"))
    return col_rules.unionByName(size_rules).select(
        "dataset_name", "s.rule_type", "column_name", "s.threshold", "s.min_value",
        "s.max_value", "s.explanation")


def refine_rules(runs: DataFrame, results: DataFrame, rules: DataFrame,
                 dataset: str = "FACT_SALES") -> DataFrame:
    """Looser rules for the constraints that failed in the dataset's latest
    run: thresholds and bounds move to the observed metric."""
    latest = latest_run(runs, results).where(F.col("dataset_name") == F.lit(dataset)) \
        .select("run_id")
    failed = (results.join(latest, "run_id", "left_semi")
              .where(~F.coalesce(F.col("status") == "Success", F.lit(False))
                     & F.col("metric_value").isNotNull())
              .select(F.col("rule_id").alias("constraint"), "metric_value").dropDuplicates())
    norm = normalize_rules(rules).select("rule_id", "rule_type", "column_name", "threshold",
                                         "min_value", "max_value")
    joined = failed.join(norm, base_rule_id(F.col("constraint")) == norm["rule_id"])
    return refined_bounds(joined).select("rule_id", "constraint", "rule_type", "column_name",
                                         "new_threshold", "new_min", "new_max")


def refined_bounds(joined: DataFrame) -> DataFrame:
    """Given failed constraints with their rule fields and observed
    metric_value, the moved threshold or bound (other fields unchanged);
    constraints of other types are dropped."""
    t = F.col("rule_type")
    m = F.col("metric_value")
    lower_side = ((t == "RANGE") & F.col("constraint").endswith("_min")) | (t == "MIN_VALUE")
    upper_side = ((t == "RANGE") & F.col("constraint").endswith("_max")) | (t == "MAX_VALUE")
    out = joined.where((t == "COMPLETENESS") | lower_side | upper_side)
    return out.select(
        "*",
        F.when(t == "COMPLETENESS", m).otherwise(F.col("threshold")).alias("new_threshold"),
        F.when(lower_side, F.least(F.col("min_value"), m)).otherwise(F.col("min_value"))
        .alias("new_min"),
        F.when(upper_side, F.greatest(F.col("max_value"), m)).otherwise(F.col("max_value"))
        .alias("new_max"))


def rule_coverage(rulesets: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per dataset (whose table exists) and column: how many accepted rules of
    the dataset's active ruleset name it, their sorted types, and whether it
    is covered at all. Table rules (no column) are listed under '*'.

    Each dataset's columns come from its table's schema; rules are matched
    to columns case-insensitively, so the join is on (dataset, lower-cased
    column), one row per schema column.
    """
    chosen = chosen_rulesets(rulesets).select("ruleset_id")
    active = (normalize_rules(rules).where(F.col("accepted"))
              .join(chosen, "ruleset_id", "left_semi")
              .select("dataset_name",
                      F.coalesce(F.lower("column_name"), F.lit("*")).alias("_c"), "rule_type"))
    columns = catalog.select("dataset_name", F.explode(F.array_union(
        F.col("columns"), F.array(F.lit("*")))).alias("column_name"))
    per_col = (active.groupBy("dataset_name", "_c")
               .agg(F.count(F.lit(1)).alias("rules"),
                    F.array_sort(F.collect_set("rule_type")).alias("rule_types")))
    joined = columns.join(per_col, (columns["dataset_name"] == per_col["dataset_name"])
                          & (F.lower(columns["column_name"]) == per_col["_c"]), "left")
    return joined.select(
        columns["dataset_name"], "column_name",
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("rule_types", F.array().cast("array<string>")).alias("rule_types"),
        (F.coalesce("rules", F.lit(0)) > 0).alias("covered"))
