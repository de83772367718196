"""Queries over the run history: runs, constraint outcomes, bad rows and
profiling metrics.

The run log may hold a run twice, as a RUNNING row and as its final row with
the same run_id and start time. Every reader here goes through
:func:`current_runs`, which keeps one row per run, so no result is ever
doubled by the RUNNING row. "Latest" choices are aggregates (``max_by`` over
an ordering struct) rather than sorts, so they combine map-side and never
move a whole group into one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vocabulary import normalized_level
from .transforms import utc_date, utc_day_bounds

RUNNING = "RUNNING"
SUCCESS = "Success"


def _status_norm(c: Column) -> Column:
    return F.upper(F.trim(c))


def _failed(status: Column) -> Column:
    """A result failed unless its status is exactly Success (NULL fails)."""
    return ~F.coalesce(status == F.lit(SUCCESS), F.lit(False))


def base_rule_id(rule_id: Column) -> Column:
    """The rule id of a stored constraint: a range rule's two halves end in
    _min and _max."""
    return F.regexp_replace(rule_id, "_(min|max)$", "")


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id, the finished row preferred over the RUNNING one.

    Among several finished rows the greatest finished_at, then the greatest
    status wins. ``status`` is trimmed and upper-cased; ``failed_constraints``
    is the stored failed count; ``finished`` is false only for a run that has
    nothing but its RUNNING row.
    """
    status = _status_norm(F.col("status"))
    final = F.coalesce(status != F.lit(RUNNING), F.lit(True))
    payload = F.struct(
        F.col("dataset_name"), F.col("ruleset_id"), F.col("run_type"), F.col("started_at"),
        F.col("finished_at"), status.alias("status"), F.col("total_rows"),
        F.col("failed_rows").alias("failed_constraints"), final.alias("finished"))
    order = F.struct(final, F.col("finished_at"), status)
    return (runs.groupBy("run_id").agg(F.max_by(payload, order).alias("r"))
            .select("run_id", "r.*"))


def latest_run(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Each dataset's most recently started run that has constraint results;
    ties go to the greater run_id."""
    cur = current_runs(runs)
    with_results = cur.join(results.select("run_id").distinct(), "run_id", "left_semi")
    payload = F.struct("run_id", "started_at", "finished_at", "status", "total_rows")
    return (with_results.groupBy("dataset_name")
            .agg(F.max_by(payload, F.struct("started_at", "run_id")).alias("r"))
            .select("dataset_name", "r.*"))


def _chosen_runs(runs: DataFrame, results: DataFrame, run_id: str | None,
                 dataset: str | None) -> DataFrame:
    """run_id rows to report: the given run, or the latest run of one dataset
    (or of every dataset when ``dataset`` is None)."""
    if run_id is not None:
        return runs.sparkSession.createDataFrame([(run_id,)], "run_id string")
    latest = latest_run(runs, results)
    if dataset is not None:
        latest = latest.where(F.col("dataset_name") == F.lit(dataset))
    return latest.select("run_id")


def run_detail(runs: DataFrame, results: DataFrame, run_id: str | None = None,
               dataset: str = "FACT_SALES") -> DataFrame:
    """A run's header joined to each of its results, ordered by rule and column."""
    chosen = _chosen_runs(runs, results, run_id, dataset)
    header = current_runs(runs).join(chosen, "run_id", "left_semi").select(
        "run_id", "dataset_name", "started_at", F.col("status").alias("run_status"),
        "total_rows")
    res = results.join(chosen, "run_id", "left_semi").select(
        "run_id", "rule_id", "rule_type", "column_name", "status", "message", "metric_name",
        "metric_value")
    return (header.join(res, "run_id")
            .orderBy(F.col("rule_id").asc_nulls_last(), F.col("column_name").asc_nulls_last())
            .select("run_id", "dataset_name", "started_at", "run_status", "total_rows",
                    "rule_id", "rule_type", "column_name", "status", "message", "metric_name",
                    "metric_value"))


def latest_run_report(runs: DataFrame, results: DataFrame,
                      dataset: str = "FACT_SALES") -> DataFrame:
    """The dataset's latest finished validation run that has results: each
    (deduplicated) outcome with the run's check totals and pass rate."""
    status = _status_norm(F.col("status"))
    finished = (runs.where((F.col("dataset_name") == F.lit(dataset))
                           & (_status_norm(F.col("run_type")) == "VALIDATION")
                           & (status != RUNNING))
                .groupBy("run_id")
                .agg(F.max_by(F.struct("started_at", "total_rows"),
                              F.struct("finished_at", status)).alias("r"))
                .select("run_id", "r.started_at", "r.total_rows"))
    with_results = finished.join(results.select("run_id").distinct(), "run_id", "left_semi")
    chosen = (with_results.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
              .limit(1))
    rows = results.join(F.broadcast(chosen), "run_id").dropDuplicates()
    totals = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_checks"),
                                        F.count_if(~_failed(F.col("status"))).alias("passed"))
    out = rows.join(totals, "run_id")
    return out.select(
        "run_id", "started_at", "total_rows", "rule_id", "rule_type", "column_name", "status",
        "metric_value", "total_checks", "passed",
        (F.col("total_checks") - F.col("passed")).alias("failed"),
        _pass_rate(F.col("passed"), F.col("total_checks"), 0.0).alias("pass_rate"))


def _pass_rate(passed: Column, total: Column, empty_value) -> Column:
    rate = F.bround(F.try_divide(passed.cast("double") * 100.0, total.cast("double")), 2)
    return F.when(total > 0, rate).otherwise(F.lit(empty_value).cast("double"))


def run_scorecard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Checks, passes, failures, rows scanned and pass rate per validation run,
    plus one total line per dataset (scope 'dataset', run_id NULL)."""
    cur = current_runs(runs).where(_status_norm(F.col("run_type")) == "VALIDATION")
    counts = (results.dropDuplicates().groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("total_checks"),
                   F.count_if(~_failed(F.col("status"))).alias("passed")))
    per_run = (cur.join(counts, "run_id", "left")
               .select(F.lit("run").alias("scope"), "dataset_name", "run_id",
                       F.coalesce("total_checks", F.lit(0)).cast("bigint").alias("total_checks"),
                       F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
                       F.col("total_rows").alias("rows_scanned")))
    per_run = per_run.withColumn("failed", F.col("total_checks") - F.col("passed"))
    per_dataset = (per_run.groupBy("dataset_name")
                   .agg(F.sum("total_checks").alias("total_checks"),
                        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"),
                        F.sum("rows_scanned").alias("rows_scanned"))
                   .select(F.lit("dataset").alias("scope"), "dataset_name",
                           F.lit(None).cast("string").alias("run_id"), "total_checks",
                           "passed", "failed", "rows_scanned"))
    cols = ["scope", "dataset_name", "run_id", "total_checks", "passed", "failed",
            "rows_scanned"]
    out = per_run.select(*cols).unionByName(per_dataset.select(*cols))
    return out.withColumn("pass_rate", _pass_rate(F.col("passed"), F.col("total_checks"), 0.0))


def failed_constraints(runs: DataFrame, results: DataFrame,
                       run_id: str | None = None) -> DataFrame:
    """Result rows of a run (default: each dataset's latest run) whose status
    is not exactly Success."""
    chosen = _chosen_runs(runs, results, run_id, None)
    names = current_runs(runs).select("run_id", "dataset_name")
    res = results.join(chosen, "run_id", "left_semi").where(_failed(F.col("status")))
    return (res.join(names, "run_id", "left")
            .select("dataset_name", "run_id", "rule_id", "rule_type", "column_name", "status",
                    "message", "metric_value"))


def bad_rows_for_run(bad_rows: DataFrame, run_id: str | None = None,
                     rule_id: str | None = None, limit: int = 100) -> DataFrame:
    """Stored bad rows of one run ordered by rule, key and row, or the first
    ``limit`` of one rule. The default run is the one with the most bad rows
    (ties to the smallest run_id)."""
    if run_id is None:
        top = (bad_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("run_id")).limit(1).select("run_id"))
        rows = bad_rows.join(F.broadcast(top), "run_id", "left_semi")
    else:
        rows = bad_rows.where(F.col("run_id") == F.lit(run_id))
    order = [F.col("rule_id").asc_nulls_last(), F.col("primary_key").asc_nulls_last(),
             F.col("row_json").asc_nulls_last()]
    if rule_id is not None:
        return rows.where(F.col("rule_id") == F.lit(rule_id)).orderBy(*order).limit(limit)
    return rows.orderBy(*order)


def run_status_counts(runs: DataFrame) -> DataFrame:
    """Runs per run type and (trimmed, upper-cased) status, one row per run."""
    return (current_runs(runs).groupBy("run_type", "status")
            .agg(F.count_distinct("run_id").alias("runs")))


def search_rules(datasets: DataFrame, rulesets: DataFrame, rules: DataFrame,
                 text: str = "sales", only_active: bool = False,
                 rule_type: str | None = None, column: str | None = None) -> DataFrame:
    """Rules whose dataset or object name contains ``text`` (case-insensitive),
    active rulesets first, then newest version, then newest rule."""
    needle = text.lower()
    rs = rulesets.select("ruleset_id", "dataset_name", "version", "is_active")
    ds = datasets.select("dataset_name", "object_name")
    joined = (rules.select("rule_id", "ruleset_id", "dataset_name", "rule_type", "column_name",
                           "level", "created_at")
              .join(rs, ["ruleset_id", "dataset_name"])
              .join(ds, "dataset_name"))
    match = (F.lower(F.col("dataset_name")).contains(needle)
             | F.coalesce(F.lower(F.col("object_name")).contains(needle), F.lit(False)))
    out = joined.where(match)
    if only_active:
        out = out.where(F.col("is_active") == F.lit(True))
    if rule_type is not None:
        out = out.where(F.lower(F.col("rule_type")) == rule_type.lower())
    if column is not None:
        out = out.where(F.lower(F.col("column_name")) == column.lower())
    return (out.orderBy(F.coalesce(F.col("is_active"), F.lit(False)).desc(),
                        F.col("version").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                        F.col("rule_id").asc())
            .select("dataset_name", "object_name", "ruleset_id", "version", "is_active",
                    "rule_id", "rule_type", "column_name", "level", "created_at"))


def recent_runs(runs: DataFrame, text: str = "fact", n: int = 10) -> DataFrame:
    """The last ``n`` runs of datasets whose name contains ``text``."""
    cur = current_runs(runs).where(F.lower(F.col("dataset_name")).contains(text.lower()))
    return (cur.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
            .limit(n)
            .select("run_id", "dataset_name", "run_type", "started_at", "finished_at", "status",
                    "total_rows"))


def latest_run_bad_rows(runs: DataFrame, bad_rows: DataFrame, text: str = "sales") -> DataFrame:
    """All bad rows of the newest run, among datasets matching ``text``, that
    stored any, with the run's start time."""
    cur = (current_runs(runs).where(F.lower(F.col("dataset_name")).contains(text.lower()))
           .select("run_id", "started_at"))
    with_rows = cur.join(bad_rows.select("run_id").distinct(), "run_id", "left_semi")
    top = with_rows.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc()).limit(1)
    return (bad_rows.join(F.broadcast(top), "run_id")
            .select("run_id", "dataset_name", "rule_id", "primary_key", "row_json",
                    "violation_msg", "created_at", "started_at"))


def rule_failure_summary(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Result counts per rule, type, column and status in each dataset's newest run."""
    latest = latest_run(runs, results).select("dataset_name", "run_id")
    res = results.join(latest, "run_id").dropDuplicates()
    return (res.groupBy("dataset_name", "run_id", "rule_id", "rule_type", "column_name", "status")
            .agg(F.count(F.lit(1)).alias("results")))


def rule_incidents(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Unbroken series of failing runs of each rule, with the run that ended them.

    A rule fails in a run if any of its results there isn't a Success. Its runs are taken
    by start time, then run_id; runs without results for it break no series. All runs
    up to and including the next passing one have the same number of passes before
    them, so that number names the series. Runs grow with the history, so they are
    joined by sorting and never collected for a broadcast.
    """
    verdicts = (results.where(F.col("rule_id").isNotNull())
                .groupBy("run_id", base_rule_id(F.col("rule_id")).alias("rule_id"))
                .agg(F.bool_or(_failed(F.col("status"))).alias("failed")))
    ordered = verdicts.join(current_runs(runs).select("run_id", "dataset_name", "started_at").hint("merge"), "run_id")
    before = (Window.partitionBy("dataset_name", "rule_id").orderBy("started_at", "run_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    series = ordered.withColumn("passes", F.coalesce(F.count_if(~F.col("failed")).over(before), F.lit(0)))
    first = F.min(F.when(F.col("failed"), F.struct("started_at", "run_id")))
    return (series.groupBy("dataset_name", "rule_id", "passes")
            .agg(first.alias("first"), F.count_if("failed").alias("failed_runs"),
                 F.max(F.when(~F.col("failed"), F.col("started_at"))).alias("resolved_at"))
            .where("failed_runs > 0")
            .select("dataset_name", "rule_id", F.col("first.run_id").alias("first_run_id"),
                    F.col("first.started_at").alias("opened_at"), "failed_runs", "resolved_at"))


def constraint_results(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Each stored outcome with its rule's type and column from the catalog.

    The outcome's rule_id, less a trailing _min or _max, is looked up; a
    found rule gives its trimmed upper-cased type (UNKNOWN if NULL) and its
    column; an unmatched one gives UNKNOWN and keeps the outcome's column.
    """
    catalog = rules.select(F.col("rule_id").alias("_rid"),
                           F.upper(F.trim(F.col("rule_type"))).alias("_type"),
                           F.col("column_name").alias("_col"), F.lit(True).alias("_found"))
    joined = results.join(catalog, base_rule_id(F.col("rule_id")) == F.col("_rid"), "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "run_id", "rule_id",
        F.when(found, F.coalesce(F.col("_type"), F.lit("UNKNOWN")))
        .otherwise(F.lit("UNKNOWN")).alias("rule_type"),
        F.when(found, F.col("_col")).otherwise(F.col("column_name")).alias("column_name"),
        "status", "metric_name", "metric_value", "created_at")


def severity_rollup(results: DataFrame, rules: DataFrame, runs: DataFrame) -> DataFrame:
    """One check per run and severity level: its constraints, failures and status."""
    levels = rules.select(F.col("rule_id").alias("_rid"), normalized_level(F.col("level"))
                          .alias("_level"))
    res = results.dropDuplicates().join(levels, base_rule_id(F.col("rule_id")) == F.col("_rid"),
                                        "left")
    res = res.withColumn("level", F.coalesce(F.col("_level"), F.lit("WARNING")))
    names = runs.groupBy("run_id").agg(F.max("dataset_name").alias("dataset_name"))
    rolled = (res.groupBy("run_id", "level")
              .agg(F.count(F.lit(1)).alias("constraints"),
                   F.count_if(_failed(F.col("status"))).alias("failed"))
              .join(names, "run_id", "left"))
    return rolled.select(
        "run_id", "level", "dataset_name",
        F.concat_ws("-", F.col("dataset_name"), F.col("level"), F.lit("constraints"))
        .alias("check_name"),
        "constraints", "failed",
        F.when(F.col("failed") > 0, F.col("level")).otherwise(F.lit(SUCCESS)).alias("status"))


# ---------------------------------------------------------------- profiles

def _latest_rows(metrics: DataFrame) -> DataFrame:
    latest = metrics.groupBy("dataset_name").agg(F.max("run_ts").alias("_ts"))
    return metrics.join(latest, (metrics["dataset_name"] == latest["dataset_name"])
                        & (metrics["run_ts"] == latest["_ts"]), "left_semi")


def latest_profile(metrics: DataFrame, dataset: str | None = None) -> DataFrame:
    """All metric rows of each dataset's most recent profiling run, ordered."""
    if dataset is not None:
        metrics = metrics.where(F.col("dataset_name") == F.lit(dataset))
    return (_latest_rows(metrics)
            .orderBy("dataset_name", "column_name", "metric_name")
            .select("dataset_name", "column_name", "metric_name", "metric_value", "run_ts"))


def profile_metric_map(metrics: DataFrame) -> DataFrame:
    """One metric-name to value map per column of each latest profile (a
    repeated metric keeps its greatest value)."""
    per_metric = (_latest_rows(metrics)
                  .groupBy("dataset_name", "column_name", "metric_name")
                  .agg(F.max("metric_value").alias("v")))
    return (per_metric.groupBy("dataset_name", "column_name")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col("metric_name"), F.col("v"))))).alias("metrics")))


def _metric(name: str) -> Column:
    return F.max(F.when(F.lower(F.col("metric_name")) == name.lower(), F.col("metric_value")))


PRESENCE_LABELS = [(99.0, "almost always present"), (95.0, "mostly present"),
                   (80.0, "some missing values")]
PRESENCE_ELSE = "many missing values"
VARIETY_LABELS = [(10.0, "small set of categories"), (100.0, "moderate variety")]
VARIETY_ELSE = "high cardinality"


def profile_summary(metrics: DataFrame) -> DataFrame:
    """Per column of each latest profile: inferred type, non-null percent,
    distinct estimate and plain-language notes."""
    wide = (_latest_rows(metrics).where(F.col("column_name") != "*")
            .groupBy("dataset_name", "column_name")
            .agg(_metric("Histogram.abs.String").alias("s"),
                 _metric("Histogram.abs.Integral").alias("i"),
                 _metric("Histogram.abs.Fractional").alias("f"),
                 _metric("Histogram.abs.Boolean").alias("b"),
                 _metric("Completeness").alias("completeness"),
                 _metric("ApproxCountDistinct").alias("approx_distinct")))
    counts = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("s", "i", "f", "b")]
    top = F.greatest(*counts)
    inferred = (F.when(top <= 0, "Unknown").when(counts[0] == top, "String")
                .when(counts[1] == top, "Integral").when(counts[2] == top, "Fractional")
                .otherwise("Boolean"))
    pct = F.bround(F.col("completeness") * 100.0, 2)
    presence = F.lit(PRESENCE_ELSE)
    for bound, label in reversed(PRESENCE_LABELS):
        presence = F.when(F.col("non_null_pct") >= bound, label).otherwise(presence)
    variety = F.lit(VARIETY_ELSE)
    for bound, label in reversed(VARIETY_LABELS):
        variety = F.when(F.col("approx_distinct") <= bound, label).otherwise(variety)
    return (wide.select("dataset_name", "column_name", inferred.alias("inferred_type"),
                        pct.alias("non_null_pct"), "approx_distinct")
            .withColumn("notes", F.concat_ws(", ", presence, variety)))


def profile_overview(metrics: DataFrame) -> DataFrame:
    """Each profiled dataset with its latest run time, number of runs, size and
    number of profiled columns at the latest run."""
    runs = metrics.groupBy("dataset_name").agg(F.max("run_ts").alias("latest_run_ts"),
                                               F.count_distinct("run_ts").alias("runs"))
    latest = (_latest_rows(metrics).groupBy("dataset_name")
              .agg(F.max(F.when((F.lower(F.col("metric_name")) == "size")
                                & (F.col("column_name") == "*"), F.col("metric_value")))
                   .alias("row_count"),
                   F.count_distinct(F.when(F.col("column_name") != "*", F.col("column_name")))
                   .alias("columns_profiled")))
    return runs.join(latest, "dataset_name", "left").select(
        "dataset_name", "latest_run_ts", "runs", "row_count",
        F.coalesce("columns_profiled", F.lit(0)).cast("bigint").alias("columns_profiled"))


def metric_drop_anomalies(metrics: DataFrame, metric_name: str = "completeness",
                          threshold: float = 0.1) -> DataFrame:
    """Columns whose metric fell by at least ``threshold`` (absolute) between
    their dataset's last two runs of it. NULL and NaN values never flag."""
    per_run = (metrics.where(F.lower(F.col("metric_name")) == metric_name.lower())
               .groupBy("dataset_name", "column_name", "run_ts")
               .agg(F.max("metric_value").alias("v")))
    w = Window.partitionBy("dataset_name", "column_name").orderBy(F.col("run_ts").desc())
    last_two = per_run.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    pairs = (last_two.groupBy("dataset_name", "column_name")
             .agg(F.max(F.when(F.col("rn") == 2, F.col("run_ts"))).alias("prev_ts"),
                  F.max(F.when(F.col("rn") == 2, F.col("v"))).alias("prev_value"),
                  F.max(F.when(F.col("rn") == 1, F.col("run_ts"))).alias("latest_ts"),
                  F.max(F.when(F.col("rn") == 1, F.col("v"))).alias("latest_value")))
    drop = F.round(F.col("prev_value") - F.col("latest_value"), 9)
    ok = (F.col("prev_ts").isNotNull() & F.col("prev_value").isNotNull()
          & F.col("latest_value").isNotNull() & ~F.isnan("prev_value")
          & ~F.isnan("latest_value") & (F.col("prev_value") > 0) & (drop >= F.lit(threshold)))
    return (pairs.where(ok).select("dataset_name", "column_name", "prev_ts", "prev_value",
                                   "latest_ts", "latest_value", drop.alias("drop")))


def dataset_health_trend(runs: DataFrame, results: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per dataset and UTC day: finished validations, their checks and
    failures, pass rate, and the mean profiled completeness."""
    cur = current_runs(runs).withColumn("day", utc_date(F.col("started_at")))
    counted = ((_status_norm(F.col("run_type")) == "VALIDATION")
               & ~F.col("status").isin(RUNNING, "SKIPPED"))
    res = (results.dropDuplicates().groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(_failed(F.col("status"))).alias("nf")))
    per_run = cur.join(res, "run_id", "left")
    run_days = (per_run.groupBy("dataset_name", "day")
                .agg(F.count_if(counted).alias("validations"),
                     F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0)).alias("checks"),
                     F.coalesce(F.sum(F.when(counted, F.col("nf"))), F.lit(0)).alias("failed")))
    metric_days = (metrics.where(F.lower(F.col("metric_name")) == "completeness")
                   .groupBy("dataset_name", utc_date(F.col("run_ts")).alias("day"))
                   .agg(F.avg("metric_value").alias("mean_completeness")))
    all_days = (metrics.select("dataset_name", utc_date(F.col("run_ts")).alias("day"))
                .unionByName(cur.select("dataset_name", "day")).distinct())
    out = (all_days.join(run_days, ["dataset_name", "day"], "left")
           .join(metric_days, ["dataset_name", "day"], "left"))
    checks = F.coalesce(F.col("checks"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    rate = F.when(checks > 0, F.bround((checks - failed).cast("double") * 100.0 / checks, 2))
    return out.select("dataset_name", "day",
                      F.coalesce("validations", F.lit(0)).cast("bigint").alias("validations"),
                      checks.alias("checks"), failed.alias("failed"), rate.alias("pass_rate"),
                      "mean_completeness")


def latest_metrics_upsert(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Merge metric history into a current-value table keyed by (dataset,
    column, metric).

    Only history newer than a key's ``last_run_ts`` changes it, so applying
    the same history again changes nothing. Several rows at the newest run
    time keep the greatest value (NaN above numbers, NULL lowest).
    """
    key = ["dataset_name", "column_name", "metric_name"]
    incoming = history
    if target is not None:
        marks = target.select(*key, F.col("last_run_ts").alias("_mark"))
        incoming = (history.join(marks, key, "left")
                    .where(F.col("_mark").isNull() | (F.col("run_ts") > F.col("_mark")))
                    .drop("_mark"))
    updates = (incoming.groupBy(*key)
               .agg(F.max(F.struct(F.col("run_ts"), F.col("metric_value"))).alias("_top"),
                    F.count_distinct("run_ts").alias("_runs"))
               .select(*key, F.col("_top.metric_value").alias("_value"),
                       F.col("_top.run_ts").alias("_ts"), "_runs"))
    if target is None:
        return updates.select(*key, F.col("_value").alias("metric_value"),
                              F.col("_ts").alias("last_run_ts"), F.col("_runs").alias("runs"))
    merged = target.join(updates, key, "full")
    has_update = F.col("_ts").isNotNull()
    return merged.select(
        *key,
        F.when(has_update, F.col("_value")).otherwise(F.col("metric_value")).alias("metric_value"),
        F.when(has_update, F.col("_ts")).otherwise(F.col("last_run_ts")).alias("last_run_ts"),
        (F.coalesce(F.col("runs"), F.lit(0)) + F.coalesce(F.col("_runs"), F.lit(0)))
        .cast("bigint").alias("runs"))


# ---------------------------------------------------------------- data tables

def top_products(fact: DataFrame, products: DataFrame, as_of: str = "2025-12-31",
                 days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest summed sale amount over the
    ``days`` days ending on ``as_of`` (UTC), ranked 1..n."""
    day = date.fromisoformat(as_of)
    start, _ = utc_day_bounds(day - timedelta(days=days - 1))
    _, end = utc_day_bounds(day)
    window = fact.where((F.col("sale_timestamp") >= start) & (F.col("sale_timestamp") < end))
    # Sum per product before joining: the join then sees one row per product.
    totals = (window.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("total_amount").alias("total"))
              .where(F.col("total").isNotNull()))
    names = products.select("product_id", "product_name", "category")
    ranked = (totals.join(names, "product_id")
              .orderBy(F.col("total").desc(), F.col("product_id").asc()).limit(n))
    w = Window.orderBy(F.col("total").desc(), F.col("product_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                         "product_name", "category", "total")


def key_cardinality(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per table: rows, exact distinct non-null keys, NULL keys and keys that
    repeat. Counting per key first keeps a hot key to one row per task."""
    parts = []
    for name, df, key in tables:
        per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("c"))
        parts.append(per_key.agg(
            F.sum("c").alias("rows"),
            F.count_if(F.col("k").isNotNull()).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("c") > 1)).alias("repeated_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("distinct_keys").cast("bigint"), F.col("null_keys").cast("bigint"),
                    F.col("repeated_keys").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
