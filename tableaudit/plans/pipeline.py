"""Jobs that read the catalog and data tables and append to the run history.

A validation run appends a RUNNING row, then its constraint results and bad
rows, and the final run row last, so a reader that only trusts finished runs
never sees half-written results. Many batches of one dataset are validated
in one pass: the verifier groups by the batch date, so redoing a hundred
stopped runs costs one scan of their days rather than a hundred jobs.
Outcomes and bad rows are staged to Parquet folders once per dataset and day,
and every later step reads these small tables, so the data is not re-scanned
to compute run statuses. Runs of the same day share them: their rows are
multiplied only while they are written to the history.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import qcol, resolve_column
from ..operators.catalog import (chosen_rulesets, dedupe_content, default_ruleset_merge, floor2,
                                 missing_default_rulesets, normalize_rules)
from ..operators.checks import Rule, rules_from_rows, verify_rules
from ..operators.profile import profile_columns, profile_distinct_exact, profile_table
from ..operators.transforms import utc_date, utc_day_bounds
from ..operators.violations import bad_rows_capture
from ..session import new_folder, store
from ..sources.tables import Warehouse

log = logging.getLogger(__name__)

# Tables validated per day, and the timestamp column that assigns a row to its day.
BATCH_COLUMNS = {"fact_sales": "sale_timestamp"}

# Stands for the day in the outcomes of tables that are validated whole.
WHOLE_TABLE = date(1970, 1, 1)

OUTCOME_OUTPUT = ["rule_id", "constraint", "rule_type", "column_name", "metric_name",
                  "metric_value", "status"]


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def open_warehouse(spark: SparkSession, data_dir: str, write_dir: str | None = None) -> Warehouse:
    """A warehouse over ``data_dir`` whose appends go to ``write_dir`` (a fresh
    folder under the session's store when not given)."""
    return Warehouse(spark, data_dir, write_dir or new_folder(spark, "warehouse"))


@dataclass
class Dataset:
    name: str
    object_name: str
    primary_key: str | None


def registry(wh: Warehouse) -> list[Dataset]:
    """Active registry rows (is_active true or NULL). The registry is a small
    catalog table, read to the driver."""
    rows = (wh.read(S.T_DATASETS).where(F.coalesce(F.col("is_active"), F.lit(True)))
            .select("dataset_name", "object_name", "primary_key_column").collect())
    return [Dataset(r[0], r[1], r[2]) for r in rows]


def parent_resolver(wh: Warehouse, datasets: list[Dataset]):
    """Resolve a foreign key's referenced table, given as a dataset name or a
    table name, to the whole referenced table (None when unknown)."""
    by_name = {d.name: d for d in datasets}
    by_lower = {d.name.lower(): d for d in datasets}
    cache: dict[str, DataFrame | None] = {}

    def resolve(ref: str) -> DataFrame | None:
        if ref in cache:
            return cache[ref]
        d = by_name.get(ref) or by_lower.get(ref.lower())
        obj = d.object_name if d else ref
        cache[ref] = wh.read(obj) if wh.exists(obj) else None
        return cache[ref]
    return resolve


def ruleset_rules(wh: Warehouse, ruleset_id: str) -> list[Rule]:
    rows = (normalize_rules(wh.read(S.T_RULES)).where(F.col("ruleset_id") == ruleset_id)
            .orderBy("rule_id").collect())
    return rules_from_rows(rows)


def active_ruleset(wh: Warehouse, dataset: str) -> str | None:
    row = (chosen_rulesets(wh.read(S.T_RULESETS))
           .where(F.col("dataset_name") == dataset).first())
    return row["ruleset_id"] if row else None


def _run_rows(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, S.RUNS)


@dataclass
class ValidationWork:
    """One dataset to validate for one or more (run_id, batch_date, started_at) runs."""
    dataset: Dataset
    ruleset_id: str
    rules: list[Rule]
    runs: list[tuple[str, date, datetime]]


def _keep(df: DataFrame, persisted: list[DataFrame]) -> DataFrame:
    """Keep a batch slice (bounded by its days) for the run's several scans.
    A lost cached block is recomputed from the source, so executor loss only
    costs time."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.append(df)
    return df


def _plan_work(spark: SparkSession, wh: Warehouse, work: ValidationWork, finished_at: datetime,
               parents, cap: int, persisted: list[DataFrame]) -> tuple[DataFrame, DataFrame, dict[str, date]]:
    """Lazy outcome and bad-row frames of one dataset, once per ``_batch``, and each run's batch.

    Tables listed in BATCH_COLUMNS are sliced to each run's day (all days
    in one grouped pass) and the slice is cached for the run; other tables
    are checked whole, once, and the outcome is shared by the runs.
    """
    d, rules, runs = work.dataset, work.rules, work.runs
    table = wh.read(d.object_name)
    ts_col = resolve_column(table.columns, BATCH_COLUMNS.get(d.object_name))
    pk = resolve_column(table.columns, d.primary_key)
    if ts_col is not None:
        days = sorted({day for _, day, _ in runs})
        lo, _ = utc_day_bounds(days[0])
        _, hi = utc_day_bounds(days[-1])
        data = _keep(table.where((qcol(ts_col) >= lo) & (qcol(ts_col) < hi))
                     .withColumn("_batch", utc_date(qcol(ts_col)))
                     .where(F.col("_batch").isin(days)), persisted)
        outcomes = verify_rules(data, rules, parents, ["_batch"])
        # a day without rows forms no group, but it gets every constraint's outcome too
        idle = spark.createDataFrame([(day,) for day in days], "_batch date").join(
            data.select("_batch").distinct(), "_batch", "left_anti")
        nothing = verify_rules(table.where(F.lit(False)), rules, parents)
        outcomes = outcomes.unionByName(nothing.crossJoin(F.broadcast(idle)))
        bad = bad_rows_capture(data, pk, rules, dataset=d.name, run_id="",
                               created_at=finished_at, parents=parents, cap=cap,
                               group_cols=["_batch"])
        if "_batch" not in bad.columns:  # no rule looks at single rows
            bad = bad.withColumn("_batch", F.lit(None).cast("date"))
    else:
        whole = F.lit(WHOLE_TABLE).cast("date")
        outcomes = verify_rules(table, rules, parents).withColumn("_batch", whole)
        bad = bad_rows_capture(table, pk, rules, dataset=d.name, run_id="",
                               created_at=finished_at, parents=parents, cap=cap).withColumn("_batch", whole)
    outcomes = outcomes.withColumn("dataset_name", F.lit(d.name))
    batches = {rid: day if ts_col is not None else WHOLE_TABLE for rid, day, _ in runs}
    return outcomes, bad.select("_batch", *[c for c in S.BAD_ROWS.fieldNames() if c != "run_id"], "violating_rows"), batches


def _not_in(runs: DataFrame, history: DataFrame) -> DataFrame:
    """The runs that a history table holds no row of, so that a job restarted after a
    partial write never stores a run twice."""
    known = history.select("run_id").join(F.broadcast(runs.select("run_id")), "run_id", "left_semi").distinct()
    return runs.join(known, "run_id", "left_anti")


def run_validations(spark: SparkSession, wh: Warehouse, works: list[ValidationWork],
                    finished_at: datetime, parents, write_running: bool = True,
                    cap: int = 100) -> DataFrame:
    """Validate several datasets' runs and record everything.

    All datasets share one outcome job, one bad-row job and one append per
    history table. If that combined job fails, each dataset is retried on
    its own, so one dataset's failure does not stop the others. Returns one
    outcome row per run and constraint with the run's final status in
    ``run_status``.
    """
    if not works:
        return None
    if write_running:
        wh.append(S.T_RUNS, _run_rows(spark, [
            (rid, w.dataset.name, w.ruleset_id, "VALIDATION", started, None, "RUNNING", None,
             None, None) for w in works for rid, _, started in w.runs]))
    try:
        return _record(spark, wh, works, finished_at, parents, cap)
    except Exception as exc:
        if len(works) == 1:
            raise
        log.warning("combined validation failed (%s); validating datasets one by one", exc)
    parts = []
    for w in works:
        try:
            parts.append(_record(spark, wh, [w], finished_at, parents, cap))
        except Exception as exc:  # one dataset's failure must not stop the others
            log.warning("validation of %s failed: %s", w.dataset.name, exc)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _record(spark: SparkSession, wh: Warehouse, works: list[ValidationWork],
            finished_at: datetime, parents, cap: int) -> DataFrame:
    outcome_parts, bad_parts, batches, persisted = [], [], [], []
    for i, w in enumerate(works):
        o, b, days = _plan_work(spark, wh, w, finished_at, parents, cap, persisted)
        outcome_parts.append(o.withColumn("_work", F.lit(i)))
        bad_parts.append(b.withColumn("_work", F.lit(i)))
        batches.append(days)
    try:
        return _write_outcomes(spark, wh, works, finished_at, outcome_parts, bad_parts, batches)
    finally:
        for df in persisted:
            df.unpersist()


def _write_outcomes(spark: SparkSession, wh: Warehouse, works: list[ValidationWork],
                    finished_at: datetime, outcome_parts: list[DataFrame],
                    bad_parts: list[DataFrame], batches: list[dict[str, date]]) -> DataFrame:
    staged = store(reduce(DataFrame.unionByName, outcome_parts), "outcomes")
    staged_bad = store(reduce(DataFrame.unionByName, bad_parts), "bad-rows")
    batch = ["_work", "_batch"]
    runs = spark.createDataFrame([(rid, i, day) for i, days in enumerate(batches) for rid, day in days.items()],
                                 "run_id string, _work int, _batch date")

    def for_new_runs(rows: DataFrame, table: str) -> DataFrame:
        # the runs are broadcast, so that the rows multiply where they are written and are never shuffled
        new = _not_in(runs, wh.read(table)) if wh.exists(table) else runs
        return rows.join(F.broadcast(new), batch)

    wh.append(S.T_RESULTS, for_new_runs(staged, S.T_RESULTS).select(
        "run_id", F.col("constraint").alias("rule_id"), "rule_type", "column_name", "status",
        "message", "metric_name", "metric_value",
        F.lit(finished_at).cast("timestamp").alias("created_at")))
    writers = min(spark.sparkContext.defaultParallelism, sum(map(len, batches)))
    wh.append(S.T_BAD_ROWS, for_new_runs(staged_bad.repartition(writers), S.T_BAD_ROWS).select(*S.BAD_ROWS.fieldNames()))

    summary = {(r["_work"], r["_batch"]): r for r in staged.groupBy(*batch).agg(
        F.max("rows").alias("rows"),
        F.count_if(F.col("status") != "Success").alias("failed")).collect()}
    violations = {(r["_work"], r["_batch"]): r["v"] for r in staged_bad.groupBy(*batch, "rule_id")
                  .agg(F.max("violating_rows").alias("v")).groupBy(*batch)
                  .agg(F.sum("v").alias("v")).collect()}
    final = []
    for i, w in enumerate(works):
        for rid, day, started in w.runs:
            key = (i, batches[i][rid])
            s = summary.get(key)
            rows = (s["rows"] if s else 0) or 0
            failed = (s["failed"] if s else 0) or 0
            status = "SKIPPED" if rows == 0 else ("COMPLETED_WITH_ERRORS" if failed else "SUCCESS")
            final.append((rid, w.dataset.name, w.ruleset_id, "VALIDATION", started, finished_at,
                          status, int(rows), int(failed),
                          f"batch {day}: {failed} failed constraints, "
                          f"{violations.get(key) or 0} rule violations"))
    finished = wh.read(S.T_RUNS).where(F.upper(F.trim("status")) != "RUNNING")
    wh.append(S.T_RUNS, _not_in(_run_rows(spark, final), finished))
    statuses = spark.createDataFrame([(f[0], f[6]) for f in final], "run_id string, run_status string")
    return staged.join(F.broadcast(runs.join(statuses, "run_id")), batch).drop(*batch)


class CatalogSnapshot:
    """The small catalog tables read once per job: active registry rows,
    each dataset's chosen ruleset and the normalized rules per ruleset."""

    def __init__(self, wh: Warehouse):
        self.datasets = registry(wh)
        self.chosen = {r["dataset_name"]: r["ruleset_id"]
                       for r in chosen_rulesets(wh.read(S.T_RULESETS)).collect()}
        self.rules: dict[str, list] = {}
        for r in normalize_rules(wh.read(S.T_RULES)).orderBy("rule_id").collect():
            self.rules.setdefault(r["ruleset_id"], []).append(r)

    def ruleset_rules(self, ruleset_id: str | None) -> list[Rule]:
        return rules_from_rows(self.rules.get(ruleset_id, [])) if ruleset_id else []


def work_for(wh: Warehouse, snap: CatalogSnapshot, dataset: str, runs) -> ValidationWork | None:
    """The work item of a dataset, or None when its registry row, key,
    table, active ruleset or rules are missing."""
    d = next((x for x in snap.datasets if x.name == dataset), None)
    if d is None or not d.primary_key or not wh.exists(d.object_name):
        return None
    ruleset_id = snap.chosen.get(dataset)
    rules = snap.ruleset_rules(ruleset_id)
    if not rules:
        return None
    return ValidationWork(d, ruleset_id, rules, runs)


def _parse_day(value) -> date:
    return date.fromisoformat(value) if isinstance(value, str) else value


def validate_dataset_batch(spark: SparkSession, wh: Warehouse, dataset: str,
                           batch_date, run_id: str | None = None,
                           run_ts: datetime | None = None) -> DataFrame | None:
    """Validate one dataset's batch against its active ruleset and log the
    run. Returns the outcomes (with ``run_status``), or None when the
    dataset, its key, its active ruleset, its rules or its table is missing
    (then nothing is written)."""
    run_ts = run_ts or now_utc()
    snap = CatalogSnapshot(wh)
    day = _parse_day(batch_date)
    run_id = run_id or f"VAL-{dataset}-{day}-{uuid.uuid4().hex[:8]}"
    work = work_for(wh, snap, dataset, [(run_id, day, run_ts)])
    if work is None:
        return None
    return run_validations(spark, wh, [work], run_ts, parent_resolver(wh, snap.datasets))


def validate_datasets(spark: SparkSession, wh: Warehouse, names: list[str] | None,
                      batch_date, run_ts: datetime | None = None) -> DataFrame:
    """Validate several datasets for one batch date, each under its own run
    id, in one combined pass; a dataset that fails is logged and the others
    continue. Foreign-key rules read the referenced dataset's whole table."""
    run_ts = run_ts or now_utc()
    snap = CatalogSnapshot(wh)
    datasets = snap.datasets
    if names is None:
        names = sorted(d.name for d in datasets if d.name in snap.chosen)
    day = _parse_day(batch_date)
    works = []
    for name in names:
        try:
            w = work_for(wh, snap, name, [(f"VAL-{name}-{day}-{uuid.uuid4().hex[:8]}", day,
                                            run_ts)])
        except Exception as exc:  # one dataset's failure must not stop the others
            log.warning("validation of %s failed: %s", name, exc)
            w = None
        if w is not None:
            works.append(w)
    schema = ("dataset_name string, rule_id string, constraint string, rule_type string, "
              "column_name string, metric_name string, metric_value double, status string, "
              "run_status string")
    out = run_validations(spark, wh, works, run_ts, parent_resolver(wh, datasets))
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select("dataset_name", *OUTCOME_OUTPUT, "run_status")


def stopped_validations(runs: DataFrame) -> DataFrame:
    """Validation runs that have a RUNNING row and no other row."""
    status = F.upper(F.trim(F.col("status")))
    per_run = (runs.where(F.upper(F.trim(F.col("run_type"))) == "VALIDATION")
               .groupBy("run_id")
               .agg(F.count_if(status != "RUNNING").alias("_final"),
                    F.min_by(F.struct("dataset_name", "ruleset_id", "started_at"),
                             F.when(status == "RUNNING", F.col("started_at"))).alias("r")))
    return (per_run.where((F.col("_final") == 0) & F.col("r").isNotNull())
            .select("run_id", "r.dataset_name", "r.ruleset_id", "r.started_at",
                    utc_date(F.col("r.started_at")).alias("batch_date")))


def resume_stopped_validations(spark: SparkSession, wh: Warehouse,
                               run_ts: datetime | None = None) -> DataFrame:
    """Redo every stopped validation under its own run id and start time,
    appending only the final run row. All stopped runs of a dataset are
    redone in one grouped pass against the dataset's active ruleset.
    Returns the runs found (before the redo); a second call finds none of
    the runs it redid."""
    run_ts = run_ts or now_utc()
    found = stopped_validations(wh.read(S.T_RUNS)).orderBy("run_id").collect()
    result = spark.createDataFrame(
        [tuple(r) for r in found],
        "run_id string, dataset_name string, ruleset_id string, started_at timestamp, "
        "batch_date date")
    snap = CatalogSnapshot(wh)
    parents = parent_resolver(wh, snap.datasets)
    groups: dict[str, list] = {}
    for r in found:
        groups.setdefault(r["dataset_name"], []).append(r)
    works = []
    for name, runs in groups.items():
        w = work_for(wh, snap, name,
                      [(r["run_id"], r["batch_date"], r["started_at"]) for r in runs])
        if w is not None:
            works.append(w)
    run_validations(spark, wh, works, run_ts, parents, write_running=False)
    return result


def refine_until_pass(spark: SparkSession, table: DataFrame, rules: list[Rule],
                      parents=None, max_rounds: int = 2) -> DataFrame:
    """Verify, loosen failing completeness, range and extreme-value rules to
    the observed metric, and verify again, for at most ``max_rounds`` rounds
    (stopping early when nothing changes). Each round is one distributed
    verification; only the small outcome list reaches the driver."""
    loosenable = {"COMPLETENESS", "RANGE", "MIN_VALUE", "MAX_VALUE"}
    current = {r.rule_id: r for r in rules}
    outcomes = {o["constraint"]: o.asDict() for o in verify_rules(table, rules, parents).collect()}
    changed_in = {c: 0 for c in outcomes}
    for rnd in range(1, max_rounds + 1):
        changes = {}
        for c, o in outcomes.items():
            rule = current.get(o["rule_id"])
            if rule is None or o["status"] == "Success" or rule.normalized_type not in loosenable:
                continue
            m = o["metric_value"]
            if m is None:
                continue
            t = rule.normalized_type
            new = changes.get(rule.rule_id, rule)
            if t == "COMPLETENESS":
                new = replace(new, threshold=m)
            elif (t == "RANGE" and c.endswith("_min")) or t == "MIN_VALUE":
                new = replace(new, min_value=_least(new.min_value, m))
            elif (t == "RANGE" and c.endswith("_max")) or t == "MAX_VALUE":
                new = replace(new, max_value=_greatest(new.max_value, m))
            if _field(c, new) != _field(c, rule):
                changes[rule.rule_id] = new
        if not changes:
            break
        for c, o in outcomes.items():
            rid = o["rule_id"]
            if rid in changes and _field(c, changes[rid]) != _field(c, current[rid]):
                changed_in[c] = rnd
        current.update(changes)
        for o in verify_rules(table, list(changes.values()), parents).collect():
            outcomes[o["constraint"]] = o.asDict()
    rows = []
    for c, o in sorted(outcomes.items()):
        r = current[o["rule_id"]]
        rows.append((o["rule_id"], c, o["status"], changed_in.get(c, 0), r.threshold,
                     r.min_value, r.max_value))
    return spark.createDataFrame(rows, "rule_id string, constraint string, status string, "
                                       "rounds int, threshold double, min_value double, "
                                       "max_value double")


def _is_nan(x) -> bool:
    return isinstance(x, float) and x != x


def _least(a, b):
    """Spark's least: NULL ignored, NaN above every number."""
    vals = [v for v in (a, b) if v is not None]
    if not vals:
        return None
    nums = [v for v in vals if not _is_nan(v)]
    return min(nums) if nums else float("nan")


def _greatest(a, b):
    vals = [v for v in (a, b) if v is not None]
    if not vals:
        return None
    if any(_is_nan(v) for v in vals):
        return float("nan")
    return max(vals)


def _field(constraint: str, rule: Rule):
    """The threshold or bound a constraint is judged against, as text (so
    NaN equals NaN)."""
    t = rule.normalized_type
    if t == "COMPLETENESS":
        value = rule.threshold
    elif (t == "RANGE" and constraint.endswith("_min")) or t == "MIN_VALUE":
        value = rule.min_value
    elif (t == "RANGE" and constraint.endswith("_max")) or t == "MAX_VALUE":
        value = rule.max_value
    else:
        value = None
    return repr(value)


# ---------------------------------------------------------------- profiling jobs

def profile_datasets(spark: SparkSession, wh: Warehouse, run_ts: datetime | None = None,
                     names: list[str] | None = None) -> DataFrame:
    """Profile every active registered dataset whose table exists, append the
    metrics and one PROFILING run row per dataset. Datasets sharing a table
    share one scan of it. Returns the metrics written."""
    run_ts = run_ts or now_utc()
    datasets = [d for d in registry(wh) if names is None or d.name in names]
    by_table: dict[str, list[str]] = {}
    for d in datasets:
        if wh.exists(d.object_name):
            by_table.setdefault(d.object_name, []).append(d.name)
    done = []
    for table, dnames in by_table.items():
        try:
            wh.append(S.T_METRICS, profile_table(wh.read(table), sorted(dnames), run_ts))
            done += dnames
        except Exception as exc:  # one table's failure must not stop the others
            log.warning("profiling of %s failed: %s", table, exc)
    if done:
        wh.append(S.T_RUNS, _run_rows(spark, [
            (f"PRF-{n}-{uuid.uuid4().hex[:8]}", n, None, "PROFILING", run_ts, now_utc(),
             "SUCCESS", None, None, "profiled") for n in sorted(done)]))
    return (wh.read(S.T_METRICS).where(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))
            .where(F.col("dataset_name").isin(done) if done else F.lit(False)))


def candidate_rules(df: DataFrame, max_domain: int = 10) -> DataFrame:
    """Candidate rules for every column of a table, from its own data.

    COMPLETENESS at the completeness floored to 2 decimals; UNIQUENESS when
    every value is present and occurs once; RANGE at the non-NaN extremes
    of numeric columns; DOMAIN listing the values of string columns with
    1..``max_domain`` distinct values; PATTERN of signed integers for string
    columns whose values are all present integers. Three passes: one
    aggregate, one exact distinct count, and one small collect_set over the
    columns already known to have few values.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    from pyspark.sql.types import NumericType, StringType
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, NumericType):
            v = c.cast("double")
            aggs.append(F.min(F.when(~F.isnan(v), v)).alias(f"lo{i}"))
            aggs.append(F.max(F.when(~F.isnan(v), v)).alias(f"hi{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.rlike(r"^[+-]?\d+$")).alias(f"int{i}"))
    stats = df.agg(*aggs).first()
    exact = {r["column_name"]: r["metric_value"] for r in profile_distinct_exact(df).collect()}
    n = stats["n"]
    few = [f.name for i, f in enumerate(fields) if isinstance(f.dataType, StringType)
           and 1 <= (exact.get(f.name) or 0) <= max_domain]
    domains = {}
    if few and n:
        row = df.agg(*[F.array_sort(F.collect_set(qcol(c))).alias(f"d{j}")
                       for j, c in enumerate(few)]).first()
        domains = {c: list(row[f"d{j}"]) for j, c in enumerate(few)}
    out = []
    if n:
        for i, f in enumerate(fields):
            nn = stats[f"nn{i}"]
            comp = nn / n
            out.append(("COMPLETENESS", f.name, comp, None, None, None, None))
            if nn == n and exact.get(f.name) == n:
                out.append(("UNIQUENESS", f.name, None, None, None, None, None))
            if isinstance(f.dataType, NumericType) and stats[f"lo{i}"] is not None:
                out.append(("RANGE", f.name, None, stats[f"lo{i}"], stats[f"hi{i}"], None, None))
            if f.name in domains:
                out.append(("DOMAIN", f.name, None, None, None, domains[f.name], None))
            if isinstance(f.dataType, StringType) and nn == n and stats[f"int{i}"] == n:
                out.append(("PATTERN", f.name, None, None, None, None, r"^[+-]?\d+$"))
    frame = spark.createDataFrame(out, "rule_type string, column_name string, completeness double, "
                                       "min_value double, max_value double, "
                                       "allowed_values array<string>, pattern string")
    return frame.select(
        "rule_type", "column_name", F.lit("WARNING").alias("level"),
        F.when(F.col("rule_type") == "COMPLETENESS", floor2(F.col("completeness")))
        .alias("threshold"), "min_value", "max_value", "allowed_values", "pattern")


def author_rules_from_profile(spark: SparkSession, wh: Warehouse, dataset: str = "FACT_SALES",
                              run_ts: datetime | None = None) -> DataFrame:
    """Profile a dataset, derive candidate rules, keep those no existing rule
    of the dataset already has (same normalized content) and add them to its
    default ruleset, creating that ruleset when absent."""
    run_ts = run_ts or now_utc()
    d = next((x for x in registry(wh) if x.name == dataset), None)
    if d is None or not wh.exists(d.object_name):
        return spark.createDataFrame([], "rule_type string, column_name string, level string, "
                                         "threshold double, min_value double, max_value double, "
                                         "allowed_values array<string>, pattern string, "
                                         "ruleset_id string")
    table = wh.read(d.object_name)
    wh.append(S.T_METRICS, profile_table(table, [dataset], run_ts))
    cands = candidate_rules(table).withColumn("dataset_name", F.lit(dataset))
    existing = normalize_rules(wh.read(S.T_RULES)).where(F.col("dataset_name") == dataset)
    key_c = ["rule_type", "level", "threshold", "min_value", "max_value"]
    ex = existing.select(*key_c, F.upper("column_name").alias("_cu"),
                         F.array_sort("allowed_values").alias("_av"))
    cd = cands.withColumn("_cu", F.upper("column_name")) \
        .withColumn("_av", F.array_sort("allowed_values"))
    cond = F.lit(True)
    for c in key_c + ["_cu", "_av"]:
        cond = cond & cd[c].eqNullSafe(ex[c])
    added = cd.join(ex, cond, "left_anti").drop("_cu", "_av") \
        .withColumn("ruleset_id", F.lit(dataset + "__DEFAULT"))
    staging = new_folder(spark, "authored")
    added.write.parquet(staging)
    added = spark.read.parquet(staging)
    wh.append(S.T_RULESETS, missing_default_rulesets(
        wh.read(S.T_RULESETS), spark.createDataFrame([(dataset,)], "dataset_name string"),
        run_ts))
    content = F.concat_ws("|", "rule_type", "column_name", "level",
                          F.col("threshold").cast("string"), F.col("min_value").cast("string"),
                          F.col("max_value").cast("string"),
                          F.array_join(F.coalesce("allowed_values", F.array()), ","))
    wh.append(S.T_RULES, added.select(
        F.concat(F.lit(f"AUTO-{dataset}-"), F.substring(F.md5(content), 1, 12)).alias("rule_id"),
        "ruleset_id", "dataset_name", "rule_type", "column_name", "level", "threshold",
        "min_value", "max_value", F.to_json("allowed_values").alias("allowed_values"),
        F.when(F.col("pattern").isNotNull(),
               F.to_json(F.create_map(F.lit("pattern"), F.col("pattern"),
                                      F.lit("created_by"), F.lit("profile")))).otherwise(
            F.to_json(F.create_map(F.lit("created_by"), F.lit("profile")))).alias("params_json"),
        F.lit(run_ts).cast("timestamp").alias("created_at")))
    return added.select("rule_type", "column_name", "level", "threshold", "min_value",
                        "max_value", "allowed_values", "pattern", "ruleset_id")


def last_completeness(history: DataFrame) -> DataFrame:
    """Each column's completeness in its dataset's last stored profile, as ``previous``."""
    latest = history.groupBy("dataset_name").agg(F.max("run_ts").alias("_ts"))
    return (history.join(latest, (history["dataset_name"] == latest["dataset_name"])
                         & (history["run_ts"] == latest["_ts"]), "left_semi")
            .where(F.lower("metric_name") == "completeness")
            .groupBy("dataset_name", "column_name")
            .agg(F.max("metric_value").alias("previous")))


def completeness_drops(previous: DataFrame, current: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Columns with both values, flagged where completeness fell by the threshold or more."""
    drop = F.round(F.col("previous") - F.col("current"), 9)
    return (previous.join(current, ["dataset_name", "column_name"])
            .select("dataset_name", "column_name", "previous", "current", drop.alias("drop"),
                    F.coalesce((F.col("previous") > 0) & ~F.isnan("previous")
                               & (drop >= threshold), F.lit(False)).alias("flagged")))


def profile_drift_check(spark: SparkSession, wh: Warehouse, tables: list[str],
                        threshold: float = 0.1, run_ts: datetime | None = None) -> DataFrame:
    """Current completeness of each active dataset's table against the last
    stored profile; the new profile is appended after the comparison."""
    run_ts = run_ts or now_utc()
    datasets = [d for d in registry(wh) if d.object_name in tables and wh.exists(d.object_name)]
    previous = last_completeness(wh.read(S.T_METRICS))
    parts = []
    for d in datasets:
        cur = profile_columns(wh.read(d.object_name), ("completeness",))
        parts.append(cur.select(F.lit(d.name).alias("dataset_name"), "column_name",
                                F.col("metric_value").alias("current")))
    if not parts:
        return spark.createDataFrame([], "dataset_name string, column_name string, previous "
                                         "double, current double, drop double, flagged boolean")
    current = parts[0]
    for p in parts[1:]:
        current = current.unionByName(p)
    compared = completeness_drops(previous, current, threshold).checkpoint()
    profile_datasets(spark, wh, run_ts, [d.name for d in datasets])
    return compared


# ---------------------------------------------------------------- catalog jobs

def _raw_rule_rows(norm: DataFrame, created_at) -> DataFrame:
    """Normalized rules back in the stored rules-table layout."""
    return norm.select(
        "rule_id", "ruleset_id", "dataset_name", "rule_type", "column_name", "level", "threshold",
        "min_value", "max_value",
        F.when(F.col("allowed_values").isNotNull(), F.to_json("allowed_values"))
        .alias("allowed_values"),
        F.when(F.col("params").isNotNull(), F.to_json("params")).alias("params_json"),
        F.lit(created_at).cast("timestamp").alias("created_at"))


def merge_into_default_rulesets(spark: SparkSession, wh: Warehouse,
                                run_ts: datetime | None = None) -> DataFrame:
    """Add to each dataset's default ruleset the rules of its other rulesets
    whose content it lacks; create the default ruleset when absent."""
    run_ts = run_ts or now_utc()
    added = default_ruleset_merge(wh.read(S.T_RULES))
    staging = new_folder(spark, "merged")
    added.write.parquet(staging)
    added = spark.read.parquet(staging)
    wh.append(S.T_RULESETS, missing_default_rulesets(wh.read(S.T_RULESETS), added, run_ts))
    # the source ruleset still holds the rule under its own id, so the copy gets another
    copies = added.withColumn("rule_id", F.concat_ws("@", "rule_id", "ruleset_id"))
    wh.append(S.T_RULES, _raw_rule_rows(copies, run_ts))
    return added


def import_rule_suite(spark: SparkSession, wh: Warehouse, incoming: DataFrame,
                      run_ts: datetime | None = None) -> DataFrame:
    """Normalize incoming rule rows, reject untyped ones (written with a
    reason), keep one rule per dataset and content, create missing default
    rulesets and write the clean catalog. Returns the kept rules."""
    run_ts = run_ts or now_utc()
    norm = normalize_rules(incoming, keep=["created_at"])
    rejected = norm.where(~F.col("accepted")).select(
        "rule_id", "ruleset_id", "dataset_name",
        F.lit("unsupported or missing rule type").alias("reason"))
    rejected.write.mode("append").parquet(wh.write_path("dq_rules_rejected"))
    kept = dedupe_content(norm.where(F.col("accepted")).drop("accepted"), ["dataset_name"])
    staging = new_folder(spark, "imported")
    kept.write.parquet(staging)
    kept = spark.read.parquet(staging)
    wh.append(S.T_RULESETS, missing_default_rulesets(wh.read(S.T_RULESETS), kept, run_ts))
    kept.select(*[c for c in kept.columns if c != "created_at"]).write.mode("overwrite") \
        .parquet(wh.write_path("dq_rules_clean"))
    return kept.select("rule_id", "ruleset_id", "dataset_name", "rule_type", "column_name",
                       "level", "threshold", "min_value", "max_value", "allowed_values", "params")
