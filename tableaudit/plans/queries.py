"""Ready-to-run jobs over a warehouse folder, one per query, each taking
``(spark, data_dir)``.

``data_dir`` holds the data tables (fact_sales and its dimensions) and the
catalog and history tables (dq_*) as ``<name>.parquet``. Jobs that write
(runs, results, metrics, rules, exports) never touch ``data_dir``: they
append to a fresh write area under the session's store (see
:mod:`tableaudit.session`) and read the folder and the write area together.
Each job's parameters default to the values its docstring names; the
underlying operators in :mod:`tableaudit.operators` take any DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import anomalies, catalog, compaction, explain, history, relations, synth
from ..operators.checks import Rule, check_outcomes, verify_rules
from ..session import new_folder
from ..sources.tables import Warehouse, export_csv, read_csv, scan_history
from . import pipeline, publish, recheck, revalidate

STAR_TABLES = ["fact_sales", "dim_customers", "dim_products", "dim_stores"]
STAR_KEYS = {"fact_sales": "sale_id", "dim_customers": "customer_id",
             "dim_products": "product_id", "dim_stores": "store_id"}
# Fixed run identity used by the jobs that stamp records, so reruns compare.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_RUN_TS = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_BATCH = "2025-06-15"
PAYMENT_METHODS = ("CARD", "UPI", "CASH", "WALLET")


def _utc(spark: SparkSession) -> None:
    """Dates and times in these jobs are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _wh(spark: SparkSession, data_dir: str, write: bool = False) -> Warehouse:
    _utc(spark)
    return pipeline.open_warehouse(spark, data_dir) if write else Warehouse(spark, data_dir)


def _t(spark, data_dir, name) -> DataFrame:
    return _wh(spark, data_dir).read(name)


# ---------------------------------------------------------------- catalog

def active_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted names of the active registered datasets."""
    return catalog.active_datasets(_t(spark, data_dir, S.T_DATASETS))


def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of each dataset's highest active ruleset version."""
    wh = _wh(spark, data_dir)
    return catalog.active_rules(wh.read(S.T_RULESETS), wh.read(S.T_RULES))


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rule in normalized form, with accepted = typed and supported."""
    return catalog.normalize_rules(_t(spark, data_dir, S.T_RULES))


def merge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules added to each dataset's default ruleset from its other rulesets."""
    wh = _wh(spark, data_dir, write=True)
    return pipeline.merge_into_default_rulesets(spark, wh, DEFAULT_RUN_TS)


def _schema_catalog(spark, wh: Warehouse) -> DataFrame:
    datasets = wh.read(S.T_DATASETS)
    names = [r[0] for r in datasets.select("object_name").distinct().collect()]
    tables = {n: wh.read(n).schema for n in names if wh.exists(n)}
    return catalog.schema_catalog(spark, tables, datasets)


def audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with an unsupported type, unknown dataset or column, or a missing parameter."""
    wh = _wh(spark, data_dir)
    return catalog.audit_rules(wh.read(S.T_RULES), _schema_catalog(spark, wh))


def repair_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar existing column for each rule naming an unknown one."""
    wh = _wh(spark, data_dir)
    return catalog.repair_rule_columns(wh.read(S.T_RULES), _schema_catalog(spark, wh))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of every existing dataset table: active accepted rules and their types."""
    wh = _wh(spark, data_dir)
    return catalog.rule_coverage(wh.read(S.T_RULESETS), wh.read(S.T_RULES),
                                 _schema_catalog(spark, wh))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rules per dataset from its latest stored profile."""
    return catalog.suggest_rules(_t(spark, data_dir, S.T_METRICS))


def refine_rules(spark: SparkSession, data_dir: str, dataset: str = "FACT_SALES") -> DataFrame:
    """Looser rules for the failed constraints of the dataset's latest run."""
    wh = _wh(spark, data_dir)
    return catalog.refine_rules(wh.read(S.T_RUNS), wh.read(S.T_RESULTS), wh.read(S.T_RULES),
                                dataset)


def refine_rules_until_pass(spark: SparkSession, data_dir: str,
                            dataset: str = "FACT_SALES") -> DataFrame:
    """Verify FACT_SALES's active rules on the whole table, loosening failing
    completeness, range and extreme-value rules for up to two rounds."""
    wh = _wh(spark, data_dir)
    ruleset_id = pipeline.active_ruleset(wh, dataset)
    rules = pipeline.ruleset_rules(wh, ruleset_id) if ruleset_id else []
    datasets = pipeline.registry(wh)
    d = next((x for x in datasets if x.name == dataset), None)
    table = wh.read(d.object_name if d else "fact_sales")
    return pipeline.refine_until_pass(spark, table, rules, pipeline.parent_resolver(wh, datasets))


def import_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rules imported into a clean catalog without content duplicates."""
    wh = _wh(spark, data_dir, write=True)
    return pipeline.import_rule_suite(spark, wh, wh.read(S.T_RULES), DEFAULT_RUN_TS)


# ---------------------------------------------------------------- checks

def _checks(spark, data_dir, specs: list[tuple[str, Rule]]) -> DataFrame:
    wh = _wh(spark, data_dir)
    tables = {}
    pairs = []
    for table, rule in specs:
        if table not in tables:
            tables[table] = wh.read(table)
        pairs.append((tables[table], rule))
    return check_outcomes(pairs, lambda name: tables.get(name) if name in tables else (
        wh.read(name) if wh.exists(name) else None))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales.customer_id complete; dim_customers.email at least 95% complete."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_customer_not_null", "COMPLETENESS", "customer_id",
                            threshold=1.0)),
        ("dim_customers", Rule("dim_customers_email_not_null", "COMPLETENESS", "email",
                               threshold=0.95))])


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys of fact_sales, dim_customers and dim_products occur once."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_pk_unique", "UNIQUENESS", "sale_id")),
        ("dim_customers", Rule("dim_customers_pk_unique", "UNIQUENESS", "customer_id")),
        ("dim_products", Rule("dim_products_pk_unique", "UNIQUENESS", "product_id"))])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales.total_amount within [0, 100000], as _min and _max constraints."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_amount_range", "RANGE", "total_amount", min_value=0.0,
                            max_value=100000.0))])


def check_min_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-sided bounds on column extremes."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("qty_min", "MIN_VALUE", "quantity", min_value=0.0)),
        ("fact_sales", Rule("price_max", "MAX_VALUE", "unit_price", max_value=450000.0)),
        ("dim_products", Rule("base_price_min", "MIN_VALUE", "base_price", min_value=0.0))])


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email format of customers and three-letter currency codes of sales."""
    return _checks(spark, data_dir, [
        ("dim_customers", Rule("email_format", "PATTERN", "email",
                               pattern=r"^[^@\s]+@[^@\s]+\.[a-z]+$")),
        ("fact_sales", Rule("currency_format", "PATTERN", "currency", pattern=r"^[A-Z]{3}$"))])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method, sale status and customer country in their allowed sets."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_payment_method_in_set", "DOMAIN", "payment_method",
                            allowed_values=PAYMENT_METHODS)),
        ("fact_sales", Rule("fact_sales_status_in_set", "DOMAIN", "status",
                            allowed_values=("SUCCESS", "PENDING", "FAILED"))),
        ("dim_customers", Rule("dim_customers_country_in_set", "DOMAIN", "country",
                               allowed_values=("IN", "US", "UK", "DE", "FR", "SG")))])


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities, amounts and base prices are not negative."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("qty_non_negative", "NON_NEGATIVE", "quantity")),
        ("fact_sales", Rule("amount_non_negative", "NON_NEGATIVE", "total_amount")),
        ("dim_products", Rule("price_non_negative", "NON_NEGATIVE", "base_price"))])


def check_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales above 1000 rows; dim_stores above 1,000,000 rows."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_size", "SIZE_GREATER_THAN", threshold=1000.0)),
        ("dim_stores", Rule("dim_stores_size", "SIZE_GREATER_THAN", threshold=1000000.0))])


def check_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quantity, amount and base price at least 0 (NULL passes)."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule("fact_sales_quantity_non_negative", "GREATER_OR_EQUAL", "quantity",
                            threshold=0.0)),
        ("fact_sales", Rule("fact_sales_total_amount_non_negative", "GREATER_OR_EQUAL",
                            "total_amount", threshold=0.0)),
        ("dim_products", Rule("dim_products_base_price_non_negative", "GREATER_OR_EQUAL",
                              "base_price", threshold=0.0))])


FACT_FOREIGN_KEYS = [("fk_fact_sales_customer", "customer_id", "dim_customers"),
                     ("fk_fact_sales_product", "product_id", "dim_products"),
                     ("fk_fact_sales_store", "store_id", "dim_stores")]


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale's customer, product and store exists in its dimension."""
    return _checks(spark, data_dir, [
        ("fact_sales", Rule(rid, "FOREIGN_KEY", col, ref_table=parent, ref_column=col))
        for rid, col, parent in FACT_FOREIGN_KEYS])


VERIFY_DEFAULT = [
    Rule("r1", "COMPLETENESS", "customer_id"),
    Rule("r2", "UNIQUENESS", "sale_id"),
    Rule("r3", "RANGE", "total_amount", min_value=0.0, max_value=450000.0),
    Rule("r4", "DOMAIN", "payment_method", allowed_values=PAYMENT_METHODS),
]


def verify_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default four rules on fact_sales in one pass, one row per constraint."""
    wh = _wh(spark, data_dir)
    out = verify_rules(wh.read("fact_sales"), VERIFY_DEFAULT,
                       lambda n: wh.read(n) if wh.exists(n) else None)
    return out.select("rule_id", "constraint", "rule_type", "column_name", "metric_name",
                      "metric_value", "status", "message")


def constraint_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored outcomes with the rule type and column from the catalog."""
    wh = _wh(spark, data_dir)
    return history.constraint_results(wh.read(S.T_RESULTS), wh.read(S.T_RULES))


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One check per run and severity level."""
    wh = _wh(spark, data_dir)
    return history.severity_rollup(wh.read(S.T_RESULTS), wh.read(S.T_RULES), wh.read(S.T_RUNS))


# ---------------------------------------------------------------- bad rows

def _stamp() -> dict:
    return {"dataset": "FACT_SALES", "run_id": DEFAULT_RUN_ID, "created_at": DEFAULT_RUN_TS}


CAPTURE_DEFAULT = VERIFY_DEFAULT + [
    Rule("r5", "NON_NEGATIVE", "quantity"),
    Rule("r6", "FOREIGN_KEY", "customer_id", ref_table="dim_customers",
         ref_column="customer_id"),
]


def recheck_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every bad row on record: still open, fixed, gone or unknown."""
    return recheck.recheck_bad_rows(_wh(spark, data_dir))


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of star-table columns that share values, with how well one could refer to the other."""
    wh = _wh(spark, data_dir)
    return relations.discover_foreign_keys({name: wh.read(name) for name in STAR_TABLES})


def publish_clean_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star tables split into clean tables and quarantined rows, with the rules each row breaks."""
    wh = _wh(spark, data_dir)
    tables = {name: wh.read(name) for name in publish.STAR_RULES}
    return publish.publication_report(publish.publish_clean_tables(tables, publish.STAR_RULES, new_folder(spark, "clean-star")))


# ---------------------------------------------------------------- profiles


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every active dataset whose table exists and log the runs."""
    return pipeline.profile_datasets(spark, _wh(spark, data_dir, write=True), DEFAULT_RUN_TS)


def author_rules_from_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules derived from a fresh FACT_SALES profile and added to its default ruleset."""
    return pipeline.author_rules_from_profile(spark, _wh(spark, data_dir, write=True),
                                              "FACT_SALES", DEFAULT_RUN_TS)


def profile_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness now against the last stored profile of each star table."""
    return pipeline.profile_drift_check(spark, _wh(spark, data_dir, write=True), STAR_TABLES,
                                        0.1, DEFAULT_RUN_TS)


# ---------------------------------------------------------------- history

def _hist(spark, data_dir):
    wh = _wh(spark, data_dir)
    return wh.read(S.T_RUNS), wh.read(S.T_RESULTS)


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows of each dataset's latest profiling run."""
    return history.latest_profile(_t(spark, data_dir, S.T_METRICS))


def profile_metric_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A metric map per column of each latest profile."""
    return history.profile_metric_map(_t(spark, data_dir, S.T_METRICS))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type, presence and variety notes per profiled column."""
    return history.profile_summary(_t(spark, data_dir, S.T_METRICS))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiled datasets with their latest profile's time, size and width."""
    return history.profile_overview(_t(spark, data_dir, S.T_METRICS))


def metric_drop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose completeness fell by 0.1 or more between the last two runs."""
    return history.metric_drop_anomalies(_t(spark, data_dir, S.T_METRICS))


def current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, the finished row preferred."""
    return history.current_runs(_t(spark, data_dir, S.T_RUNS))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's latest run that has results."""
    return history.latest_run(*_hist(spark, data_dir))


def run_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """FACT_SALES's latest run header with each of its results."""
    return history.run_detail(*_hist(spark, data_dir))


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks, passes, failures and pass rate per run and per dataset."""
    return history.run_scorecard(*_hist(spark, data_dir))


def failed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed results of each dataset's latest run."""
    return history.failed_constraints(*_hist(spark, data_dir))


def bad_rows_for_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rows of the run that stored the most of them, ordered."""
    return history.bad_rows_for_run(_t(spark, data_dir, S.T_BAD_ROWS))


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per type and status."""
    return history.run_status_counts(_t(spark, data_dir, S.T_RUNS))


def search_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of datasets whose name or table contains 'sales'."""
    wh = _wh(spark, data_dir)
    return history.search_rules(wh.read(S.T_DATASETS), wh.read(S.T_RULESETS), wh.read(S.T_RULES))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 10 runs of datasets whose name contains 'fact'."""
    return history.recent_runs(_t(spark, data_dir, S.T_RUNS))


def latest_run_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rows of the newest 'sales' run that stored any."""
    wh = _wh(spark, data_dir)
    return history.latest_run_bad_rows(wh.read(S.T_RUNS), wh.read(S.T_BAD_ROWS))


def rule_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result counts per rule and status in each dataset's newest run."""
    return history.rule_failure_summary(*_hist(spark, data_dir))


def rule_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each rule began to fail, for how many runs, and when it passed again."""
    return history.rule_incidents(*_hist(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copies of the four history tables, with their rows before and after per dataset."""
    wh = _wh(spark, data_dir)
    tables = {t: wh.read(t) for t in (S.T_RUNS, S.T_RESULTS, S.T_METRICS, S.T_BAD_ROWS)}
    return compaction.compact_history(spark, tables, new_folder(spark, "clean-history"))


def detect_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: sales, the usual number of them, jumps and collapses, and extreme amounts."""
    return anomalies.detect_sales_anomalies(_t(spark, data_dir, "fact_sales"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 products by sales amount over the 30 days ending 2025-12-31."""
    wh = _wh(spark, data_dir)
    return history.top_products(wh.read("fact_sales"), wh.read("dim_products"))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beside distinct, NULL and repeated keys of each star table."""
    wh = _wh(spark, data_dir)
    return history.key_cardinality([(t, wh.read(t), STAR_KEYS[t]) for t in STAR_TABLES])


def scan_history_job(spark: SparkSession, data_dir: str, dataset: str = "FACT_SALES",
                     start=None, end=None) -> DataFrame:
    """FACT_SALES's stored metric history; a missing folder is empty history."""
    _utc(spark)
    return scan_history(spark, f"{data_dir.rstrip('/')}/{S.T_METRICS}.parquet",
                        S.PROFILING_METRICS, dataset, start, end)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str,
            args: dict | None = None) -> DataFrame:
    """Run ad hoc SQL over named DataFrames (registered as temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)


def sql_query(spark: SparkSession, data_dir: str, query: str | None = None) -> DataFrame:
    """Ad hoc SQL over fact_sales, the run history and the rules (default: each
    sale day's volume beside the outcome of the checks that ran on that day)."""
    wh = _wh(spark, data_dir)
    names = ["fact_sales", S.T_RUNS, S.T_RESULTS, S.T_RULES]
    return run_sql(spark, {n: wh.read(n) for n in names}, query or SALES_AND_CHECKS_SQL)


# Stored results may be repeated, so a constraint of a run counts once. Runs and their
# outcomes grow with the history, so neither side of their join is broadcast.
SALES_AND_CHECKS_SQL = """
WITH sales AS (
  SELECT to_date(sale_timestamp) AS day, count(*) AS sales, max(total_amount) AS largest_sale
  FROM fact_sales WHERE sale_timestamp IS NOT NULL GROUP BY ALL
), outcomes AS (
  SELECT run_id, rule_id, bool_and(status = 'Success') AS passed FROM dq_constraint_results GROUP BY ALL
), checks AS (
  SELECT /*+ MERGE(r, o) */ to_date(r.started_at) AS day, count(*) AS checks, count_if(NOT o.passed) AS failed,
         count(DISTINCT CASE WHEN NOT o.passed THEN k.column_name END) AS failing_columns
  FROM (SELECT DISTINCT run_id, started_at FROM dq_runs
        WHERE dataset_name = 'FACT_SALES' AND upper(trim(status)) <> 'RUNNING') r
  JOIN outcomes o ON o.run_id = r.run_id
  LEFT JOIN dq_rules k ON k.rule_id = regexp_replace(o.rule_id, '_(min|max)$', '')
  GROUP BY ALL
)
SELECT s.day, s.sales, s.largest_sale, coalesce(c.checks, 0) AS checks, coalesce(c.failed, 0) AS failed,
       coalesce(c.failing_columns, 0) AS failing_columns
FROM sales s LEFT JOIN checks c ON c.day = s.day
"""


def dataset_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and day: validations, checks, failures, pass rate, completeness."""
    wh = _wh(spark, data_dir)
    return history.dataset_health_trend(wh.read(S.T_RUNS), wh.read(S.T_RESULTS),
                                        wh.read(S.T_METRICS))


def latest_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-value metric table after merging the history, then
    merging the same history again (which changes nothing)."""
    _utc(spark)
    hist = _t(spark, data_dir, S.T_METRICS)
    target_dir = new_folder(spark, "latest-metrics")
    first = history.latest_metrics_upsert(None, hist)
    first.write.parquet(target_dir + "/v1")
    again = history.latest_metrics_upsert(spark.read.parquet(target_dir + "/v1"), hist)
    again.write.parquet(target_dir + "/v2")
    return spark.read.parquet(target_dir + "/v2")


# ---------------------------------------------------------------- validation runs

def validate_dataset_batch(spark: SparkSession, data_dir: str, dataset: str = "FACT_SALES",
                           batch_date: str = DEFAULT_BATCH) -> DataFrame:
    """Validate FACT_SALES's 2025-06-15 batch, recording results, bad rows and the run."""
    wh = _wh(spark, data_dir, write=True)
    out = pipeline.validate_dataset_batch(spark, wh, dataset, batch_date,
                                          f"VAL-{dataset}-{batch_date}", DEFAULT_RUN_TS)
    if out is None:
        return spark.createDataFrame([], "rule_id string, constraint string, rule_type string, "
                                         "column_name string, metric_name string, "
                                         "metric_value double, status string")
    return out.select(*pipeline.OUTCOME_OUTPUT)


def validate_datasets(spark: SparkSession, data_dir: str,
                      batch_date: str = DEFAULT_BATCH) -> DataFrame:
    """Validate every active dataset with rules for 2025-06-15."""
    return pipeline.validate_datasets(spark, _wh(spark, data_dir, write=True), None, batch_date,
                                      DEFAULT_RUN_TS)


def revalidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past sale day judged again by today's rules, beside its stored verdicts."""
    return revalidate.revalidate_history(_wh(spark, data_dir, write=True), "FACT_SALES", DEFAULT_RUN_TS)


def resume_stopped_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redo the validation runs that never finished."""
    return pipeline.resume_stopped_validations(spark, _wh(spark, data_dir, write=True),
                                               DEFAULT_RUN_TS)


def latest_run_report(spark: SparkSession, data_dir: str, dataset: str = "FACT_SALES") -> DataFrame:
    """FACT_SALES's latest finished run: outcomes with the run's totals."""
    runs, results = _hist(spark, data_dir)
    return history.latest_run_report(runs, results, dataset)


# ---------------------------------------------------------------- transforms


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star tables as CSV folders and count the rows read back."""
    wh = _wh(spark, data_dir)
    root = new_folder(spark, "csv")
    rows = []
    for t in STAR_TABLES:
        df = wh.read(t)
        export_csv(df, f"{root}/{t}")
        rows.append((t, read_csv(spark, f"{root}/{t}", df.schema).count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


# ---------------------------------------------------------------- test tables

def _fact_injected(spark, data_dir, fn) -> DataFrame:
    return fn(_t(spark, data_dir, "fact_sales"))


def inject_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with spike days and future sale times."""
    return _fact_injected(spark, data_dir, synth.inject_time_anomalies)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with very large and very small amounts."""
    return _fact_injected(spark, data_dir, synth.inject_outliers)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with customer, payment method and channel nulled in 2.5% each."""
    return _fact_injected(spark, data_dir, synth.inject_nulls)


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with out-of-domain payment methods and wrong-type currencies."""
    return _fact_injected(spark, data_dir, synth.inject_bad_values)


def inject_numeric_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with negative quantities and scaled totals."""
    return _fact_injected(spark, data_dir, synth.inject_numeric_faults)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales plus exact copies of 2% of rows."""
    return _fact_injected(spark, data_dir, synth.inject_duplicates)


def _star_parents(wh: Warehouse) -> dict[str, DataFrame]:
    return {"customer_id": wh.read("dim_customers"), "product_id": wh.read("dim_products"),
            "store_id": wh.read("dim_stores")}


def inject_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales with 2% of rows pointing past every dimension's greatest key."""
    wh = _wh(spark, data_dir)
    return synth.inject_orphans(wh.read("fact_sales"), _star_parents(wh))


def generate_star_with_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated sales table as large as fact_sales, with every fault injected."""
    _utc(spark)
    n = _t(spark, data_dir, "fact_sales").count()
    return synth.generate_star(spark, n, 42)["fact_sales"]


def daily_increment(spark: SparkSession, data_dir: str, batch_date: str = "2026-01-01",
                    seed: int = 42) -> DataFrame:
    """Append one day of new customers, products, stores and sales."""
    wh = _wh(spark, data_dir, write=True)
    tables = {t: wh.read(t) for t in STAR_TABLES}
    new = synth.daily_increment(spark, tables, batch_date, seed)
    rows = []
    for t in ["dim_customers", "dim_products", "dim_stores", "fact_sales"]:
        wh.append(t, new[t])
        added = spark.read.parquet(wh.write_path(t))
        r = added.agg(F.count(F.lit(1)), F.min(STAR_KEYS[t]), F.max(STAR_KEYS[t])).first()
        rows.append((t, r[0], r[1], r[2]))
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, first_key bigint, "
                                       "last_key bigint")


# ---------------------------------------------------------------- sources and sinks

def scan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active registered dataset whose table exists, scanned: its row
    and column counts. Unknown tables are skipped."""
    wh = _wh(spark, data_dir)
    parts = []
    for d in pipeline.registry(wh):
        if not wh.exists(d.object_name):
            continue
        table = wh.read(d.object_name)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(d.name).alias("dataset_name"), F.lit(d.object_name).alias("object_name"),
            F.col("rows").cast("bigint"), F.lit(len(table.columns)).cast("bigint")
            .alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated customer, product and store tables sized for a sales table as
    large as fact_sales: rows and key range of each."""
    _utc(spark)
    n = _t(spark, data_dir, "fact_sales").count()
    dims = synth.generate_dimensions(spark, n, 42)
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.min(STAR_KEYS[name]).alias("first_key"),
                    F.max(STAR_KEYS[name]).alias("last_key"))
             .select(F.lit(name).alias("table_name"), "rows", "first_key", "last_key")
             for name, df in dims.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated, fault-free sales table as large as fact_sales."""
    _utc(spark)
    n = _t(spark, data_dir, "fact_sales").count()
    return synth.generate_star(spark, n, 42, with_faults=False)["fact_sales"]
