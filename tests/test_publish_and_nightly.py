from collections import Counter
from datetime import date, datetime

import pytest

from tableaudit import schemas as S
from tableaudit.operators.checks import Rule
from tableaudit.plans import pipeline, publish, queries
from tableaudit.plans.revalidate import revalidate_history, stored_verdicts
from tableaudit.session import new_folder

NOW = datetime(2025, 6, 16)


def test_rows_that_refer_to_quarantined_rows_are_quarantined(spark):
    nan = float("nan")
    people = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, nan), (2, nan), (3, 1.0), (3, 2.0), (None, 1.0)], "id long, v double")
    sales = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 2), (13, 2), (14, 2), (14, 1)], "sale long, id long")
    rules = {"people": [Rule("id UNIQUENESS", "UNIQUENESS", "id")],
             "sales": [Rule("sale UNIQUENESS", "UNIQUENESS", "sale"), Rule("id COMPLETENESS", "COMPLETENESS", "id"),
                       Rule("id FOREIGN_KEY", "FOREIGN_KEY", "id", ref_table="people", ref_column="id")]}
    done = publish.publish_clean_tables({"people": people, "sales": sales}, rules, new_folder(spark, "publish-test"))
    found = Counter((r["table_name"], r["key_value"], r["clean"], tuple(r["broken_rules"])) for r in publish.publication_report(done).collect())
    assert found == Counter([
        ("people", 1, True, ()), ("people", 2, True, ()), ("people", None, True, ()), *[("people", 3, False, ("id UNIQUENESS",))] * 2,
        ("sales", 10, True, ()), ("sales", 11, False, ("id FOREIGN_KEY",)), ("sales", 12, False, ("id COMPLETENESS", "id FOREIGN_KEY")),
        ("sales", 13, True, ()), *[("sales", 14, False, ("sale UNIQUENESS",))] * 2])


def _warehouse(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    for name, schema in ((S.T_RUNS, S.RUNS), (S.T_RESULTS, S.CONSTRAINT_RESULTS), (S.T_METRICS, S.PROFILING_METRICS), (S.T_BAD_ROWS, S.BAD_ROWS)):
        if name not in tables:
            spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return pipeline.open_warehouse(spark, str(folder))


def _rule(rule_id, kind, column, ruleset="rs", dataset="SALES", low=None, high=None):
    return rule_id, ruleset, dataset, kind, column, None, None, low, high, None, None, NOW


def _dataset(name, table, active=True):
    return name, None, None, table, None, active, None, None, None, "sale_id"


SALES = "sale_id long, sale_timestamp timestamp, amount double"


def test_days_are_judged_again_beside_their_last_stored_run(spark, tmp_path):
    def run(run_id, day, hour, kind="VALIDATION", status="SUCCESS"):
        return run_id, "SALES", "rs", kind, datetime(2025, 6, day, hour), None, status, 1, 0, None

    def result(run_id, rule_id, status):
        return run_id, rule_id, None, None, status, None, None, None, NOW
    wh = _warehouse(spark, tmp_path, {
        "fact_sales": ([(1, datetime(2025, 6, 1, 23, 59), 5.0), (2, datetime(2025, 6, 2), -5.0), (2, datetime(2025, 6, 2, 1), 5.0),
                        (3, datetime(2025, 6, 4), 1.0), (4, None, -1.0)], SALES),
        S.T_DATASETS: ([_dataset("SALES", "fact_sales")], S.DATASETS), S.T_RULESETS: ([("rs", "SALES", 1, True, None, None, None, NOW)], S.RULESETS),
        S.T_RULES: ([_rule("amount", "range", "amount", low=0.0, high=9.0), _rule("id", "unique", "sale_id")], S.RULES),
        S.T_RUNS: ([run("a", 1, 1), run("b", 1, 5, status="RUNNING"), run("b", 1, 5), run("c", 1, 9), run("d", 2, 1), run("p", 2, 9, "PROFILING")], S.RUNS),
        S.T_RESULTS: ([result("a", "id", "Success"), result("b", "amount_min", "Success"), result("b", "amount_max", "success"),
                       result("b", "amount_max", "success"), result("d", "id", "Success"), result("d", "amount_min", "Failure"), result("p", "id", "Failure")],
                      S.CONSTRAINT_RESULTS)})
    found = {(r[0].day, r[1]): tuple(r)[2:] for r in revalidate_history(wh, "SALES", NOW).collect()}
    assert found == {(1, "amount"): ("Success", "Failure", True), (1, "id"): ("Success", None, False), (2, "amount"): ("Failure", "Failure", False),
                     (2, "id"): ("Failure", "Success", True), (4, "amount"): ("Success", None, False), (4, "id"): ("Success", None, False)}
    runs = {r["run_id"]: r for r in spark.read.parquet(wh.write_path(S.T_RUNS)).collect()}
    assert sorted((r["status"], r["total_rows"], r["failed_rows"]) for r in runs.values()) == [
        ("COMPLETED_WITH_ERRORS", 2, 2), ("SUCCESS", 1, 0), ("SUCCESS", 1, 0)]
    results = spark.read.parquet(wh.write_path(S.T_RESULTS)).collect()
    assert len(results) == 9 and {r["run_id"] for r in results} == set(runs)
    assert revalidate_history(wh, "OTHER").count() == 0


@pytest.mark.parametrize("day", ["2025-06-15", "2025-03-10"])
def test_a_day_judged_again_equals_its_own_validation(spark, sf001, day):
    own = {}
    for r in queries.validate_dataset_batch(spark, sf001, batch_date=day).collect():
        own[r["rule_id"]] = own.get(r["rule_id"], True) and r["status"] == "Success"
    again = queries.revalidate_history(spark, sf001).where(f"batch_date = date'{day}'").collect()
    assert again and {r["rule_id"]: r["new_status"] == "Success" for r in again} == own


def test_drift_is_measured_against_the_last_stored_profile(spark, tmp_path):
    metric = [("SALES", "amount", "completeness", v, datetime(2025, m, 1)) for v, m in ((1.0, 1), (0.6, 5), (0.5, 5))]
    metric += [("SALES", c, "Completeness", v, datetime(2025, 5, 1)) for c, v in (("sale_id", 1.0), ("gone", 1.0), ("sale_timestamp", float("nan")))]
    wh = _warehouse(spark, tmp_path, {
        "fact_sales": ([(1, NOW, 5.0), (None, NOW, None)], SALES), S.T_DATASETS: ([_dataset("SALES", "fact_sales")], S.DATASETS),
        S.T_METRICS: (metric, S.PROFILING_METRICS)})
    found = {r["column_name"]: (r["previous"], r["current"], r["flagged"]) for r in pipeline.profile_drift_check(spark, wh, ["fact_sales"], 0.1, NOW).collect()}
    assert found.pop("sale_timestamp")[1:] == (1.0, False)
    assert found == {"amount": (0.6, 0.5, True), "sale_id": (1.0, 0.5, True)}
    assert wh.read(S.T_METRICS).where("metric_name = 'Completeness'").count() == 6


def test_only_the_last_run_of_each_day_is_broadcast(spark):
    runs = spark.range(9).selectExpr("string(id) run_id", "'D' dataset_name", "'R' ruleset_id", "'VALIDATION' run_type", "timestamp_seconds(id) started_at",
                                     "timestamp_seconds(id) finished_at", "'SUCCESS' status", "1L total_rows", "0L failed_rows")
    results = spark.range(9).selectExpr("string(id) run_id", "'r_min' rule_id", "if(id = 8, 'Failure', 'Success') status")
    found = stored_verdicts(runs, results, "D")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1 and "Inner, BuildRight" in plan
    assert [(r["rule_id"], r["stored_status"]) for r in found.collect()] == [("r", "Failure")]


def test_runs_are_not_broadcast_beside_sales(spark):
    tables = {"fact_sales": spark.sql("SELECT timestamp'2025-01-01' sale_timestamp, 5.0D total_amount"),
              S.T_RUNS: spark.range(9).selectExpr("string(id) run_id", "'FACT_SALES' dataset_name", "timestamp'2025-01-01' started_at", "'SUCCESS' status"),
              S.T_RESULTS: spark.range(9).selectExpr("string(id) run_id", "'r_min' rule_id", "if(id = 8, 'Failure', 'Success') status"),
              S.T_RULES: spark.sql("SELECT 'r' rule_id, 'c' column_name")}
    found = queries.run_sql(spark, tables, queries.SALES_AND_CHECKS_SQL)
    assert "SortMergeJoin [run_id" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 5.0, 9, 1, 1)]
