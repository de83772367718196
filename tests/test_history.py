from datetime import datetime

from tableaudit import schemas as S
from tableaudit.operators import compaction, history
from tableaudit.session import new_folder


def ts(h):
    return datetime(2025, 6, 1, h)


def runs_frame(spark, rows):
    return spark.createDataFrame(rows, S.RUNS)


def test_current_runs_prefers_the_finished_row(spark):
    runs = runs_frame(spark, [
        ("r1", "D", "rs", "VALIDATION", ts(1), None, "RUNNING", None, None, None),
        ("r1", "D", "rs", "VALIDATION", ts(1), ts(2), "success", 10, 0, None),
        ("r2", "D", "rs", "VALIDATION", ts(3), None, "RUNNING", None, None, None)])
    got = {r["run_id"]: r for r in history.current_runs(runs).collect()}
    assert got["r1"]["status"] == "SUCCESS" and got["r1"]["finished"] is True
    assert got["r2"]["status"] == "RUNNING" and got["r2"]["finished"] is False


def test_no_result_is_doubled_by_the_running_row(spark):
    runs = runs_frame(spark, [
        ("r1", "FACT_SALES", "rs", "VALIDATION", ts(1), None, "RUNNING", None, None, None),
        ("r1", "FACT_SALES", "rs", "VALIDATION", ts(1), ts(2), "COMPLETED_WITH_ERRORS", 10, 1,
         None)])
    results = spark.createDataFrame([
        ("r1", "a", "COMPLETENESS", "x", "Success", "", "Completeness", 1.0, ts(2)),
        ("r1", "b", "RANGE", "y", "Failure", "m", "Minimum", -1.0, ts(2))], S.CONSTRAINT_RESULTS)
    assert history.run_detail(runs, results).count() == 2
    card = {(r["scope"], r["run_id"]): r for r in history.run_scorecard(runs, results).collect()}
    assert card[("run", "r1")]["total_checks"] == 2 and card[("run", "r1")]["pass_rate"] == 50.0
    report = history.latest_run_report(runs, results, "FACT_SALES").collect()
    assert len(report) == 2 and report[0]["failed"] == 1


def test_metric_map_groups_by_column(spark):
    rows = [("D", "ID", "Completeness", 0.99, ts(1)), ("D", "ID", "ApproxCountDistinct", 1000.0,
                                                       ts(1)),
            ("D", "AMOUNT", "Completeness", 0.95, ts(1)), ("D", "ID", "Completeness", 0.5, ts(0))]
    metrics = spark.createDataFrame(rows, S.PROFILING_METRICS)
    got = {r["column_name"]: r["metrics"] for r in history.profile_metric_map(metrics).collect()}
    assert got == {"ID": {"Completeness": 0.99, "ApproxCountDistinct": 1000.0},
                   "AMOUNT": {"Completeness": 0.95}}


def test_metric_drop_rounds_before_comparing(spark):
    rows = [("D", "a", "Completeness", 1.0, ts(1)), ("D", "a", "Completeness", 0.9, ts(2)),
            ("D", "b", "completeness", 0.5, ts(1)), ("D", "b", "Completeness", 0.45, ts(2)),
            ("D", "c", "Completeness", float("nan"), ts(1)),
            ("D", "c", "Completeness", 0.1, ts(2))]
    metrics = spark.createDataFrame(rows, S.PROFILING_METRICS)
    got = {r["column_name"]: r["drop"] for r in history.metric_drop_anomalies(metrics).collect()}
    assert got == {"a": 0.1}


def test_profile_summary_labels(spark):
    rows = [("D", "c", "Histogram.abs.String", 5.0, ts(1)),
            ("D", "c", "Histogram.abs.Integral", 5.0, ts(1)),
            ("D", "c", "Completeness", 0.96, ts(1)), ("D", "c", "ApproxCountDistinct", 8.0, ts(1)),
            ("D", "e", "Completeness", 0.5, ts(1))]
    got = {r["column_name"]: r for r in history.profile_summary(
        spark.createDataFrame(rows, S.PROFILING_METRICS)).collect()}
    assert got["c"]["inferred_type"] == "String"
    assert got["c"]["notes"] == "mostly present, small set of categories"
    assert got["e"]["inferred_type"] == "Unknown"
    assert got["e"]["notes"] == "many missing values, high cardinality"


def test_upsert_is_idempotent(spark):
    rows = [("D", "a", "Completeness", 0.5, ts(1)), ("D", "a", "Completeness", 0.7, ts(2)),
            ("D", "a", "Completeness", float("nan"), ts(2)), ("D", "b", "Size", None, ts(1))]
    hist = spark.createDataFrame(rows, S.PROFILING_METRICS)
    once = history.latest_metrics_upsert(None, hist)
    twice = history.latest_metrics_upsert(once, hist)
    a = sorted(map(str, once.collect()))
    assert a == sorted(map(str, twice.collect()))
    got = {r["column_name"]: r for r in once.collect()}
    assert got["a"]["runs"] == 2 and str(got["a"]["metric_value"]) == "nan"


def test_incidents_end_with_the_next_passing_run(spark):
    runs = runs_frame(spark, [(f"r{h}", "D", "rs", "VALIDATION", ts(h), ts(h), "SUCCESS", 1, 0, None) for h in range(1, 8)])
    outcomes = [("r1", "a", "Success"), ("r2", "a_min", "Failure"), ("r2", "a_max", "Success"), ("r3", "b", "Failure"), ("r4", "a", None),
                ("r5", "a", "Success"), ("r6", "a", "failure"), ("r7", None, "Failure"), ("gone", "a", "Failure")]
    rows = [(run, rule, "RANGE", "x", status, "", "Minimum", 1.0, ts(2)) for run, rule, status in outcomes]
    for copies in (1, 3):
        found = history.rule_incidents(runs, spark.createDataFrame(rows * copies, S.CONSTRAINT_RESULTS)).collect()
        assert sorted(map(tuple, found), key=str) == [
            ("D", "a", "r2", ts(2), 2, ts(5)), ("D", "a", "r6", ts(6), 1, None), ("D", "b", "r3", ts(3), 1, None)]


def test_clean_history_is_kept_apart_by_dataset_and_stays_as_it_is(spark, sf001):
    names = [S.T_RUNS, S.T_RESULTS, S.T_METRICS, S.T_BAD_ROWS]
    given = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in names}
    for name in ("", None, "a/b=c"):
        row = spark.createDataFrame([(name, "x", "Size", float("nan"), ts(1))] * 2, S.PROFILING_METRICS)
        given[S.T_METRICS] = given[S.T_METRICS].unionByName(row)
    first, second = new_folder(spark, "clean"), new_folder(spark, "clean")
    found = compaction.compact_history(spark, given, first).collect()
    removed = {t: sum(r["rows_before"] - r["rows_after"] for r in found if r["table_name"] == t) for t in names}
    assert removed[S.T_RUNS] > 0 and removed[S.T_METRICS] >= 3
    clean = {t: compaction.read_clean(spark, first, t, given[t].schema) for t in names}
    for t in names[1:]:
        assert clean[t].count() == given[t].distinct().count() and clean[t].exceptAll(given[t].distinct()).isEmpty()
    assert compaction.read_clean(spark, first, S.T_METRICS, S.PROFILING_METRICS, "a/b=c").count() == 1
    assert {(r["dataset_name"]) for r in found if r["table_name"] == S.T_METRICS} >= {"", None, "a/b=c"}
    again = compaction.compact_history(spark, clean, second).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in again)


def test_runs_are_not_broadcast_to_find_incidents(spark):
    runs = spark.range(9).selectExpr("string(id) run_id", "'D' dataset_name", "'R' ruleset_id", "'VALIDATION' run_type", "timestamp_seconds(id) started_at",
                                     "timestamp_seconds(id) finished_at", "'SUCCESS' status", "1L total_rows", "0L failed_rows")
    results = spark.range(9).selectExpr("string(id) run_id", "'r_min' rule_id", "if(id in (2, 3), 'Failure', 'Success') status")
    found = history.rule_incidents(runs, results)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["rule_id"], r["first_run_id"], r["failed_runs"]) for r in found.collect()] == [("r", "2", 2)]
