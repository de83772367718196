from datetime import datetime, timezone

from pyspark.sql import functions as F

from tableaudit.operators.checks import Rule, verify_rules
from tableaudit.plans import pipeline

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_authoring_twice_adds_nothing(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    first = pipeline.author_rules_from_profile(spark, wh, "FACT_SALES", T0).collect()
    assert first and {r["ruleset_id"] for r in first} == {"FACT_SALES__DEFAULT"}
    assert {r["level"] for r in first} == {"WARNING"}
    types = {r["rule_type"] for r in first}
    assert {"COMPLETENESS", "RANGE", "UNIQUENESS"} <= types or {"COMPLETENESS", "RANGE"} <= types
    again = pipeline.author_rules_from_profile(spark, wh, "FACT_SALES", T0).collect()
    assert again == []


def test_authored_rules_pass_on_their_own_table(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    table = wh.read("fact_sales")
    cands = pipeline.candidate_rules(table).collect()
    rules = [Rule(f"a{i}", r["rule_type"], r["column_name"], threshold=r["threshold"],
                  min_value=r["min_value"], max_value=r["max_value"],
                  allowed_values=tuple(r["allowed_values"]) if r["allowed_values"] else None,
                  pattern=r["pattern"]) for i, r in enumerate(cands)]
    failed = [r for r in verify_rules(table, rules).collect() if r["status"] != "Success"]
    assert failed == []


def test_profiling_shares_a_table_between_datasets(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    out = pipeline.profile_datasets(spark, wh, T0)
    per = {r["dataset_name"]: r["n"] for r in out.groupBy("dataset_name")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per["FACT_SALES"] == per["SALES_FACT_DAILY"]
    assert "DIM_OLD" not in per and "RETURNS_DAILY" not in per
    runs = spark.read.parquet(wh.write_path("dq_runs"))
    assert runs.where("run_type = 'PROFILING'").count() == len(per)


def test_validate_datasets_isolates_and_resolves_foreign_keys(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    out = pipeline.validate_datasets(spark, wh, None, "2025-06-15", T0)
    names = {r["dataset_name"] for r in out.select("dataset_name").distinct().collect()}
    assert "FACT_SALES" in names and "RETURNS_DAILY" not in names
    fk = out.where(F.col("rule_type") == "FOREIGN_KEY").collect()
    assert fk
    for r in fk:
        assert r["status"] in ("Success", "Failure")
    per_run = out.groupBy("dataset_name").agg(F.countDistinct("run_status").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_run)


def test_import_keeps_one_rule_per_content(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    kept = pipeline.import_rule_suite(spark, wh, wh.read("dq_rules"), T0)
    content = kept.select("dataset_name", "rule_type", F.upper("column_name"), "level",
                          "threshold", F.array_sort("allowed_values"), "min_value", "max_value")
    assert content.count() == content.distinct().count()
    assert kept.where(F.col("rule_type").isNull()).count() == 0
    rejected = spark.read.parquet(wh.write_path("dq_rules_rejected"))
    assert rejected.count() > 0


def test_refine_until_pass_loosens_failing_rules_once(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, -2.0), (4, 50.0)], "id long, v double")
    rules = [Rule("c", "COMPLETENESS", "v", threshold=1.0),
             Rule("r", "RANGE", "v", min_value=0.0, max_value=100.0),
             Rule("u", "UNIQUENESS", "id"), Rule("m", "MAX_VALUE", "v", max_value=10.0),
             Rule("d", "DOMAIN", "v", allowed_values=("5.0",))]
    out = {r["constraint"]: r for r in pipeline.refine_until_pass(spark, df, rules).collect()}
    assert out["c"]["status"] == "Success" and out["c"]["rounds"] == 1
    assert out["c"]["threshold"] == 0.75
    assert out["r_min"]["status"] == "Success" and out["r_min"]["min_value"] == -2.0
    assert out["r_min"]["rounds"] == 1 and out["r_max"]["rounds"] == 0
    assert out["m"]["max_value"] == 50.0 and out["m"]["status"] == "Success"
    assert out["u"]["rounds"] == 0 and out["u"]["status"] == "Success"
    assert out["d"]["status"] == "Failure" and out["d"]["rounds"] == 0
