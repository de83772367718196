from pyspark.sql import functions as F

from tableaudit import schemas as S
from tableaudit.operators import catalog


def rules_frame(spark, rows):
    full = []
    for r in rows:
        base = dict(rule_id=None, ruleset_id=None, dataset_name="D", rule_type=None,
                    column_name=None, level=None, threshold=None, min_value=None, max_value=None,
                    allowed_values=None, params_json=None, created_at=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in S.RULES.fields))
    return spark.createDataFrame(full, S.RULES)


def test_active_datasets(spark):
    df = spark.createDataFrame([("FACT_SALES", True), ("DIM_CUSTOMERS", True), ("DIM_OLD", False),
                                ("NULL_FLAG", None)], "dataset_name string, is_active boolean")
    got = [r[0] for r in catalog.active_datasets(df).collect()]
    assert got == ["DIM_CUSTOMERS", "FACT_SALES", "NULL_FLAG"]


def test_normalize_rules(spark):
    df = rules_frame(spark, [
        dict(rule_id="a", rule_type=" Not_Null ", level="Error", column_name=" x "),
        dict(rule_id="b", rule_type="in_set", level="warn", allowed_values='["A", "B"]'),
        dict(rule_id="c", rule_type="weird", level="nope", threshold=float("nan")),
        dict(rule_id="d", rule_type="REGEX", params_json='{"pattern": "^\\\\d+$"}', min_value=0.0,
             max_value=float("inf"))])
    out = {r["rule_id"]: r for r in catalog.normalize_rules(df).collect()}
    assert out["a"]["rule_type"] == "COMPLETENESS" and out["a"]["level"] == "ERROR"
    assert out["a"]["column_name"] == "x"
    assert out["b"]["rule_type"] == "DOMAIN" and out["b"]["allowed_values"] == ["A", "B"]
    assert out["b"]["level"] == "WARNING"
    assert out["c"]["accepted"] is False and out["c"]["threshold"] is None
    assert out["c"]["level"] == "WARNING"
    assert out["d"]["params"]["pattern"] == r"^\d+$"
    assert out["d"]["min_value"] == 0.0 and out["d"]["max_value"] is None


def test_merge_adds_new_content_once_and_is_idempotent(spark):
    df = rules_frame(spark, [
        dict(rule_id="e1", ruleset_id="D__DEFAULT", rule_type="not_null", column_name="x"),
        dict(rule_id="n1", ruleset_id="D__V2", rule_type="completeness", column_name="X"),
        dict(rule_id="n2", ruleset_id="D__V2", rule_type="unique", column_name="y",
             created_at=None),
        dict(rule_id="n3", ruleset_id="D__V3", rule_type="is_unique", column_name="Y"),
        dict(rule_id="n4", ruleset_id="D__V3", rule_type="domain", column_name="z",
             allowed_values='["b", "a"]'),
        dict(rule_id="n5", ruleset_id="D__V3", rule_type="in_set", column_name="z",
             allowed_values='["a", "b"]')])
    added = catalog.default_ruleset_merge(df)
    got = sorted(r["rule_id"] for r in added.collect())
    assert got == ["n2", "n4"]
    assert {r["ruleset_id"] for r in added.collect()} == {"D__DEFAULT"}
    raw_again = df.unionByName(added.select(
        "rule_id", "ruleset_id", "dataset_name", "rule_type", "column_name", "level", "threshold",
        "min_value", "max_value", F.to_json("allowed_values").alias("allowed_values"),
        F.lit(None).cast("string").alias("params_json"),
        F.lit(None).cast("timestamp").alias("created_at")))
    assert catalog.default_ruleset_merge(raw_again).count() == 0


def test_audit_rules(spark):
    rules = rules_frame(spark, [
        dict(rule_id="a", rule_type="weird_type", column_name="order_id"),
        dict(rule_id="b", rule_type="completeness", column_name="order_id"),
        dict(rule_id="c", rule_type="completeness", column_name="CUSTOMER_ID"),
        dict(rule_id="d", rule_type="range", column_name="customer_id"),
        dict(rule_id="e", rule_type="size_greater_than"),
        dict(rule_id="f", rule_type="not_null", column_name="x", dataset_name="NOPE")])
    cat = spark.createDataFrame([("D", ["customer_id"])], "dataset_name string, columns array<string>")
    got = sorted((r[0], r[2]) for r in catalog.audit_rules(rules, cat).collect())
    assert got == [("a", "unsupported_type"), ("b", "unknown_column"), ("d", "missing_parameter"),
                   ("e", "missing_parameter"), ("f", "unknown_dataset")]


def test_repair_rule_columns(spark):
    rules = rules_frame(spark, [dict(rule_id="a", rule_type="not_null", column_name="custmer_id"),
                                dict(rule_id="b", rule_type="not_null", column_name="zzz"),
                                dict(rule_id="c", rule_type="not_null", column_name="AMOUNT")])
    cat = spark.createDataFrame([("D", ["customer_id", "amount"])],
                                "dataset_name string, columns array<string>")
    got = {r["rule_id"]: r for r in catalog.repair_rule_columns(rules, cat).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["best"] == "customer_id" and got["a"]["repaired_column"] == "customer_id"
    assert abs(got["a"]["similarity"] - (1 - 1 / 11)) < 1e-12
    assert got["b"]["repaired_column"] is None


def test_floor_to_two_decimals_is_robust():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    vals = [r[0] for r in spark.createDataFrame([(0.29,), (0.999,), (1.0,)], "v double")
            .select(catalog.floor2(F.col("v"))).collect()]
    assert vals == [0.29, 0.99, 1.0]
