import math

import pytest
from pyspark.sql import functions as F

from tableaudit.operators.checks import Rule, verify_rules


def outcomes(df, rules, parents=None):
    return {r["constraint"]: r.asDict() for r in verify_rules(df, rules, parents).collect()}


def test_mixed_rules_fail_on_dirty_input(spark):
    df = spark.createDataFrame([("1", "Alice", 100.0), ("2", None, 50.0),
                                ("3", "Charlie", 999999.0)], "ID string, NAME string, AMOUNT double")
    out = outcomes(df, [Rule("c1", "COMPLETENESS", "NAME", threshold=0.9),
                        Rule("c2", "RANGE", "AMOUNT", min_value=0.0, max_value=1000.0)])
    assert out["c1"]["status"] == "Failure"
    assert out["c1"]["metric_value"] == pytest.approx(2 / 3)
    assert out["c2_min"]["status"] == "Success"
    assert out["c2_max"]["status"] == "Failure"
    assert out["c2_max"]["message"] == "Value: 999999.0 does not meet the constraint requirement!"


def test_uniqueness_counts_every_copy_and_skips_null_keys(spark):
    df = spark.createDataFrame([("C1",), ("C1",), ("C2",), (None,)], "k string")
    out = outcomes(df, [Rule("u", "UNIQUENESS", "k")])
    assert out["u"]["metric_value"] == pytest.approx(1 / 3)
    assert out["u"]["status"] == "Failure"


def test_composite_uniqueness_on_lineitem(spark, sf001):
    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet")
    out = outcomes(lineitem, [Rule("u", "UNIQUENESS", "l_orderkey,l_linenumber")])
    assert out["u"]["metric_value"] == pytest.approx(34047 / 60000)
    assert out["u"]["column_name"] == "l_orderkey,l_linenumber"


def test_minimum_slice_on_orders(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    out = outcomes(orders, [
        Rule("r1", "COMPLETENESS", "o_custkey"), Rule("r2", "UNIQUENESS", "o_orderkey"),
        Rule("r3", "RANGE", "o_totalprice", min_value=0.0, max_value=450000.0),
        Rule("r4", "DOMAIN", "o_orderstatus", allowed_values=("O", "F"))])
    assert len(out) == 5
    assert sorted(k for k, v in out.items() if v["status"] == "Failure") == ["r3_max", "r4"]
    assert out["r3_max"]["metric_value"] == 499978.59
    assert out["r4"]["metric_value"] == pytest.approx(9912 / 15000)


def test_foreign_key_counts_orphans_and_nulls(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    customers = spark.read.parquet(f"{sf001}/customer.parquet").where("c_acctbal >= 0")
    out = outcomes(orders, [Rule("fk", "FOREIGN_KEY", "o_custkey", ref_table="c",
                                 ref_column="c_custkey")], lambda n: customers)
    assert out["fk"]["metric_value"] == pytest.approx(1 - 1249 / 15000)

    child = spark.createDataFrame([(1,), (None,), (3,), (1,)], "k long")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "k long")  # repeated parent key
    out = outcomes(child, [Rule("fk", "FOREIGN_KEY", "k", ref_table="p", ref_column="K")],
                   lambda n: parent)
    assert out["fk"]["metric_value"] == 0.5


def test_null_and_nan_semantics(spark):
    rows = [(-10.0,), (100.5,), (200.0,), (None,), (float("nan"),), (-0.0,)]
    df = spark.createDataFrame(rows, "v double")
    out = outcomes(df, [
        Rule("nn", "NON_NEGATIVE", "v"), Rule("ge", "GREATER_OR_EQUAL", "v", threshold=0.0),
        Rule("le", "LESS_OR_EQUAL", "v", threshold=1000.0),
        Rule("r", "RANGE", "v", min_value=-20.0, max_value=1000.0),
        Rule("c", "COMPLETENESS", "v")])
    assert out["nn"]["metric_value"] == pytest.approx(5 / 6)  # NULL, NaN and -0.0 comply
    assert out["ge"]["metric_value"] == pytest.approx(5 / 6)
    assert out["le"]["metric_value"] == pytest.approx(5 / 6)  # NaN is above every number
    assert math.isnan(out["r_max"]["metric_value"]) and out["r_max"]["status"] == "Failure"
    assert out["r_min"]["metric_value"] == -10.0
    assert out["c"]["metric_value"] == pytest.approx(5 / 6)  # NaN is a value


def test_non_negative_known_case(spark):
    df = spark.createDataFrame([(-10.0,), (100.5,), (200.0,)], "net_amount double")
    out = outcomes(df, [Rule("n", "NON_NEGATIVE", "net_amount")])
    assert out["n"]["metric_value"] == 0.6666666666666666
    assert out["n"]["status"] == "Failure"


def test_missing_column_fails_only_its_constraint(spark):
    df = spark.createDataFrame([(1, "a")], "id int, Name string")
    out = outcomes(df, [Rule("a", "COMPLETENESS", "nope"), Rule("b", "COMPLETENESS", "name"),
                        Rule("c", "weird_type", "id")])
    assert out["a"]["status"] == "Failure" and out["a"]["metric_value"] is None
    assert out["a"]["message"] == "Input data does not include column nope!"
    assert out["b"]["status"] == "Success" and out["b"]["column_name"] == "Name"
    assert out["c"]["status"] == "Failure" and out["c"]["metric_value"] is None


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, s string")
    out = outcomes(df, [Rule("c", "COMPLETENESS", "id"), Rule("u", "UNIQUENESS", "id"),
                        Rule("z", "SIZE_GREATER_THAN", threshold=0.0),
                        Rule("d", "DOMAIN", "s", allowed_values=("a",))])
    assert out["c"]["metric_value"] is None and out["c"]["status"] == "Failure"
    assert out["u"]["metric_value"] is None and out["u"]["status"] == "Failure"
    assert out["z"]["metric_value"] == 0.0 and out["z"]["status"] == "Failure"
    assert out["d"]["status"] == "Failure"


def test_pattern_is_unanchored_and_null_does_not_match(spark):
    df = spark.createDataFrame([("x123",), ("abc",), (None,)], "s string")
    out = outcomes(df, [Rule("p", "PATTERN", "s", pattern=r"\d+"),
                        Rule("q", "PATTERN", "s", pattern="(unclosed")])
    assert out["p"]["metric_value"] == pytest.approx(1 / 3)
    assert out["q"]["status"] == "Failure" and out["q"]["metric_value"] is None


def test_domain_is_exact_and_null_passes(spark):
    df = spark.createDataFrame([("CARD",), ("card",), (" UPI",), (None,)], "p string")
    out = outcomes(df, [Rule("d", "DOMAIN", "p", allowed_values=("CARD", "UPI"))])
    assert out["d"]["metric_value"] == 0.5


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "`a.b` int, `c.d` string")
    out = outcomes(df, [Rule("c", "COMPLETENESS", "c.d"), Rule("u", "UNIQUENESS", "a.b")])
    assert out["c"]["metric_value"] == 0.5
    assert out["u"]["metric_value"] == 1.0


def test_grouped_verification_matches_per_group_runs(spark):
    df = spark.createDataFrame([("d1", 1, 5.0), ("d1", 1, None), ("d2", 2, 7.0), ("d2", 3, -1.0)],
                               "day string, k int, v double")
    rules = [Rule("c", "COMPLETENESS", "v"), Rule("u", "UNIQUENESS", "k"),
             Rule("r", "RANGE", "v", min_value=0.0)]
    grouped = {(r["day"], r["constraint"]): r["metric_value"]
               for r in verify_rules(df, rules, group_cols=["day"]).collect()}
    for day in ("d1", "d2"):
        single = outcomes(df.where(F.col("day") == day).drop("day"), rules)
        for c, o in single.items():
            assert grouped[(day, c)] == o["metric_value"]


def test_one_scan_and_no_python_for_aggregate_rules(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    out = verify_rules(orders, [Rule("a", "COMPLETENESS", "o_custkey"),
                                Rule("b", "RANGE", "o_totalprice", min_value=0.0),
                                Rule("c", "DOMAIN", "o_orderstatus", allowed_values=("O",))])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_on_missing_column_is_one_failure(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    out = outcomes(df, [Rule("r", "RANGE", "w", min_value=0.0, max_value=1.0)])
    assert list(out) == ["r"] and out["r"]["status"] == "Failure"
    assert out["r"]["metric_value"] is None
