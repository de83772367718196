"""Values at the edge of what checks, profiles and exports promise."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from tableaudit.operators.catalog import floor2
from tableaudit.operators.checks import Rule, pattern_is_valid, verify_rules
from tableaudit.session import new_folder
from tableaudit.sources.tables import export_csv


def test_padded_text_survives_the_csv_export(spark):
    df = spark.createDataFrame([(1, "  padded "), (2, None), (3, "a")], "k long, t string")
    path = new_folder(spark, "csv")
    export_csv(df, path)
    back = spark.read.option("header", True).option("escape", '"').schema(df.schema).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_keys_of_different_number_types_match(spark):
    child = spark.createDataFrame([(1.0,), (2.0,)], "k double")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    rule = Rule("r", "FOREIGN_KEY", "k", ref_table="p", ref_column="k")
    assert [r["metric_value"] for r in verify_rules(child, [rule], lambda name: parent).collect()] == [1.0]


def test_patterns_follow_the_engine_that_runs_them(spark):
    assert pattern_is_valid(r"\p{L}+") and not pattern_is_valid("(?P<x>a)") and not pattern_is_valid("(")


def test_suggested_thresholds_never_exceed_the_observed_value(spark):
    values = [0.999999999, 0.29, 1.0, 0.58, 0.005]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(floor2(F.col("v"))).collect()]
    assert got == [0.99, 0.29, 1.0, 0.58, 0.0] and all(g <= v and not math.isnan(g) for g, v in zip(got, values))
