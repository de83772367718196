import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tableaudit.operators.anomalies import detect_sales_anomalies, exact_quantiles


def test_quantiles_are_exact_with_ties_nulls_and_nan(spark):
    draw = random.Random(1)
    values = [draw.choice([draw.uniform(-50, 1e6), 7.0, 7.0, 12.5]) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "x double").repartition(7)
    shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert exact_quantiles(df, "x", shares) == pytest.approx(list(np.quantile(values, shares)), rel=1e-12)
    assert exact_quantiles(df.where("x is null"), "x", [0.5]) == [None]
    assert exact_quantiles(df.where("x = 12.5"), "x", [0.25, 1.0]) == [12.5, 12.5]


def test_days_without_sales_count_and_have_a_row(spark):
    # made-up sales: four a day for a month, a day with nine, nothing for two days, then one with extreme amounts
    start = datetime(2025, 1, 1, 23, 59)
    rows = [(start + timedelta(days=d), 10.0 + k) for d in range(30) for k in range(4)]
    rows += [(start + timedelta(days=30), 11.0)] * 9 + [(start + timedelta(days=33), a) for a in (float("nan"), 1e6, None, 12.0, 12.0)]
    found = {r["sale_date"]: r for r in detect_sales_anomalies(spark.createDataFrame([*rows, (None, 1e9)], "sale_timestamp timestamp, total_amount double")).collect()}
    assert len(found) == 34
    assert found[date(2025, 1, 28)]["typical_rows"] is None and found[date(2025, 1, 28)]["volume"] is None
    assert [(found[date(2025, 1, 29) + timedelta(days=k)]["volume"], found[date(2025, 1, 29) + timedelta(days=k)]["row_count"]) for k in range(6)] == [
        ("NORMAL", 4), ("NORMAL", 4), ("SPIKE", 9), ("DROP", 0), ("DROP", 0), ("NORMAL", 5)]
    assert found[date(2025, 2, 3)]["extreme_amounts"] == 2 and sum(r["extreme_amounts"] for r in found.values()) == 2


def test_a_table_without_sales_has_no_days(spark):
    assert detect_sales_anomalies(spark.createDataFrame([], "sale_timestamp timestamp, total_amount double")).count() == 0
