import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tableaudit.operators.checks import Rule
from tableaudit.operators.explain import Lookup, explain_failures
from tableaudit.operators.relations import discover_foreign_keys

RULES = [Rule("neg", "NON_NEGATIVE", "n"), Rule("uniq", "UNIQUENESS", "id"), Rule("fk", "FOREIGN_KEY", "shop", ref_table="shops", ref_column="shop"),
         Rule("fine", "COMPLETENESS", "id"), Rule("size", "SIZE_GREATER_THAN", threshold=1e9)]


def test_violations_are_counted_for_every_value(spark):
    rows = [(i % 37, -1 if i % 5 == 0 else i, [None, 1, 2, 9][i % 4], ["web", "WEB", None, ""][i % 7 % 4]) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, n long, shop int, channel string")
    shops = spark.createDataFrame([(1, "north"), (2, None), (3, "south"), (None, "lost")], "shop long, region string")
    found = explain_failures(df, "id", RULES, {"channel": F.col("channel")}, [Lookup("region", "shop", shops, "shop", "region")], lambda n: shops).collect()

    ids = Counter(r[0] for r in rows)
    breaks = {"neg": lambda r: r[1] < 0, "uniq": lambda r: ids[r[0]] > 1, "fk": lambda r: r[2] in (None, 9)}
    values = {"channel": lambda r: r[3], "region": lambda r: "north" if r[2] == 1 else None}
    want = {}
    for rule, broken in breaks.items():
        usual = sum(map(broken, rows)) / len(rows)
        for name, value in values.items():
            for v in {value(r) for r in rows}:
                same = [r for r in rows if value(r) == v]
                bad = sum(map(broken, same))
                want[rule, name, v] = len(same), bad, pytest.approx(bad / len(same) / usual)
    assert {(r["rule_id"], r["attribute"], r["value"]): (r["sales"], r["violating_sales"], r["lift"]) for r in found} == want
    assert len(found) == len(want)


def test_tables_without_violations_or_rows_explain_nothing(spark):
    df = spark.createDataFrame([(1, 1)], "id long, n long")
    for table in (df, df.where("id = 2")):
        for rules in (RULES[:2], RULES[3:], []):
            assert explain_failures(table, "id", rules, {"n": F.col("n")}, []).count() == 0


def test_columns_that_share_values_are_paired(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (1, "X", 2.0), (2, "", 3.0), (None, None, 4.0)], "k int, `s.t` string, d double")
    b = spark.createDataFrame([(1, "x"), (1, "1"), (3, ""), (4, "é")], "k long, s string")
    c = spark.createDataFrame([(None, "é")], "k long, s string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in discover_foreign_keys({"a": a, "b": b, "c": c, "empty": b.where("k = 9")}).collect()}
    assert found == {("a", "k", "b", "k"): (2, 3, 1, 0.5), ("b", "k", "a", "k"): (3, 2, 1, 0.5),
                     ("a", "s.t", "b", "s"): (3, 4, 2, 0.5), ("b", "s", "a", "s.t"): (4, 3, 2, 0.5)}
