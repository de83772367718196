from datetime import datetime

import pytest

from tableaudit import schemas as S
from tableaudit.plans import queries, recheck
from tableaudit.sources.tables import Warehouse

NOW = datetime(2025, 6, 1)


def test_recorded_rows_are_judged_by_todays_table(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    table("sales", [(1, 5, "a"), (1, -5, "a"), (2, 7, "b"), (3, 1, None), (4, 1, "zz")], "id long, n long, c string")
    table("codes", [("a",), ("b",)], "c string")
    table(S.T_DATASETS, [("SALES", None, None, "sales", None, True, None, None, None, "ID"), ("NOKEY", None, None, "sales", None, True, None, None, None, "nr")], S.DATASETS)

    def rule(rule_id, kind, column, dataset="SALES", params=None, threshold=None):
        return rule_id, "rs", dataset, kind, column, None, threshold, None, None, None, params, NOW
    parent = '{"referenced_table": "%s", "referenced_column": "c"}'
    table(S.T_RULES, [rule("neg", "non_negative", "n"), rule("uniq", "unique", "id"), rule("fk", "foreign_key", "c", params=parent % "codes"),
                      rule("lost", "foreign_key", "c", params=parent % "gone"), rule("typo", "not_null", "cc"), rule("size", "size_greater_than", None, threshold=1.0),
                      rule("other", "not_null", "c", "NOKEY")], S.RULES)
    recorded = {("neg", "1"): "open", ("neg", "2"): "fixed", ("neg", "9"): "gone", ("neg", "01"): "gone", ("neg", None): "unknown", ("uniq", "1"): "open",
                ("uniq", "2"): "fixed", ("fk", "1"): "fixed", ("fk", "3"): "open", ("fk", "4"): "open", ("lost", "1"): "unknown", ("typo", "1"): "unknown",
                ("size", "1"): "unknown", ("other", "1"): "unknown", ("never", "1"): "unknown"}
    rows = [(run, "SALES", r, k, "{}", "m", NOW) for r, k in recorded for run in ("r1", "r1", "r2")]
    table(S.T_BAD_ROWS, rows, S.BAD_ROWS)
    found = recheck.recheck_bad_rows(Warehouse(spark, str(tmp_path))).collect()
    assert {(r["rule_id"], r["primary_key"]): r["state"] for r in found} == recorded and len(found) == len(recorded)
    assert {r["runs"] for r in found} == {2}
    assert {r["rule_id"]: r["dataset_name"] for r in found}["never"] is None
