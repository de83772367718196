import json
from datetime import datetime

from pyspark.sql import functions as F

from tableaudit import schemas as S
from tableaudit.plans import queries
from tableaudit.session import new_folder
from tableaudit.sources import registry, rule_files, tables


def test_datasets_are_read_by_their_source_type(spark):
    root = new_folder(spark, "sources")
    spark.sql(f"CREATE SCHEMA registry_test LOCATION '{root}/schema'")
    spark.range(3).write.saveAsTable("registry_test.sales")
    spark.range(5).selectExpr("id as Key", "1 as x").write.parquet(f"{root}/sales")
    spark.sql(f"CREATE VIEW registry_test.seen AS SELECT * FROM parquet.`{root}/sales` WHERE Key > 0")
    rows = [("a", "TABLE", "sales", True, "id"), ("b", "lake", "sales", None, "KEY"), ("c", None, "sales", False, "Key"), ("d", "VIEW", "seen", True, ""),
            ("e", "VIEW", "gone", True, "id"), ("f", "CSV", "gone", True, "id"), ("g", "TABLE", "sales", True, None)]
    datasets = spark.createDataFrame(rows, "dataset_name string, source_type string, object_name string, is_active boolean, primary_key_column string")
    rules = spark.createDataFrame([(n,) for n in "aabbcdefg"], "dataset_name string")
    read = registry.Sources(spark, "registry_test", "registry_test", root).read
    found = {r["dataset_name"]: tuple(r)[3:] for r in registry.registry_readiness(datasets, rules, read).collect()}
    spark.sql("DROP SCHEMA registry_test CASCADE")
    assert found == {"a": (True, 3, 1, True, 2, True), "b": (True, 5, 2, True, 2, True), "c": (True, 5, 2, True, 1, False),
                     "d": (True, 4, 2, False, 1, False), "e": (False, None, None, False, 1, False), "f": (False, None, None, False, 1, False),
                     "g": (True, 3, 1, False, 1, False)}


def test_rule_files_of_every_shape(spark):
    # made-up rule documents; the last ones are unusable on purpose
    documents = {
        "suite": [{"table": "T", "rule_id": "1", "severity": "error", "constraint_type": "isContainedIn", "column": " c ", "params": {"allowed_values": ["A", "B"], "why": "x"}},
                  {"table": "T", "rule_id": "2", "constraint_type": "isGreaterThanOrEqualTo", "column": "c", "params": {"threshold": 0}},
                  {"table": "T", "rule_id": "3", "constraint_type": "hasEntropy"}],
        "assistant": [{"rule_id": "4", "dataset": "T", "ruleType": "regex", "column": "c", "level": "warn", "pattern": "^a{2}$", "params": {"note": "n", "gone": None}},
                      {"rule_id": "5", "dataset": "T", "ruleType": "range", "column": "c", "minValue": 0, "maxValue": 2.5}],
        "authored": [{"rule_id": "6", "dataset": "T", "type": "in_set", "column": "c", "allowed_values": ["x"], "min": -1}, {"rule_id": "7", "dataset": "T"}, "no object"]}
    root = new_folder(spark, "rule-files")
    for shape, found in documents.items():
        lines = [json.dumps(d) if isinstance(d, dict) else d for d in found]
        spark.createDataFrame([(x,) for x in [*lines, " "]], "value string").write.text(f"{root}/{shape}")
    rows = rule_files.import_rule_files(spark, {s: f"{root}/{s}" for s in documents}, f"{root}/rejected").collect()
    assert len(rows) == 8
    got = {r["rule_id"]: tuple(r)[3:] for r in rows}
    assert got["1"] == ("DOMAIN", "c", "ERROR", None, None, None, ["A", "B"], {"why": "x"}, True)
    assert got["2"] == ("GREATER_OR_EQUAL", "c", "WARNING", 0.0, None, None, None, None, True)
    assert got["4"] == ("PATTERN", "c", "WARNING", None, None, None, None, {"pattern": "^a{2}$", "note": "n"}, True)
    assert got["5"] == ("RANGE", "c", "WARNING", None, 0.0, 2.5, None, None, True)
    assert got["6"] == ("DOMAIN", "c", "WARNING", None, -1.0, None, ["x"], None, True)
    reasons = spark.read.parquet(f"{root}/rejected").select("shape", F.col("reason")).collect()
    assert sorted(map(tuple, reasons)) == [("authored", "no rule type"), ("authored", "not a JSON object"), ("suite", "unsupported rule type hasEntropy")]


def test_registered_tables_are_counted_and_unknown_ones_skipped(spark, sf001):
    found = {r["dataset_name"]: (r["rows"], r["columns"]) for r in queries.scan_dataset(spark, sf001).collect()}
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    assert found["FACT_SALES"] == found["SALES_FACT_DAILY"] == (fact.count(), len(fact.columns))
    assert "RETURNS_DAILY" not in found


def test_appended_metrics_are_read_back_from_their_dataset_only(spark, tmp_path):
    rows = [(d, "c", "Size", float(k), datetime(2025, 1, k + 1)) for k in range(3) for d in ("A", "B/é")]
    metrics = spark.createDataFrame(rows, S.PROFILING_METRICS)
    path = str(tmp_path / "history")
    for _ in range(2):
        tables.append_results(metrics, path, partition_by=["dataset_name"])
    back = tables.scan_history(spark, path, S.PROFILING_METRICS, "B/é", start=datetime(2025, 1, 2))
    assert "PartitionFilters: [isnotnull(dataset_name" in back._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["metric_value"] for r in back.collect()) == [1.0, 1.0, 2.0, 2.0]


def test_long_tables_are_exported_as_several_csv_files(spark):
    path = new_folder(spark, "csv-test")
    rows = spark.range(0, 600_000, numPartitions=1)
    tables.export_csv(rows, path)
    back = tables.read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == back.count() == 600_000
