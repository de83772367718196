import os
from collections import Counter
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from tableaudit.functions.columns import unit_draw
from tableaudit.operators import synth
from tableaudit.plans import pipeline, queries
from tableaudit.plans.oracle import reference_sql
from tableaudit.session import new_folder, store
from tableaudit.sources.tables import export_csv, read_csv


def test_unit_draw_matches_its_definition(spark):
    row = spark.range(1).select(unit_draw(42, "a", F.lit(7)).alias("u")).first()
    assert row["u"] == 0.7424643724225461


def test_duplicates_count(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    picked = fact.where(synth.duplicate_draw()).count()
    assert synth.inject_duplicates(fact).count() == fact.count() + picked


def test_time_anomalies_keep_time_of_day(spark):
    df = spark.createDataFrame([(i, f"2025-03-0{1 + i % 5} 13:45:10") for i in range(2000)],
                               "sale_id long, t string") \
        .select("sale_id", F.to_timestamp("t").alias("sale_timestamp"))
    out = synth.inject_time_anomalies(df)
    spikes = out.where(F.to_date("sale_timestamp") == F.lit("2025-10-28").cast("date"))
    assert spikes.count() > 0
    assert spikes.where(F.date_format("sale_timestamp", "HH:mm:ss") != "13:45:10").count() == 0


def test_generated_star_resolves_its_keys_before_faults(spark):
    star = synth.generate_star(spark, 5000, seed=7, with_faults=False)
    fact = star["fact_sales"]
    for key, dim in (("customer_id", "dim_customers"), ("product_id", "dim_products"),
                     ("store_id", "dim_stores")):
        assert fact.join(star[dim], key, "left_anti").count() == 0


def test_csv_round_trip_keeps_every_row(spark):
    rows = [(1, "plain", 1.5), (2, "with, comma", None), (3, 'quote "q"', 2.0),
            (4, "line\nbreak", 3.0), (5, "", 4.0), (6, None, 5.0), (6, None, 5.0)]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    path = new_folder(spark, "csv-test")
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_validation_logs_running_then_final_and_resume_is_idempotent(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    out = pipeline.validate_dataset_batch(spark, wh, "FACT_SALES", "2025-06-15", "run-x")
    assert out.count() > 0
    runs = spark.read.parquet(wh.write_path("dq_runs")).where("run_id = 'run-x'")
    assert sorted(r["status"] for r in runs.collect())[-1] == "RUNNING"
    assert runs.count() == 2
    assert spark.read.parquet(wh.write_path("dq_constraint_results")) \
        .where("run_id = 'run-x'").count() == out.count()
    first = pipeline.resume_stopped_validations(spark, wh).collect()
    assert len(first) > 0
    again = pipeline.resume_stopped_validations(spark, wh).collect()
    redone = {r["run_id"] for r in first} - {r["run_id"] for r in again}
    assert redone and not ({r["run_id"] for r in again} & redone)
    finals = spark.read.parquet(wh.write_path("dq_runs")).where(F.col("run_id").isin(list(redone)))
    assert finals.groupBy("run_id").count().where("count > 1").count() == 0


def test_missing_dataset_writes_nothing(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    assert pipeline.validate_dataset_batch(spark, wh, "NO_SUCH", "2025-06-15") is None
    assert not wh.exists("dq_runs") or wh.read("dq_runs").count() == \
        spark.read.parquet(f"{sf001}/dq_runs.parquet").count()


def test_redo_after_a_partial_write_stores_each_row_once(spark, sf001):
    wh = pipeline.open_warehouse(spark, sf001)
    stopped = pipeline.stopped_validations(wh.read("dq_runs")).orderBy("run_id").first()
    d = next(x for x in pipeline.registry(wh) if x.name == stopped["dataset_name"]
             and wh.exists(x.object_name))
    snap = pipeline.CatalogSnapshot(wh)
    work = pipeline.ValidationWork(d, snap.chosen[d.name], snap.ruleset_rules(snap.chosen[d.name]),
                                   [(stopped["run_id"], stopped["batch_date"],
                                     stopped["started_at"])])
    parents = pipeline.parent_resolver(wh, snap.datasets)
    first = pipeline.run_validations(spark, wh, [work], pipeline.now_utc(), parents, False).count()
    pipeline.run_validations(spark, wh, [work], pipeline.now_utc(), parents, False).count()
    results = spark.read.parquet(wh.write_path("dq_constraint_results")) \
        .where(F.col("run_id") == stopped["run_id"])
    assert results.count() == first
    runs = spark.read.parquet(wh.write_path("dq_runs")).where(F.col("run_id") == stopped["run_id"])
    assert runs.count() == 1


def test_runs_of_one_day_share_its_stored_bad_rows(spark, sf001, monkeypatch):
    wh = pipeline.open_warehouse(spark, sf001)
    snap = pipeline.CatalogSnapshot(wh)
    day, started = date(2025, 6, 15), pipeline.now_utc()
    works = [pipeline.work_for(wh, snap, name, [(f"{name}-{i}", day, started) for i in range(5)]) for name in ("FACT_SALES", "DIM_CUSTOMERS")]
    stored = {}

    def kept(df, prefix):
        stored[prefix] = store(df, prefix)
        return stored[prefix]
    monkeypatch.setattr(pipeline, "store", kept)
    out = pipeline.run_validations(spark, wh, works, started, pipeline.parent_resolver(wh, snap.datasets), False)
    assert out.count() == 5 * stored["outcomes"].count()
    bad = spark.read.parquet(wh.write_path("dq_bad_rows"))
    assert bad.count() == 5 * stored["bad-rows"].count() > 0
    per_run = {tuple(sorted(r["rows"])) for r in bad.where("dataset_name = 'FACT_SALES'").groupBy("run_id").agg(
        F.collect_list(F.concat_ws("|", "rule_id", "row_json")).alias("rows")).collect()}
    assert len(per_run) == 1


def test_refine_rules_on_datasets_with_failures(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("dq_runs", "dq_constraint_results", "dq_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    total = 0
    for dataset in ("DIM_OLD", "RETURNS_DAILY", "INVENTORY_SNAPSHOT", "DIM_CUSTOMERS"):
        sql = reference_sql()["refine_rules"].replace("'FACT_SALES'", f"'{dataset}'")
        want = Counter(tuple(r) for r in con.sql(sql).fetchall())
        got = Counter(tuple(r) for r in queries.refine_rules(spark, sf001, dataset).collect())
        assert got == want, dataset
        total += sum(want.values())
    assert total > 0


def test_index_numbers_every_key_once(spark):
    df = spark.range(1000).selectExpr("id % 700 as k").unionByName(spark.createDataFrame([(None,)], "k long"))
    rows = synth.indexed_keys(df, "k", bucket_keys=90).collect()
    assert sorted(r["k"] for r in rows) == sorted(r["_i"] for r in rows) == list(range(700))
