import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tableaudit.streaming import sales_stream


def test_stream_validation_equals_batch_over_whole_table(spark, sf001):
    streamed = sales_stream.stream_batch_validation(spark, sf001)
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    batch = sales_stream.day_constraints(sales_stream.day_validation_counts(fact))
    assert Counter(map(str, streamed.collect())) == Counter(map(str, batch.collect()))


def test_stream_profile_equals_batch(spark, sf001):
    streamed = sales_stream.stream_daily_profile(spark, sf001)
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    cols = list(fact.columns)
    batch = sales_stream.day_profile_rows(sales_stream.day_profile_aggregates(cols)(fact), cols)

    def key(r):
        v = r["metric_value"]
        return (r["sale_date"], r["column_name"], r["metric_name"],
                None if v is None else round(v, 6))
    assert Counter(map(key, streamed.collect())) == Counter(map(key, batch.collect()))


def test_quarantine_keeps_every_row_once(spark, sf001):
    out = sales_stream.stream_quarantine_bad_rows(spark, sf001)
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    assert out.count() == fact.count()
    keys = spark.read.parquet(f"{sf001}/dim_customers.parquet") \
        .select(F.col("customer_id").alias("_ck")).distinct()
    expected = sales_stream.quarantine_reasons(fact, keys).select("sale_id", "quarantined",
                                                                   "reasons")
    assert Counter(map(str, out.collect())) == Counter(map(str, expected.collect()))


def test_streams_on_an_empty_table(spark, data_root, tmp_path):
    sample = os.path.join(data_root, "sf0.001")
    for name in ("fact_sales", "dim_customers"):
        spark.read.parquet(f"{sample}/{name}.parquet").limit(0) \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert sales_stream.stream_batch_validation(spark, folder).count() == 0
    assert sales_stream.stream_daily_profile(spark, folder).count() == 0
    assert sales_stream.stream_quarantine_bad_rows(spark, folder).count() == 0


def test_streams_go_on_after_a_restart_and_revise_late_days(spark, sf001, tmp_path):
    fact = spark.read.parquet(f"{sf001}/fact_sales.parquet")
    customers = spark.read.parquet(f"{sf001}/dim_customers.parquet")
    source = str(tmp_path / "arrivals")
    jobs = [sales_stream.validate_arrivals, sales_stream.profile_arrivals,
            lambda s, folder, schema, root: sales_stream.quarantine_arrivals(s, folder, schema, customers, root)]
    for part in (0, 1):
        fact.where(F.pmod(F.xxhash64("sale_id"), F.lit(2)) == part).write.mode("append").parquet(source)
        found = [job(spark, source, fact.schema, str(tmp_path / str(k))) for k, job in enumerate(jobs)]
    counts = sales_stream.day_constraints(sales_stream.day_validation_counts(fact))
    assert Counter(map(str, found[0].collect())) == Counter(map(str, counts.collect()))
    sizes = found[1].where("metric_name = 'Size'").agg(F.sum("metric_value")).first()[0]
    assert sizes == fact.where("sale_timestamp is not null").count()
    assert found[2].count() == fact.count()


def test_late_rows_move_a_day_but_not_its_first_result(spark, tmp_path):
    schema = "sale_timestamp timestamp, total_amount double, ingested_at_ms long, note string"
    noon, next_day = datetime(2025, 3, 1, 12), 1740873600000  # 2025-03-02 00:00 UTC in milliseconds
    # made-up arrivals: a late row comes first, and one loaded in time comes after the restart
    arrivals = [[(noon, 10.0, next_day, "x"), (noon, 20.0, next_day - 1, None), (None, 5.0, 1, "x"), (datetime(2025, 3, 5), 1.0, 1800000000000, "x")],
                [(noon, 40.0, None, "x"), (noon, None, next_day + 5, "x")], []]
    source, root = str(tmp_path / "sales"), str(tmp_path / "job")
    for rows in arrivals:
        df = spark.createDataFrame(rows, schema)
        df.write.mode("append").parquet(source)
        found = sales_stream.compare_late_arrivals(spark, source, df.schema, root)
    got = {(r["sale_date"].day, r["column_name"], r["metric_name"]): tuple(r)[3:] for r in found.collect()}
    assert got[1, "*", "Size"] == (2, 2.0, 4.0, 2.0)
    assert got[1, "note", "Completeness"] == (2, 0.5, 0.75, 0.25)
    assert got[1, "total_amount", "Minimum"] == (2, 20.0, 10.0, -10.0)
    assert got[1, "total_amount", "Maximum"] == (2, 40.0, 40.0, 0.0)
    assert got[5, "*", "Size"] == (1, 0.0, 1.0, 1.0)
    assert got[5, "total_amount", "Mean"] == (1, None, 1.0, None) and got[5, "note", "Completeness"] == (1, None, 1.0, None)
    assert len(got) == 2 * (1 + 4 + 4)


def test_customer_keys_are_not_broadcast(spark):
    sales = spark.range(6).selectExpr("id sale_id", "id customer_id", "1 quantity", "'CARD' payment_method", "1.0D total_amount")
    found = sales_stream.quarantine_reasons(sales, spark.range(5).selectExpr("id _ck"))
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["sale_id"] for r in found.where("quarantined").collect()] == [5]
