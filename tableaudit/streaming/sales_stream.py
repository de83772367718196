"""The sales table as a stream: per-day validation, per-day profile, the effect
of late rows and a quarantine split, with Structured Streaming.

Sales arrive as files of the table's folder but belong to the UTC day of
their sale time, however late they are loaded, so a day's results must be
revised when late rows arrive. The day aggregations keep their running
counts in the streaming state store (one small row per day) and publish the
whole per-day table each micro-batch (complete mode) as a new snapshot. The
quarantine split is stateless and stores each micro-batch's clean and
quarantined rows.

Every job takes the folder that holds its checkpoint and results: called again
with the same folder, it goes on after the last committed files. A micro-batch
that is replayed stores its result a second time; readers take one complete
result per micro-batch, so nothing counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import qcol
from ..operators.transforms import utc_date
from ..session import new_folder
from ..sources.tables import Warehouse

PAYMENT_METHODS = ["CARD", "UPI", "CASH", "WALLET"]
AMOUNT_MAX = 100000.0
# Parts that one customer's sales are dealt to when they meet the customer table.
CUSTOMER_SALTS = 32


def _stream_files(spark: SparkSession, source: str, schema, build: Callable[[DataFrame], DataFrame],
                  sink: Callable[[DataFrame, int], None], root: str, mode: str = "complete") -> None:
    """Send the files of ``source`` that the checkpoint in ``root`` doesn't hold yet through
    ``build`` into ``sink``."""
    # the lookup also accepts a table that is a single file
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    query = (build(rows).writeStream.foreachBatch(sink).outputMode(mode)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _store(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.parquet(f"{folder}/{batch_id:012d}-{uuid.uuid4().hex[:8]}")


def _stored(spark: SparkSession, folder: str) -> list[str]:
    """One complete result per micro-batch, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = {s.getPath().getName().split("-")[0]: s.getPath().toString() for s in fs.listStatus(path)
             if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))}
    return [found[k] for k in sorted(found)]


def _latest_snapshot(spark: SparkSession, folder: str, empty: DataFrame) -> DataFrame:
    """The newest complete snapshot, or ``empty`` when no batch ran."""
    paths = _stored(spark, folder)
    return spark.read.parquet(paths[-1]) if paths else empty


# ---------------------------------------------------------------- validation

def day_validation_counts(rows: DataFrame) -> DataFrame:
    """Running per-day counts behind the day constraints (works on a batch
    or a streaming DataFrame)."""
    ts = qcol("sale_timestamp")
    pay = qcol("payment_method")
    qty = qcol("quantity")
    return (rows.where(ts.isNotNull()).withColumn("sale_date", utc_date(ts))
            .groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(qcol("customer_id")).alias("customer_present"),
                 F.count_if(pay.isNull() | F.coalesce(pay.isin(PAYMENT_METHODS), F.lit(False)))
                 .alias("payment_ok"),
                 F.count_if(qty.isNull() | F.coalesce(qty >= 0, F.lit(False))).alias("quantity_ok"),
                 F.max(qcol("total_amount")).alias("amount_max")))


def day_constraints(counts: DataFrame) -> DataFrame:
    """The day counts as one row per (sale_date, constraint)."""
    n = F.col("rows").cast("double")

    def entry(name, metric, ok):
        return F.struct(F.lit(name).alias("constraint"), metric.alias("metric_value"),
                        F.when(ok, F.lit("Success")).otherwise(F.lit("Failure")).alias("status"))
    comp = F.try_divide(F.col("customer_present").cast("double"), n)
    pay = F.try_divide(F.col("payment_ok").cast("double"), n)
    qty = F.try_divide(F.col("quantity_ok").cast("double"), n)
    amax = F.col("amount_max").cast("double")
    rows = F.array(entry("c_customer_complete", comp, comp >= 1.0),
                   entry("c_payment_domain", pay, pay == 1.0),
                   entry("c_quantity_non_negative", qty, qty == 1.0),
                   entry("c_amount_max", amax, amax <= AMOUNT_MAX))
    return counts.select("sale_date", F.inline(rows), F.col("rows").cast("bigint"))


def validate_arrivals(spark: SparkSession, source: str, schema, root: str) -> DataFrame:
    """Per sale day and constraint: metric, status and row count of all files so far."""
    def sink(counts: DataFrame, batch_id: int) -> None:
        _store(day_constraints(counts), f"{root}/results", batch_id)
    _stream_files(spark, source, schema, day_validation_counts, sink, root)
    return _latest_snapshot(spark, f"{root}/results",
                            day_constraints(day_validation_counts(spark.createDataFrame([], schema))))


def stream_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale day and constraint: metric, status and row count of the
    fact_sales stream, late rows included."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(spark, data_dir)
    return validate_arrivals(spark, wh.base_path("fact_sales"), wh.schema("fact_sales"),
                             new_folder(spark, "stream-validation"))


# ---------------------------------------------------------------- profile

def _day_aggregates(columns: list[str], prefix: str = "", chosen: Column | None = None) -> list[Column]:
    """Counts and amount statistics of a day's rows, or of the chosen ones."""
    chosen = F.lit(True) if chosen is None else chosen
    amount = F.when(chosen, qcol("total_amount").cast("double"))
    aggs = [F.count_if(chosen).alias(f"{prefix}_n")]
    aggs += [F.count(F.when(chosen, qcol(c))).alias(f"{prefix}_c{i}") for i, c in enumerate(columns)]
    return aggs + [F.min(amount).alias(f"{prefix}_min"), F.max(amount).alias(f"{prefix}_max"),
                   F.avg(amount).alias(f"{prefix}_mean"), F.stddev_pop(amount).alias(f"{prefix}_std")]


def _day_metrics(columns: list[str], prefix: str = "") -> list[tuple[str, str, Column]]:
    """Column, metric and value of everything that a day's profile holds."""
    n = F.col(f"{prefix}_n").cast("double")
    metrics = [("*", "Size", n)]
    metrics += [(c, "Completeness", F.try_divide(F.col(f"{prefix}_c{i}").cast("double"), n)) for i, c in enumerate(columns)]
    return metrics + [("total_amount", name, F.col(f"{prefix}_{short}")) for name, short in
                      (("Minimum", "min"), ("Maximum", "max"), ("Mean", "mean"), ("StandardDeviation", "std"))]


def day_profile_aggregates(columns: list[str]):
    def build(rows: DataFrame) -> DataFrame:
        ts = qcol("sale_timestamp")
        return rows.where(ts.isNotNull()).groupBy(utc_date(ts).alias("sale_date")).agg(*_day_aggregates(columns))
    return build


def day_profile_rows(wide: DataFrame, columns: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(metric).alias("metric_name"), value.cast("double").alias("metric_value"))
               for c, metric, value in _day_metrics(columns)]
    return wide.select("sale_date", F.inline(F.array(*entries)))


def profile_arrivals(spark: SparkSession, source: str, schema, root: str) -> DataFrame:
    """Per sale day: size, completeness and amount statistics of all files so far."""
    columns = schema.fieldNames()
    build = day_profile_aggregates(columns)

    def sink(wide: DataFrame, batch_id: int) -> None:
        _store(day_profile_rows(wide, columns), f"{root}/day_metrics", batch_id)
    _stream_files(spark, source, schema, build, sink, root)
    return _latest_snapshot(spark, f"{root}/day_metrics",
                            day_profile_rows(build(spark.createDataFrame([], schema)), columns))


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale day: Size, Completeness of every column and total_amount
    statistics of the fact_sales stream."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(spark, data_dir)
    return profile_arrivals(spark, wh.base_path("fact_sales"), wh.schema("fact_sales"),
                            new_folder(spark, "stream-profile"))


# ---------------------------------------------------------------- late rows

def late_arrival_aggregates(columns: list[str]):
    """A day's profile over the rows that were loaded before it ended, beside the one over all rows.

    The first set is what the day's first published result holds. Rows loaded later
    leave it as it is, in whatever order the files arrive, so the state keeps both.
    """
    def build(rows: DataFrame) -> DataFrame:
        ts = qcol("sale_timestamp")
        loaded = qcol("ingested_at_ms")
        day_end = (F.floor(F.unix_micros(ts) / 86_400_000_000) + 1) * 86_400_000
        on_time = F.coalesce(loaded < day_end, F.lit(True))
        return (rows.where(ts.isNotNull()).groupBy(utc_date(ts).alias("sale_date"))
                .agg(*_day_aggregates(columns, "first", on_time), *_day_aggregates(columns, "final")))
    return build


def late_arrival_rows(wide: DataFrame, columns: list[str]) -> DataFrame:
    late = (F.col("final_n") - F.col("first_n")).cast("bigint")
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(metric).alias("metric_name"), late.alias("late_rows"),
                        first.cast("double").alias("first_value"), final.cast("double").alias("final_value"),
                        (final - first).cast("double").alias("change"))
               for (c, metric, first), (_, _, final) in zip(_day_metrics(columns, "first"), _day_metrics(columns, "final"))]
    return wide.select("sale_date", F.inline(F.array(*entries)))


def compare_late_arrivals(spark: SparkSession, source: str, schema, root: str) -> DataFrame:
    """Per sale day and metric of all files so far: the late rows, the first published value, the present one and the change."""
    columns = schema.fieldNames()
    build = late_arrival_aggregates(columns)

    def sink(wide: DataFrame, batch_id: int) -> None:
        _store(late_arrival_rows(wide, columns), f"{root}/late_arrivals", batch_id)
    _stream_files(spark, source, schema, build, sink, root)
    return _latest_snapshot(spark, f"{root}/late_arrivals", late_arrival_rows(build(spark.createDataFrame([], schema)), columns))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rows loaded after a sale day's end moved each metric of the day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(spark, data_dir)
    return compare_late_arrivals(spark, wh.base_path("fact_sales"), wh.schema("fact_sales"), new_folder(spark, "stream-late"))


# ---------------------------------------------------------------- quarantine

def quarantine_reasons(rows: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Rows with ``reasons``, the sorted names of the row-level rules they
    break, and ``quarantined``. ``customer_keys`` holds distinct keys as
    ``_ck``. A customer's sales, and those without one, are dealt to several
    tasks by sale. The keys, repeated for each of these parts, are joined by
    sorting: a broadcast would hold all of them in memory."""
    keys = customer_keys.withColumn("_ks", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_SALTS - 1)))).hint("merge")
    salted = rows.withColumn("_rs", F.pmod(F.xxhash64("sale_id"), F.lit(CUSTOMER_SALTS)).cast("int"))
    joined = salted.join(keys, (salted["customer_id"] == keys["_ck"]) & (salted["_rs"] == keys["_ks"]),
                         "left").drop("_rs", "_ks")
    cid = qcol("customer_id")
    pay = qcol("payment_method")
    reasons = F.array_sort(F.filter(F.array(
        F.when(cid.isNull(), F.lit("customer_null")),
        F.when(cid.isNotNull() & F.col("_ck").isNull(), F.lit("customer_orphan")),
        F.when(F.coalesce(qcol("quantity") < 0, F.lit(False)), F.lit("quantity_negative")),
        F.when(pay.isNotNull() & ~F.coalesce(pay.isin(PAYMENT_METHODS), F.lit(False)),
               F.lit("payment_domain")),
        F.when(qcol("total_amount").isNull(), F.lit("amount_null"))), lambda r: r.isNotNull()))
    return (joined.withColumn("reasons", reasons).drop("_ck")
            .withColumn("quarantined", F.size("reasons") > 0))


def quarantine_arrivals(spark: SparkSession, source: str, schema, customers: DataFrame,
                        root: str) -> DataFrame:
    """Every row of all files so far: sale_id, quarantined and reasons. Clean and
    quarantined rows are stored apart, below ``root``."""
    keys = customers.select(F.col("customer_id").alias("_ck")).where(F.col("_ck").isNotNull()).distinct()

    def sink(rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        _store(rows.where(~F.col("quarantined")), f"{root}/clean", batch_id)
        _store(rows.where(F.col("quarantined")), f"{root}/quarantine", batch_id)
        rows.unpersist()
    _stream_files(spark, source, schema, lambda rows: quarantine_reasons(rows, keys), sink, root, "append")
    paths = _stored(spark, f"{root}/clean") + _stored(spark, f"{root}/quarantine")
    rows = (spark.read.parquet(*paths) if paths
            else quarantine_reasons(spark.createDataFrame([], schema), keys))
    return rows.select("sale_id", "quarantined", "reasons")


def stream_quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact_sales row of the stream, with whether it was quarantined and why."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(spark, data_dir)
    return quarantine_arrivals(spark, wh.base_path("fact_sales"), wh.schema("fact_sales"),
                               wh.read("dim_customers"), new_folder(spark, "stream-quarantine"))
