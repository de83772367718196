"""Clean copies of the run history: one row per run and no repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas as S
from .history import RUNNING

#: The column that the clean tables' folders are named for; the rows keep their dataset_name.
FOLDER = "dataset_folder"


def clean_runs(runs: DataFrame) -> DataFrame:
    """The row of every run that current_runs prefers, with all its columns."""
    status = F.upper(F.trim("status"))
    order = F.struct(F.coalesce(status != RUNNING, F.lit(True)), F.col("finished_at"), status)
    return runs.groupBy("run_id").agg(F.max_by(F.struct(*runs.columns), order).alias("r")).select("r.*")


def _with_dataset(table: str, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows with the dataset that they belong to; a constraint result belongs to that of its run."""
    if table != S.T_RESULTS:
        return rows.withColumn("_dataset", F.col("dataset_name"))
    return rows.join(runs.select("run_id", F.col("dataset_name").alias("_dataset")), "run_id", "left").select(*rows.columns, "_dataset")


def _sizes(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("_dataset").agg(F.count(F.lit(1)).alias(name))


def compact_history(spark: SparkSession, history: dict[str, DataFrame], root: str) -> DataFrame:
    """Write clean copies of the history tables to ``root``/<table>, a folder per dataset, and count the rows.

    history: the tables dq_runs, dq_constraint_results, dq_profiling_metrics and
    dq_bad_rows by name; they stay as they are. Rows are repeated if all their columns are
    equal, NULLs and NaNs included. Returns table_name, dataset_name, rows_before and
    rows_after; read_clean reads a clean table.
    """
    parts = []
    runs = clean_runs(history[S.T_RUNS])
    for table in (S.T_RUNS, S.T_RESULTS, S.T_METRICS, S.T_BAD_ROWS):
        rows = history[table]
        clean = _with_dataset(table, runs if table == S.T_RUNS else rows.distinct(), runs)
        # an empty name would come back as NULL from a folder's name
        clean = clean.withColumn(FOLDER, F.concat(F.lit("="), "_dataset")).drop("_dataset")
        clean.hint("rebalance", F.col(FOLDER)).write.partitionBy(FOLDER).parquet(f"{root}/{table}")
        if table == S.T_RUNS:
            runs = read_clean(spark, root, table, rows.schema)
        after = _sizes(_with_dataset(table, read_clean(spark, root, table, rows.schema), runs), "rows_after")
        before = _sizes(_with_dataset(table, rows, runs), "rows_before")
        parts.append(before.join(after, before["_dataset"].eqNullSafe(after["_dataset"])).select(
            F.lit(table).alias("table_name"), before["_dataset"].alias("dataset_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_clean(spark: SparkSession, root: str, table: str, schema: StructType, dataset: str | None = None) -> DataFrame:
    """A clean table written by compact_history; of one dataset, only that one's folder is read."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(FOLDER, StringType())])).parquet(f"{root}/{table}")
    if dataset is not None:
        rows = rows.where(F.col(FOLDER) == "=" + dataset)
    return rows.drop(FOLDER)
