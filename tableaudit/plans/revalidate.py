"""Past days judged again by today's rules and data, beside the verdicts on record."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import qcol, resolve_column
from ..operators.history import base_rule_id, current_runs
from ..operators.checks import FAILURE, SUCCESS, verify_rules
from ..operators.transforms import utc_date
from ..session import store
from ..sources.tables import Warehouse
from .pipeline import BATCH_COLUMNS, CatalogSnapshot, now_utc, parent_resolver, work_for

CHANGES = "batch_date date, rule_id string, new_status string, stored_status string, changed boolean"


def _verdict(status: Column) -> Column:
    """Success if all statuses of a group are exactly that."""
    return F.when(F.bool_and(F.coalesce(status == SUCCESS, F.lit(False))), SUCCESS).otherwise(FAILURE)


def stored_verdicts(runs: DataFrame, results: DataFrame, dataset: str) -> DataFrame:
    """batch_date, rule_id and stored_status of each day's last started validation run that has results.

    Only the last runs, one per day, are broadcast: runs and results grow with the history.
    """
    kept = current_runs(runs).where((F.col("dataset_name") == dataset) & (F.upper(F.trim("run_type")) == "VALIDATION"))
    last = (kept.join(results.select("run_id").distinct().hint("merge"), "run_id", "left_semi")
            .groupBy(utc_date(F.col("started_at")).alias("batch_date"))
            .agg(F.max(F.struct("started_at", "run_id"))["run_id"].alias("run_id")))
    return (results.join(F.broadcast(last), "run_id").groupBy("batch_date", base_rule_id(F.col("rule_id")).alias("rule_id"))
            .agg(_verdict(F.col("status")).alias("stored_status")))


def revalidate_history(wh: Warehouse, dataset: str = "FACT_SALES", run_ts: datetime | None = None) -> DataFrame:
    """Validate every day of a dataset again and tell which stored verdicts changed.

    All days are judged in one grouped pass over the table. Each gets a run and
    constraint results of its own; older results stay as they are. The run rows are
    written last, so results of a job that stopped belong to no run. A dataset without
    a table, a key, a day column or active rules has no days, and nothing is written.
    """
    spark, run_ts = wh.spark, run_ts or now_utc()
    snapshot = CatalogSnapshot(wh)
    work = work_for(wh, snapshot, dataset, [])
    table = wh.read(work.dataset.object_name) if work else None
    day = resolve_column(table.columns, BATCH_COLUMNS.get(work.dataset.object_name)) if work else None
    if day is None:
        return spark.createDataFrame([], CHANGES)

    days = table.where(qcol(day).isNotNull()).withColumn("_batch", utc_date(qcol(day)))
    outcomes = store(verify_rules(days, work.rules, parent_resolver(wh, snapshot.datasets), ["_batch"]), "day-outcomes")
    new = outcomes.groupBy(F.col("_batch").alias("batch_date"), "rule_id").agg(_verdict(F.col("status")).alias("new_status"))
    compared = new.join(stored_verdicts(wh.read(S.T_RUNS), wh.read(S.T_RESULTS), dataset), ["batch_date", "rule_id"], "left")
    changes = store(compared.select("batch_date", "rule_id", "new_status", "stored_status",
                                    F.coalesce(F.col("stored_status") != F.col("new_status"), F.lit(False)).alias("changed")), "changed-verdicts")

    job = uuid.uuid4().hex[:8]
    run_id = F.concat(F.lit(f"VAL-{dataset}-"), F.col("_batch").cast("string"), F.lit(f"-{job}")).alias("run_id")
    now = F.lit(run_ts).cast("timestamp")
    wh.append(S.T_RESULTS, outcomes.select(run_id, F.col("constraint").alias("rule_id"), "rule_type", "column_name", "status",
                                           "message", "metric_name", "metric_value", now.alias("created_at")))
    failed = F.count_if(F.col("status") != SUCCESS)
    wh.append(S.T_RUNS, outcomes.groupBy("_batch").agg(F.max("rows").alias("total_rows"), failed.alias("failed_rows")).select(
        run_id, F.lit(dataset).alias("dataset_name"), F.lit(work.ruleset_id).alias("ruleset_id"), F.lit("VALIDATION").alias("run_type"),
        now.alias("started_at"), now.alias("finished_at"),
        F.when(F.col("failed_rows") > 0, "COMPLETED_WITH_ERRORS").otherwise("SUCCESS").alias("status"), "total_rows", "failed_rows",
        F.format_string("batch %s judged again: %d failed constraints", F.col("_batch").cast("string"), F.col("failed_rows")).alias("message")))
    return changes
