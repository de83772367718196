"""Registered datasets, read from where their source type says they are."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class Sources:
    """Where each kind of source is: the catalog schemas of tables and of views, and the folder of Parquet tables."""

    spark: SparkSession
    tables: str
    views: str
    folder: str

    def read(self, source_type: str | None, object_name: str) -> DataFrame:
        """A registered object: TABLE and VIEW are names in the catalog, any other type is a folder of Parquet files."""
        kind = (source_type or "").strip().upper()
        if kind in ("TABLE", "VIEW"):
            quoted = object_name.replace("`", "``")
            return self.spark.table(f"{self.tables if kind == 'TABLE' else self.views}.`{quoted}`")
        return self.spark.read.parquet(f"{self.folder}/{object_name}")


def registry_readiness(datasets: DataFrame, active_rules: DataFrame, read: Callable[[str | None, str], DataFrame]) -> DataFrame:
    """Whether each registered dataset can be validated, and what it lacks.

    ``read`` opens an object by source type and name (see Sources). An object that is
    missing or fails to be counted is unreadable; the others go on. Each one is counted
    once, whatever the number of its registry entries. active_rules: a row per rule with
    its dataset_name. A dataset is ready if it is active (or says nothing about it), is
    readable, names a key column and has rules.
    """
    found = []
    for r in datasets.select("source_type", "object_name").distinct().collect():
        try:
            table = read(r["source_type"], r["object_name"])
            found.append((r["source_type"], r["object_name"], table.count(), table.columns))
        except PySparkException as error:
            log.warning("can't read %s: %s", r["object_name"], str(error).splitlines()[0])
    spark = datasets.sparkSession
    objects = spark.createDataFrame(found, "type string, object string, row_count long, names array<string>")
    counts = active_rules.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("active_rules"))
    same = datasets["source_type"].eqNullSafe(objects["type"]) & (datasets["object_name"] == objects["object"])
    rows = datasets.join(F.broadcast(objects), same, "left").join(counts, "dataset_name", "left")
    key, readable = F.col("primary_key_column"), F.col("names").isNotNull()
    rules = F.coalesce("active_rules", F.lit(0))
    named = F.coalesce(F.exists("names", lambda c: F.lower(c) == F.lower(key)), F.lit(False))
    ready = F.coalesce("is_active", F.lit(True)) & readable & F.coalesce(key != "", F.lit(False)) & (rules > 0)
    return rows.select("dataset_name", "source_type", "object_name", readable.alias("readable"), "row_count",
                       F.when(readable, F.size("names")).alias("column_count"), named.alias("key_found"),
                       rules.cast("bigint").alias("active_rules"), ready.alias("ready"))
