"""Columns of different tables that hold the same values, as candidates for foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ..functions.columns import qcol


def _column_values(table: str, df: DataFrame) -> DataFrame | None:
    """The rows of each value of every whole-number and string column: kind, value, name (table, column) and n."""
    entries = [F.struct(F.lit("text" if isinstance(f.dataType, StringType) else "number").alias("kind"),
                        qcol(f.name).cast("string").alias("value"),
                        F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column")).alias("name"))
               for f in df.schema.fields if isinstance(f.dataType, (IntegralType, StringType))]
    if not entries:
        return None
    return df.select(F.inline(F.array(*entries))).groupBy("kind", "value", "name").agg(F.count(F.lit(1)).alias("n"))


def discover_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child and parent column of different tables that share a non-null value.

    Whole numbers are compared with whole numbers and strings with strings, exactly.
    ``integrity`` is the share of the child's rows whose value occurs in the parent;
    NULL values count as rows without a parent, and an empty table has no pairs.

    Each table is read once. Its rows are counted per column and value where they are
    read, so a value that fills a third of a column is one row per task afterwards. Then
    values found in the same set of columns are added up, which leaves a few rows per
    such set, however many values there are; only these are paired.
    """
    counted = [c for c in (_column_values(name, df) for name, df in tables.items()) if c is not None]
    if not counted:
        raise ValueError("no table has a whole-number or string column")
    values = reduce(DataFrame.unionByName, counted)
    homes = values.groupBy("kind", "value").agg(F.array_sort(F.collect_list(F.struct("name", "n"))).alias("homes"))
    places = F.when(F.col("value").isNotNull(), F.col("homes.name"))
    sets = (homes.select(places.alias("places"), F.inline("homes")).groupBy("places", "name")
            .agg(F.count("places").alias("distinct"), F.sum("n").alias("rows")))
    columns = sets.groupBy("name").agg(F.sum("distinct").alias("distinct"), F.sum("rows").alias("rows"))
    pairs = (sets.select("name", F.explode("places").alias("parent"), "distinct", "rows")
             .where(F.col("name.table") != F.col("parent.table"))
             .groupBy("name", "parent").agg(F.sum("distinct").alias("shared"), F.sum("rows").alias("matched")))
    parents = columns.select(F.col("name").alias("parent"), F.col("distinct").alias("parent_values"))
    return pairs.join(columns, "name").join(parents, "parent").select(
        F.col("name.table").alias("child_table"), F.col("name.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        F.col("distinct").alias("child_values"), "parent_values", F.col("shared").alias("shared_values"),
        (F.col("matched") / F.col("rows")).alias("integrity"))
