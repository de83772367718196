"""Clean copies of the star tables, with the rows that break a rule set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import qcol
from ..operators.checks import Rule
from ..operators.violations import violation_flags
from ..session import store


def _rule(column: str, kind: str, **options) -> Rule:
    return Rule(f"{column} {kind}", kind, column, **options)


def _refers(column: str, parent: str) -> Rule:
    return _rule(column, "FOREIGN_KEY", ref_table=parent, ref_column=column)


# What a row must keep to be published; a table stands after those it refers to.
STAR_RULES = {
    "dim_customers": [_rule("customer_id", "UNIQUENESS"), _rule("email", "COMPLETENESS")],
    "dim_products": [_rule("product_id", "UNIQUENESS"), _rule("category", "COMPLETENESS"),
                     _rule("base_price", "GREATER_OR_EQUAL", threshold=0.0)],
    "dim_stores": [_rule("store_id", "UNIQUENESS")],
    "fact_sales": [_rule("sale_id", "UNIQUENESS"), _rule("customer_id", "COMPLETENESS"), _rule("product_id", "COMPLETENESS"),
                   _rule("store_id", "COMPLETENESS"), _rule("quantity", "GREATER_OR_EQUAL", threshold=0.0),
                   _rule("total_amount", "GREATER_OR_EQUAL", threshold=0.0), _refers("customer_id", "dim_customers"),
                   _refers("product_id", "dim_products"), _refers("store_id", "dim_stores")],
}


@dataclass
class Published:
    """A table's clean rows, and its other rows with the rules they break in ``broken_rules``."""

    clean: DataFrame
    quarantined: DataFrame


def split_table(df: DataFrame, rules: list[Rule], parents, clean_path: str, quarantine_path: str) -> Published:
    """Write a table's clean and quarantined rows to two new folders.

    Exact copies of a row become one row first; NULLs are equal here, as are NaNs and
    the two zeros. Of rows that differ but share a unique key, none is clean.
    """
    rows = store(df.distinct(), "distinct-rows")
    flagged, flags = violation_flags(rows, rules, parents, stored=True)
    names = F.array(*[F.when(F.col(flag), F.lit(rule_id)) for flag, rule_id, _ in flags])
    broken = F.array_sort(F.filter(names, lambda n: n.isNotNull())).cast("array<string>")
    judged = flagged.select(*map(qcol, df.columns), broken.alias("broken_rules"))
    judged.where(F.size("broken_rules") == 0).select(*map(qcol, df.columns)).write.parquet(clean_path)
    judged.where(F.size("broken_rules") > 0).write.parquet(quarantine_path)
    reader = df.sparkSession.read
    return Published(reader.schema(df.schema).parquet(clean_path), reader.schema(judged.schema).parquet(quarantine_path))


def publish_clean_tables(tables: dict[str, DataFrame], rules: dict[str, list[Rule]], target: str) -> dict[str, Published]:
    """Split each table in the order of ``rules``; foreign keys must refer to clean rows of the tables before.

    Clean tables are written to ``target``/clean/<table>.parquet, so that folder can be
    audited like any other; the rest goes to ``target``/quarantine/<table>.parquet.
    """
    done: dict[str, Published] = {}
    for name, checks in rules.items():
        done[name] = split_table(tables[name], checks, lambda ref: done[ref].clean if ref in done else None,
                                 f"{target}/clean/{name}.parquet", f"{target}/quarantine/{name}.parquet")
    return done


def publication_report(published: dict[str, Published]) -> DataFrame:
    """One row per published or quarantined row: table_name, key_value (its first column), clean and broken_rules."""
    report = None
    for name, part in published.items():
        key = qcol(part.clean.columns[0]).cast("bigint").alias("key_value")
        table = F.lit(name).alias("table_name")
        rows = part.clean.select(table, key, F.lit(True).alias("clean"), F.array().cast("array<string>").alias("broken_rules")).unionByName(
            part.quarantined.select(table, key, F.lit(False).alias("clean"), "broken_rules"))
        report = rows if report is None else report.unionByName(rows)
    return report
