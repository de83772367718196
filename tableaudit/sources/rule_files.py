"""Rule files written by other tools: JSON documents with field and constraint names of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import normalize_rules

#: For each shape of document, the field that holds each column of the rules table.
SHAPES = {
    "suite": {"dataset_name": "table", "rule_type": "constraint_type", "level": "severity", "column_name": "column"},
    "assistant": {"dataset_name": "dataset", "rule_type": "ruleType", "level": "level", "column_name": "column", "threshold": "threshold",
                  "min_value": "minValue", "max_value": "maxValue", "allowed_values": "allowedValues"},
    "authored": {"dataset_name": "dataset", "rule_type": "type", "level": "level", "column_name": "column", "threshold": "threshold",
                 "min_value": "min", "max_value": "max", "allowed_values": "allowed_values"},
}
#: Fields beside these that belong to a rule's parameters.
PARAMETER_FIELDS = {"assistant": ["pattern", "explanation"]}
#: Columns whose value is among the parameters where a shape has no field for it.
VALUES = ["threshold", "min_value", "max_value", "allowed_values"]
#: Constraint names of suite files and the rule type that each one stands for.
CONSTRAINTS = {"isComplete": "COMPLETENESS", "isUnique": "UNIQUENESS", "isGreaterThanOrEqualTo": "GREATER_OR_EQUAL",
               "isLessThanOrEqualTo": "LESS_OR_EQUAL", "isContainedIn": "DOMAIN", "foreignKey": "FOREIGN_KEY"}


def _object(text: Column) -> Column:
    """A JSON object's fields as text; nested values stay JSON."""
    return F.from_json(text, "map<string,string>")


def read_rule_documents(spark: SparkSession, path: str, shape: str) -> DataFrame:
    """The rules of a folder of files with one document of the given shape per line.

    Returns shape, document (the line), the columns of normalized rules, accepted and
    reason, which says why a document isn't a usable rule. Blank lines are skipped.
    """
    fields = SHAPES[shape]
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("document"), _object(F.col("value")).alias("doc"))
    lines = lines.withColumn("given", F.coalesce(_object(F.col("doc")["params"]), F.create_map().cast("map<string,string>")))

    def field(column: str) -> Column:
        own = F.col("doc")[fields.get(column, column)]
        return own if column in fields or column not in VALUES else F.col("given")[column]

    names = F.create_map(*[F.lit(x) for pair in CONSTRAINTS.items() for x in pair])
    kind = F.coalesce(names[field("rule_type")], field("rule_type")) if shape == "suite" else field("rule_type")
    inside = [v for v in VALUES if v not in fields]
    params = F.map_filter("given", lambda k, v: v.isNotNull() & ~k.isin(inside)) if inside else F.map_filter("given", lambda k, v: v.isNotNull())
    own = PARAMETER_FIELDS.get(shape, [])
    if own:
        added = F.create_map(*[x for f in own for x in (F.lit(f), F.col("doc")[f])])
        added = F.map_filter(added, lambda k, v: v.isNotNull())
        # a field of its own counts more than a parameter of that name
        params = F.map_concat(F.map_filter(params, lambda k, v: ~F.map_contains_key(added, k)), added)
    rules = lines.select(
        "document", F.col("doc")["rule_id"].alias("rule_id"), F.lit(None).cast("string").alias("ruleset_id"), field("dataset_name").alias("dataset_name"),
        kind.alias("rule_type"), field("column_name").alias("column_name"), field("level").alias("level"),
        *[field(v).try_cast("double").alias(v) for v in VALUES[:3]], field("allowed_values").alias("allowed_values"),
        F.lit(None).cast("string").alias("params_json"), F.when(F.size(params) > 0, params).alias("parameters"),
        F.when(F.col("doc").isNull(), "not a JSON object").when(kind.isNull(), "no rule type").otherwise(F.concat(F.lit("unsupported rule type "), kind)).alias("why"))
    found = normalize_rules(rules, keep=["document", "parameters", "why"])
    return found.select(F.lit(shape).alias("shape"), "document", "rule_id", "dataset_name", "rule_type", "column_name", "level", "threshold", "min_value",
                        "max_value", "allowed_values", F.col("parameters").alias("params"), "accepted", F.when(~F.col("accepted"), F.col("why")).alias("reason"))


def import_rule_files(spark: SparkSession, folders: dict[str, str], rejected: str) -> DataFrame:
    """All documents of several folders, given by shape, as normalized rules; what is no usable rule is also written to ``rejected``.

    The rejected documents are stored as shape, document and reason.
    """
    out = None
    for shape, path in folders.items():
        rules = read_rule_documents(spark, path, shape)
        out = rules if out is None else out.unionByName(rules)
    out.where(~F.col("accepted")).select("shape", "document", "reason").write.parquet(rejected)
    return out.drop("document", "reason")
