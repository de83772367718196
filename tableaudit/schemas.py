"""Fixed schemas of the rule catalog and the run history tables."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "double": DoubleType(), "long": LongType(),
             "int": IntegerType(), "boolean": BooleanType(), "timestamp": TimestampType(),
             "array<string>": ArrayType(StringType()),
             "map<string,string>": MapType(StringType(), StringType())}
    fields = []
    for part in spec.split(";"):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, types[kind.strip()], True))
    return StructType(fields)


DATASETS = _schema(
    "dataset_name string; source_type string; connection_name string; object_name string;"
    "description string; is_active boolean; created_by string; created_at timestamp;"
    "updated_at timestamp; primary_key_column string")

RULESETS = _schema(
    "ruleset_id string; dataset_name string; version int; is_active boolean;"
    "prompt_text string; description string; created_by string; created_at timestamp")

RULES = _schema(
    "rule_id string; ruleset_id string; dataset_name string; rule_type string;"
    "column_name string; level string; threshold double; min_value double;"
    "max_value double; allowed_values string; params_json string; created_at timestamp")

NORMALIZED_RULES = _schema(
    "rule_id string; ruleset_id string; dataset_name string; rule_type string;"
    "column_name string; level string; threshold double; min_value double;"
    "max_value double; allowed_values array<string>; params map<string,string>")

RUNS = _schema(
    "run_id string; dataset_name string; ruleset_id string; run_type string;"
    "started_at timestamp; finished_at timestamp; status string; total_rows long;"
    "failed_rows long; message string")

CONSTRAINT_RESULTS = _schema(
    "run_id string; rule_id string; rule_type string; column_name string; status string;"
    "message string; metric_name string; metric_value double; created_at timestamp")

PROFILING_METRICS = _schema(
    "dataset_name string; column_name string; metric_name string; metric_value double;"
    "run_ts timestamp")

BAD_ROWS = _schema(
    "run_id string; dataset_name string; rule_id string; primary_key string;"
    "row_json string; violation_msg string; created_at timestamp")

CHECK_OUTCOME = _schema(
    "constraint string; column_name string; metric_name string; metric_value double;"
    "status string")

# Table names of the catalog and history in a warehouse folder.
T_DATASETS = "dq_datasets"
T_RULESETS = "dq_rulesets"
T_RULES = "dq_rules"
T_RUNS = "dq_runs"
T_RESULTS = "dq_constraint_results"
T_METRICS = "dq_profiling_metrics"
T_BAD_ROWS = "dq_bad_rows"
