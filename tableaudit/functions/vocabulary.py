"""Rule vocabularies and their normalization as Column expressions.

Rules arrive in three spellings (the executed types, the authored types and
the suite-file checks) and in mixed case. Everything downstream works on the
normalized upper-case type and level below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule type spellings (trimmed, lower-cased) and the normalized type each maps to.
RULE_TYPE_ALIASES = {
    "completeness": "COMPLETENESS",
    "completeness_threshold": "COMPLETENESS",
    "not_null": "COMPLETENESS",
    "uniqueness": "UNIQUENESS",
    "is_unique": "UNIQUENESS",
    "unique": "UNIQUENESS",
    "pattern": "PATTERN",
    "regex": "PATTERN",
    "domain": "DOMAIN",
    "in_set": "DOMAIN",
    "range": "RANGE",
    "min_value": "MIN_VALUE",
    "max_value": "MAX_VALUE",
    "non_negative": "NON_NEGATIVE",
    "size_greater_than": "SIZE_GREATER_THAN",
    "greater_or_equal": "GREATER_OR_EQUAL",
    "less_or_equal": "LESS_OR_EQUAL",
    "foreign_key": "FOREIGN_KEY",
}

SUPPORTED_TYPES = sorted(set(RULE_TYPE_ALIASES.values()))

# Severity spellings (trimmed, lower-cased) and their normalized level; any
# other value, or NULL, is WARNING.
LEVEL_ALIASES = {"error": "ERROR", "warn": "WARNING", "warning": "WARNING", "info": "INFO"}
DEFAULT_LEVEL = "WARNING"


def normalized_type(raw: Column) -> Column:
    """The normalized rule type, or NULL when unknown or missing."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in RULE_TYPE_ALIASES.items()
                                           for x in kv]), F.lower(F.trim(raw)))


def normalized_level(raw: Column) -> Column:
    """ERROR, WARNING or INFO; unknown or NULL levels are WARNING."""
    m = F.create_map(*[F.lit(x) for kv in LEVEL_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.lower(F.trim(raw))), F.lit(DEFAULT_LEVEL))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL; 0 stays 0."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")) \
        .otherwise(c)


def python_type(raw: str | None) -> str | None:
    """The normalized type of one rule type spelling."""
    if raw is None:
        return None
    return RULE_TYPE_ALIASES.get(raw.strip().lower())
