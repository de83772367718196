"""Column helpers shared by the operators: name matching, text forms,
row snapshots and the hashed uniform draw used for fault injection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (AtomicType, BinaryType, BooleanType, DataType, DecimalType, DoubleType, FloatType,
                               IntegralType, NumericType, StringType)

# to_json options for row snapshots: NULL fields are kept as null and
# timestamps are ISO-8601 in UTC with microseconds.
ROW_JSON_OPTIONS = {"ignoreNullFields": "false",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                    "dateFormat": "yyyy-MM-dd"}


def qcol(name: str) -> Column:
    """A column reference that survives dots and back-ticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column(columns: list[str], name: str | None) -> str | None:
    """The table's own spelling of a column, matched exactly or else case-insensitively."""
    if name is None:
        return None
    if name in columns:
        return name
    lowered = name.strip().lower()
    for c in columns:
        if c.lower() == lowered:
            return c
    return None


def field_type(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def as_double(df: DataFrame, name: str) -> Column:
    """A column as double; text that does not parse becomes NULL."""
    dtype = field_type(df, name)
    c = qcol(name)
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, BooleanType):
        return F.lit(None).cast("double")
    return c.try_cast("double")


def comparable_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> tuple[Column, Column]:
    """A child and a parent key in a common type: numbers as numbers, and as text only beside a text.

    Whole numbers and decimals are compared digit by digit; only a key beside a floating-point one is rounded."""
    ck, pk = qcol(column), qcol(parent_column)
    types = (child.schema[column].dataType, parent.schema[parent_column].dataType)
    if types[0] == types[1]:
        return ck, pk
    if all(isinstance(t, IntegralType) for t in types):
        common = "long"
    elif all(isinstance(t, (IntegralType, DecimalType)) for t in types):
        common = f"decimal(38, {max(getattr(t, 'scale', 0) for t in types)})"
        return ck.try_cast(common), pk.try_cast(common)
    else:
        common = "double" if all(isinstance(t, NumericType) for t in types) else "string"
    return ck.cast(common), pk.cast(common)


def as_text(df: DataFrame, name: str) -> Column:
    """A column's text form (the form domain and pattern rules compare)."""
    dtype = field_type(df, name)
    c = qcol(name)
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def normalized_value(df: DataFrame, name: str) -> Column:
    """The column with -0.0 folded into 0.0 and every NaN made one NaN, so
    distinct counts treat them as single values."""
    dtype = field_type(df, name)
    c = qcol(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return (F.when(F.isnan(c), F.lit(float("nan")).cast(dtype))
                .when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c))
    return c


def distinct_text(df: DataFrame, name: str) -> Column:
    """A string that is equal for two values exactly when they are the same
    distinct value (used to count distinct values of many columns at once)."""
    dtype = field_type(df, name)
    c = normalized_value(df, name)
    if isinstance(dtype, (StringType, IntegralType, DecimalType, BooleanType)):
        return c.cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.cast("string")
    simple = dtype.simpleString()
    if simple.startswith(("timestamp", "date")):
        return c.cast("string")
    if simple == "binary":
        return F.base64(c)
    return F.to_json(F.struct(c.alias("v")))


def key_text(c: Column, dtype: DataType) -> Column:
    """A key's value as a string, so that keys of one type are equal exactly when their texts are."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if isinstance(dtype, BinaryType):
        return F.base64(c)
    return c.cast("string") if isinstance(dtype, AtomicType) else F.when(c.isNotNull(), F.to_json(F.struct(c.alias("v"))))


def row_json(df: DataFrame) -> Column:
    """The whole row as a JSON object, NULL fields kept."""
    return F.to_json(F.struct(*[qcol(c) for c in df.columns]), ROW_JSON_OPTIONS)


def unit_draw(seed: int, salt: str, key: Column) -> Column:
    """A uniform number in [0, 1) hashed from (seed, salt, key).

    It is the first 8 hex digits of md5('<seed>:<salt>:<key>') read as an
    unsigned integer, over 2^32, so a row's draw does not depend on how the
    table is partitioned and exact copies of a row draw alike.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
