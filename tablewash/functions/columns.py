"""Helpers for referencing columns safely and inspecting their data types."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

FLOATING_TYPES = (FloatType, DoubleType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference several columns by their exact names."""
    return [column(name) for name in names]


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of a column."""
    return df.schema[name].dataType


def get_columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of `types`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Returns false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def alias_columns(**values: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [value.alias(name) for name, value in values.items()]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_digest(df: DataFrame, names: Iterable[str]) -> Column:
    """Return a fixed-size row hash (SHA-256, 32 bytes) over the given columns.

    Rows that `distinct` treats as equal get the same digest: null equals null, NaN equals NaN
    and 0.0 equals -0.0.
    """
    float_columns = get_columns_of_type(df, *FLOATING_TYPES)
    values = [
        (column(name) + 0.0).alias(name) if name in float_columns else column(name)
        for name in names
    ]
    full_precision_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*values), full_precision_options), 256))
