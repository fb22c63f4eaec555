"""Parse numbers from strings and compute type-preserving means."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, NumericType, StringType

from tablewash.functions.columns import FLOATING_TYPES, column, get_column_type

# Strings that count toward inferring a column as numeric: no surrounding whitespace, plus sign or exponent.
PLAIN_NUMBER = r"^-?[0-9]*\.?[0-9]+\z"
# Strings that are parsed as numbers. Spark's built-in cast would also accept "1d", "0x1p3" and "inf".
NUMBER_PATTERN = (
    r"^ *+(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z"
)


def is_plain_number(text: Column) -> Column:
    """Return true for `5`, `-5.1` and `.5`; false for `5.`, `+5`, `1e3` and whitespace-padded strings."""
    return text.rlike(PLAIN_NUMBER)


def is_number(text: Column) -> Column:
    """Return true for NaN or digits with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column, dtype: str = "double") -> Column:
    """Parse `text` as a number of type `dtype`, returning null if it is invalid."""
    return F.when(is_number(text), text.try_cast(dtype))


def typed_literal(number: float | Decimal | None, dtype: DataType) -> Column:
    """Build a numeric or null literal of type `dtype` with no intermediate loss of precision."""
    sql_literal = "NULL" if number is None else f"'{number}'"
    return F.expr(f"CAST({sql_literal} AS {dtype.simpleString()})")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a float or double column."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check that `value` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two doubles without overflowing."""
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def numeric_value(df: DataFrame, name: str) -> Column:
    """Prepare a column for statistics: parse strings, replace NaN with null and preserve numeric types."""
    dtype = get_column_type(df, name)
    if isinstance(dtype, StringType):
        return nan_to_null(parse_number(column(name)))
    if not isinstance(dtype, NumericType):
        raise TypeError(
            f"Column {name!r} of type {dtype.simpleString()} cannot hold numbers"
        )
    return (
        nan_to_null(column(name)) if isinstance(dtype, FLOATING_TYPES) else column(name)
    )


def mean_as(value: Column, dtype: DataType) -> Column:
    """The aggregate mean in type `dtype`: integers truncate toward zero, decimals round half up.

    Decimals and 64-bit integers are summed exactly, because `avg` would round them first.
    """
    if isinstance(dtype, DecimalType):
        return _decimal_mean(value, dtype)
    if isinstance(dtype, LongType):
        total = F.sum(value.cast("decimal(38,0)"))
        return F.call_function("div", total, F.nullif(F.count(value), F.lit(0)))
    return F.avg(value).cast(dtype)


def _decimal_mean(value: Column, dtype: DecimalType) -> Column:
    """Compute the mean from the unscaled sum, because Spark's division can reduce a wide decimal's scale to six."""
    digits = F.replace(F.sum(value).try_cast("string"), F.lit("."), F.lit(""))
    unscaled_sum = digits.cast("decimal(38,0)")
    n = F.nullif(F.count(value), F.lit(0))
    remainder = unscaled_sum % n
    rounding_adjustment = F.when(
        F.abs(remainder) * 2 >= n, F.signum(remainder).cast("int")
    ).otherwise(0)
    unscaled_mean = ((unscaled_sum - remainder) / n).cast(
        "decimal(38,0)"
    ) + rounding_adjustment
    return F.concat(unscaled_mean.cast("string"), F.lit(f"E-{dtype.scale}")).cast(dtype)
