"""Conform rows to a target schema with non-nullable columns and fixed integer ranges."""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tablewash.functions.columns import (
    FLOATING_TYPES,
    all_of,
    column,
    columns,
    get_columns_of_type,
    get_column_type,
)
from tablewash.functions.numbers import is_finite, nan_to_null, parse_number

FAILURE_COLUMN = "_failure"

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_FAILURE_REASONS = ("missing", "range")


@dataclass(frozen=True)
class TargetColumn:
    """A column of the target table and its constraints.

    Attributes:
        integer_range: The minimum and maximum allowed values, inclusive.
        holds_infinity: Whether a float column accepts infinity, including values that overflow its type.
    """

    name: str
    dtype: DataType
    integer_range: tuple[int, int] | None = None
    holds_infinity: bool = True

    def __post_init__(self) -> None:
        if self.integer_range is None:
            return
        n_bits = _INTEGER_BITS.get(self.dtype, 0)
        min_value, max_value = self.integer_range
        if not n_bits or not -(2 ** (n_bits - 1)) <= min_value <= max_value < 2 ** (
            n_bits - 1
        ):
            raise ValueError(
                f"{self.name} of type {self.dtype.simpleString()} cannot span {min_value}..{max_value}"
            )

    @property
    def is_numeric(self) -> bool:
        """Whether the column has a numeric type."""
        return isinstance(self.dtype, NumericType)

    @property
    def wide_type(self) -> str:
        """The widened type used before validation, which can also represent out-of-range values."""
        if isinstance(self.dtype, DecimalType):
            return self.dtype.simpleString()
        if isinstance(self.dtype, LongType):
            return "decimal(38,18)"
        return "double" if self.is_numeric else "string"

    def source(self, df: DataFrame) -> Column:
        """Return the source column in `df`. For numeric targets, strings are parsed without losing precision."""
        needs_parsing = self.is_numeric and isinstance(
            get_column_type(df, self.name), StringType
        )
        return (
            parse_number(column(self.name), self.wide_type)
            if needs_parsing
            else column(self.name)
        )

    def cast(self, df: DataFrame) -> Column:
        """Cast the source column to the target type. Integer casts truncate toward zero."""
        return self.source(df).try_cast(self.dtype.simpleString())

    def is_missing(self, df: DataFrame) -> Column:
        """Check whether the value is null or NaN."""
        may_be_nan = self.is_numeric and isinstance(
            get_column_type(df, self.name), (*FLOATING_TYPES, StringType)
        )
        return F.isnull(nan_to_null(self.source(df)) if may_be_nan else self.source(df))

    def is_out_of_range(self, df: DataFrame) -> Column:
        """Check whether a non-missing value is out of range for the target column."""
        if isinstance(self.dtype, FLOATING_TYPES) and not self.holds_infinity:
            return ~is_finite(self.cast(df)).eqNullSafe(True)
        if self.integer_range is None:
            return F.isnull(self.cast(df))
        is_boolean = isinstance(get_column_type(df, self.name), BooleanType)
        value, (min_value, max_value) = (
            self.cast(df) if is_boolean else self.source(df)
        ), self.integer_range
        # Casting truncates toward zero, so 0..255 accepts any value strictly between -1 and 256.
        too_low = (
            value < min_value if min_value > 0 else value <= F.expr(str(min_value - 1))
        )
        too_high = (
            value > max_value if max_value < 0 else value >= F.expr(str(max_value + 1))
        )
        return too_low | too_high


@dataclass(frozen=True)
class TargetSchema:
    """The columns and sort key of a target table."""

    columns: tuple[TargetColumn, ...]
    order_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The column names in table order."""
        return [target.name for target in self.columns]

    @property
    def struct(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(target.name, target.dtype) for target in self.columns]
        )

    def without_infinity(self) -> Self:
        """Return a copy of the schema that treats infinite floats as out of range."""
        return replace(
            self,
            columns=tuple(
                replace(target, holds_infinity=False) for target in self.columns
            ),
        )

    def others(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` that are not in the target schema."""
        return [name for name in df.columns if name not in self.names]

    def cast(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the target types, with extra columns first and target columns in schema order."""
        return df.select(
            *columns(self.others(df)),
            *(target.cast(df).alias(target.name) for target in self.columns),
        )

    def first_failure(self, df: DataFrame) -> Column:
        """Return the index of a row's first failed check (two per column), or null if the row is valid.

        Using an index keeps the generated code small enough for the JVM to compile.
        """
        checks = [
            check
            for target in self.columns
            for check in (target.is_missing(df), target.is_out_of_range(df))
        ]
        failure = F.when(checks[0], 0)
        for index, check in enumerate(checks[1:], start=1):
            failure = failure.when(check, index)
        return failure


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a DataFrame. Each input row is in exactly one of the two.

    Attributes:
        accepted: The valid rows, cast to the target types.
        rejected: The invalid rows, unchanged, with their first `bad_column` and its `reason`, which is
            'missing' or 'range'.
    """

    accepted: DataFrame
    rejected: DataFrame


def conform_to_schema(df: DataFrame, schema: TargetSchema) -> DataFrame:
    """Cast every row to the target types, replacing invalid values with null.

    Adds `is_valid` and `bad_columns`, a comma-separated list of the columns that failed validation.
    """
    cast_exprs = {
        target.name: F.when(
            ~(target.is_missing(df) | target.is_out_of_range(df)), target.cast(df)
        )
        for target in schema.columns
    }
    conformed = df.select(*columns([*schema.others(df), *schema.names])).withColumns(
        cast_exprs
    )
    is_valid = all_of(map(F.isnotnull, columns(schema.names)))
    bad_columns = F.concat_ws(
        ",", *(F.when(F.isnull(column(name)), name) for name in schema.names)
    )
    return conformed.withColumns({"is_valid": is_valid, "bad_columns": bad_columns})


def filter_finite_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing NaN or infinity, which many databases cannot store."""
    float_columns = columns(get_columns_of_type(df, *FLOATING_TYPES))
    return df.where(
        all_of(value.isNull() | is_finite(value) for value in float_columns)
    )


def split_by_validity(df: DataFrame, schema: TargetSchema) -> ValidationResult:
    """Validate `df` against the target schema and split it into accepted and rejected rows."""
    # Wrapping the checks in a generator stops Spark from evaluating them again for the filter.
    return split_by_failure(
        df.withColumn(FAILURE_COLUMN, F.explode(F.array(schema.first_failure(df)))),
        schema,
    )


def split_by_failure(checked: DataFrame, schema: TargetSchema) -> ValidationResult:
    """Like `split_by_validity`, for rows that already have their `first_failure` in FAILURE_COLUMN."""
    failure_details = {
        "bad_column": F.lit([name for name in schema.names for _ in _FAILURE_REASONS])[
            F.col(FAILURE_COLUMN)
        ],
        "reason": F.lit(list(_FAILURE_REASONS))[
            F.col(FAILURE_COLUMN) % len(_FAILURE_REASONS)
        ],
    }
    rejected = checked.where(F.isnotnull(FAILURE_COLUMN)).withColumns(failure_details)
    return ValidationResult(
        schema.cast(checked.where(F.isnull(FAILURE_COLUMN)).drop(FAILURE_COLUMN)),
        rejected.drop(FAILURE_COLUMN),
    )
