"""Cell-level cleaning rules. None of them triggers a shuffle or drops rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds
from tablewash.functions.columns import FLOATING_TYPES, column, get_columns_of_type
from tablewash.functions.dates import column_as_date, parse_date, null_if_future
from tablewash.functions.names import make_names_unique
from tablewash.functions.numbers import numeric_value
from tablewash.settings import ISO_DATE_FORMAT, Limits


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename the columns to unique names containing only ASCII letters, digits and underscores."""
    return df.toDF(*make_names_unique(df.columns))


def coerce_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns to doubles, replacing NaN and non-numeric strings with null."""
    return df.withColumns({name: numeric_value(df, name) for name in columns})


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `coerce_to_numeric`, but leave NaN in floating-point columns for bounds checks to remove at no extra cost."""
    float_cols = get_columns_of_type(df, *FLOATING_TYPES)
    return coerce_to_numeric(df, [name for name in columns if name not in float_cols])


def null_out_of_range(df: DataFrame, ranges: Mapping[str, Limits]) -> DataFrame:
    """Set NaN and values at or beyond their column's limits to null. Limits for missing columns are ignored."""
    bounded_exprs = {
        name: Bounds.fixed(ranges[name]).keep(column(name))
        for name in df.columns
        if name in ranges
    }
    return parse_numbers(df, list(bounded_exprs)).withColumns(bounded_exprs)


def parse_date_strings(
    df: DataFrame, columns: Sequence[str], date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Parse string columns to dates, replacing malformed values with null."""
    return df.withColumns(
        {name: parse_date(column(name), date_format) for name in columns}
    )


def truncate_to_date(
    df: DataFrame, columns: Sequence[str], date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Truncate timestamps to dates. Date columns are unchanged and strings are parsed."""
    return df.withColumns(
        {name: column_as_date(df, name, date_format) for name in columns}
    )


def null_future_dates(
    df: DataFrame,
    columns: Sequence[str],
    as_of: date | None = None,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Convert the columns to dates and set values after `as_of` (today by default) to null."""
    dates_df = truncate_to_date(df, columns, date_format)
    return dates_df.withColumns(
        {name: null_if_future(column(name), as_of) for name in columns}
    )


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only). Non-string columns are cast to string."""
    return df.withColumns(
        {name: F.trim(column(name).cast("string")) for name in columns}
    )
