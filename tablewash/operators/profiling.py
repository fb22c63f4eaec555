"""Data profiling and quality reports. Each uses a fixed number of scans regardless of column count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.columns import (
    alias_columns,
    all_of,
    any_of,
    column,
    columns,
    get_column_type,
)
from tablewash.functions.dates import column_as_date, null_if_future
from tablewash.functions.numbers import nan_to_null
from tablewash.operators.cell_rules import coerce_to_numeric
from tablewash.operators.cleaning import normalize_for_dedup
from tablewash.operators.medians import compute_medians
from tablewash.operators.reshape import (
    POSITION,
    VALUE,
    pad_with_null_cells,
    column_name_at_position,
    unpivot_numeric,
    summarize_columns,
)
from tablewash.operators.roles import assign_roles
from tablewash.settings import ISO_DATE_FORMAT, CleaningSettings, Role
from tablewash.workspace import create_local_df


def preview_rows(df: DataFrame, n: int = 3, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows. The result is non-deterministic without `order_by`."""
    return (df.orderBy(*columns(order_by)) if order_by else df).limit(n)


def build_schema_report(df: DataFrame) -> DataFrame:
    """Return the 1-based `column_no`, `column_name` and `dtype` of every column."""
    schema_rows = [
        (ordinal, name, dtype)
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, schema_rows, "column_no int, column_name string, dtype string"
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return `n_rows` and `n_missing` per column. Nulls and empty strings count as missing; whitespace and NaN do not."""

    def build_aggregates(name: str) -> dict[str, Column]:
        is_string = isinstance(get_column_type(df, name), StringType)
        non_empty_value = (
            F.nullif(column(name), F.lit("")) if is_string else column(name)
        )
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count("*") - F.count(non_empty_value),
        }

    return summarize_columns(df, df.columns, build_aggregates)


def compare_missing_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare per-column missing value counts between two versions of a table."""

    def count_missing_as(df: DataFrame, alias: str) -> DataFrame:
        return count_missing(df).select("column_name", F.col("n_missing").alias(alias))

    return count_missing_as(before_df, "missing_before").join(
        count_missing_as(after_df, "missing_after"), "column_name", "full"
    )


def audit_row_counts(
    df: DataFrame, settings: CleaningSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-group row counts before and after `clean`, which removes only duplicates."""
    normalized_df = normalize_for_dedup(
        df, assign_roles(df.drop(*by), settings)[Role.NUMERIC], settings
    )
    n_before = F.zeroifnull(F.sum("_copies"))
    n_after = F.count("*")
    return (
        normalized_df.groupBy(*columns(normalized_df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*columns(by))
        .agg(
            *alias_columns(
                rows_before=n_before,
                rows_after=n_after,
                rows_removed=n_before - n_after,
            )
        )
    )


def compute_column_means(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_values` and the unrounded `mean` per column, ignoring null, NaN and non-numeric strings."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_values": F.count(column(name)),
            "mean": F.avg(column(name).cast("double")),
        }

    return summarize_columns(coerce_to_numeric(df, names), names, build_aggregates, by)


def profile_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Profile numeric columns: missing counts, exact distinct count, range, mean, exact median and sample stddev."""
    value = F.col(VALUE)
    values_df = unpivot_numeric(df, names).select(
        POSITION,
        value.isNull().alias("_is_null"),
        F.isnan(value).alias("_is_nan"),
        nan_to_null(value).alias(VALUE),
    )
    agg_exprs = alias_columns(
        n_null=F.count_if("_is_null"),
        n_nan=F.count_if("_is_nan"),
        n_values=F.count(value),
        n_distinct=F.count_distinct(value),
        min_value=F.min(value),
        max_value=F.max(value),
        mean=F.avg(value),
    )
    profile_df = (
        pad_with_null_cells(values_df, names)
        .groupBy(POSITION)
        .agg(*agg_exprs, F.stddev_samp(value).alias("stddev"))
    )
    medians_df = compute_medians(df, names).select(POSITION, "median")
    return profile_df.join(F.broadcast(medians_df), POSITION, "left").select(
        column_name_at_position(names), *profile_df.columns[1:-1], "median", "stddev"
    )


def build_date_anomaly_report(
    df: DataFrame,
    names: Sequence[str],
    as_of: date | None = None,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Report missing, malformed, future and valid counts, and the earliest and latest valid dates, per date column."""
    parsed_df = df.withColumns(
        {f"_day_{name}": column_as_date(df, name, date_format) for name in names}
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        parsed_date = column(f"_day_{name}")
        valid_date = null_if_future(parsed_date, as_of)
        return {
            "n_missing": F.count("*") - F.count(column(name)),
            "n_malformed": F.count(column(name)) - F.count(parsed_date),
            "n_future": F.count(parsed_date) - F.count(valid_date),
            "n_valid": F.count(valid_date),
            "earliest": F.min(valid_date),
            "latest": F.max(valid_date),
        }

    return summarize_columns(parsed_df, names, build_aggregates)


def validate_flags(
    df: DataFrame, flags: Sequence[str], one_hot: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in each group whose binary flags are null, invalid or violate the one-hot constraint.

    Args:
        df: The input DataFrame.
        flags: The columns that must be 0 or 1.
        one_hot: The subset of `flags` in which exactly one must be set.
        by: The grouping columns.

    Returns:
        The `by` columns, `n_rows`, `n_null_flag`, `n_bad_flag`, `n_bad_one_hot` and `n_sound`.
    """
    is_binary = {name: column(name).isin(0, 1) for name in flags}
    n_set = sum((column(name) == 1).cast("int") for name in one_hot)
    violations = {
        "n_null_flag": any_of(flag.isNull() for flag in columns(flags)),
        "n_bad_flag": ~all_of(is_binary.values()),
        "n_bad_one_hot": all_of(is_binary[name] for name in one_hot)
        & (n_set != 1)
        & bool(one_hot),
    }
    violation_counts = {
        name: F.count_if(violation) for name, violation in violations.items()
    }
    return df.groupBy(*columns(by)).agg(
        *alias_columns(
            n_rows=F.count("*"),
            **violation_counts,
            n_sound=F.count_if(~any_of(violations.values())),
        )
    )
