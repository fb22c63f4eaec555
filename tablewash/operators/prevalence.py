"""Dashboard summaries of a condition's prevalence across the groups of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns, column, columns
from tablewash.functions.numbers import is_finite, nan_to_null
from tablewash.operators.group_lookup import null_safe_join, with_scalar_columns
from tablewash.operators.medians import compute_medians
from tablewash.operators.reshape import (
    POSITION,
    VALUE,
    cells,
    column_name_at_position,
    unpivot_numeric,
)


def compute_prevalence_rollup(
    df: DataFrame, is_case: Column, by: Sequence[str], mean_cols: Mapping[str, str]
) -> DataFrame:
    """Compute prevalence and means per group, with rollup subtotals over `by` and a grand total.

    `grain` is the name of a row's finest grouping column, or 'all' for the grand total. `mean_cols`
    maps each output name to the column to average. NaN values are excluded from the means.
    """
    n_rolled_up = sum(F.grouping(column(name)).cast("int") for name in by)
    grain = F.lit([*reversed(by), "all"])[n_rolled_up]
    mean_exprs = {
        alias: F.avg(nan_to_null(column(name).cast("double")))
        for alias, name in mean_cols.items()
    }
    prevalence_exprs = _prevalence_aggregates(is_case)
    summary_df = df.rollup(*columns(by)).agg(
        *alias_columns(grain=grain, **prevalence_exprs, **mean_exprs)
    )
    return summary_df.select("grain", *columns([*by, *prevalence_exprs, *mean_exprs]))


def compute_prevalence_with_medians(
    df: DataFrame, is_case: Column, by: Sequence[str], median_cols: Mapping[str, str]
) -> DataFrame:
    """Compute prevalence and exact medians per group. `median_cols` maps each output name to its source column."""
    pivot_exprs = {
        alias: F.max(F.when(F.col(POSITION) == position, F.col("median")))
        for position, alias in enumerate(median_cols)
    }
    medians_df = (
        compute_medians(df, list(median_cols.values()), by)
        .groupBy(*columns(by))
        .agg(*alias_columns(**pivot_exprs))
    )
    return null_safe_join(
        df.groupBy(*columns(by)).agg(*alias_columns(**_prevalence_aggregates(is_case))),
        medians_df,
        by,
    )


def compute_relative_risks(
    df: DataFrame, is_case: Column, factors: Sequence[str]
) -> DataFrame:
    """Compute the prevalence per factor column and value, and the relative risk versus all other rows."""
    factor_values = F.array(*(factor.cast("string") for factor in columns(factors)))
    prevalence_df = (
        cells(df.withColumn("_is_case", is_case), factor_values, ["_is_case"])
        .groupBy(POSITION, VALUE)
        .agg(*alias_columns(**_prevalence_aggregates(F.col("_is_case"))))
    )
    totals_df = df.agg(
        *alias_columns(_all_rows=F.count("*"), _all_cases=F.count_if(is_case))
    )
    unexposed_prevalence = F.try_divide(
        F.col("_all_cases") - F.col("n_cases"), F.col("_all_rows") - F.col("n_rows")
    )
    return with_scalar_columns(prevalence_df, totals_df).select(
        column_name_at_position(factors).alias("factor"),
        F.col(VALUE).alias("factor_value"),
        "n_rows",
        "n_cases",
        "prevalence",
        F.try_divide("prevalence", unexposed_prevalence).alias("relative_risk"),
    )


def compute_histograms(
    df: DataFrame, is_case: Column, bin_widths: Mapping[str, float]
) -> DataFrame:
    """Count rows and cases per column and non-empty bin, skipping NaN and infinite values."""
    names = list(bin_widths)
    value = F.col(VALUE)
    width = F.lit([float(width) for width in bin_widths.values()])[F.col(POSITION)]
    # The remainder is exact at any magnitude, whereas `floor` is limited to 64-bit integers.
    truncated = value - value % width
    bin_start = F.when(truncated > value, truncated - width).otherwise(truncated)
    return (
        unpivot_numeric(df.withColumn("_is_case", is_case), names, ["_is_case"])
        .where(is_finite(value))
        .groupBy(POSITION, bin_start.alias("bin_start"))
        .agg(*alias_columns(n_rows=F.count("*"), n_cases=F.count_if("_is_case")))
        .select(column_name_at_position(names), "bin_start", "n_rows", "n_cases")
    )


def _prevalence_aggregates(is_case: Column) -> dict[str, Column]:
    n_rows = F.count("*")
    n_cases = F.count_if(is_case)
    return {
        "n_rows": n_rows,
        "n_cases": n_cases,
        "prevalence": F.try_divide(n_cases, n_rows),
    }
