"""Approximate profiling with fixed-size sketches, for when exact statistics are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import median_thresholds
from tablewash.functions.columns import alias_columns, column
from tablewash.functions.numbers import nan_to_null
from tablewash.operators.frequencies import is_rare
from tablewash.operators.reshape import (
    POSITION,
    VALUE,
    cells,
    pad_with_null_cells,
    column_name_at_position,
    unpivot_numeric,
    summarize_columns,
)
from tablewash.settings import OUTLIER_FACTOR, RARE_FREQUENCY_THRESHOLD
from tablewash.workspace import create_local_df

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_LOG2_REGISTERS = 15


def approx_median_bounds(
    df: DataFrame,
    column_names: Sequence[str],
    factor: float = OUTLIER_FACTOR,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute outlier thresholds in one scan from approximate medians with a relative rank error of at most `rank_error`."""
    value = nan_to_null(F.col(VALUE))
    # Merging per-task sketches can double the error, so the accuracy includes a safety margin.
    median = F.percentile_approx(value, 0.5, round(4 / rank_error))
    lower_bound, upper_bound = median_thresholds(F.col("approx_median"), factor)
    return (
        pad_with_null_cells(unpivot_numeric(df, column_names), column_names)
        .groupBy(POSITION)
        .agg(
            *alias_columns(n_values=F.count(value), approx_median=F.zeroifnull(median))
        )
        .select(
            column_name_at_position(column_names),
            "n_values",
            "approx_median",
            *alias_columns(threshold_min=lower_bound, threshold_max=upper_bound),
        )
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = column(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_REGISTERS
        )
        return {
            "n_values": F.count(value),
            "approx_distinct": F.least(F.hll_sketch_estimate(sketch), F.count(value)),
        }

    return summarize_columns(df, df.columns, build_aggregates)


def find_frequent_values(
    df: DataFrame,
    column_names: Sequence[str],
    min_support: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Find the non-null values that occur in at least a `min_support` fraction of rows.

    The result has the columns `column_name`, `column_value` and `n`.

    The first pass builds a Misra-Gries summary of at most 2 / min_support candidates per column,
    with no false negatives. The second counts only those candidates to avoid shuffling the long tail.
    """
    strings_df = df.select(
        *(
            column(name).cast("string").alias(f"c{position}")
            for position, name in enumerate(column_names)
        )
    )
    frequent_items = strings_df.freqItems(strings_df.columns, min_support / 2).first()
    candidates_df = create_local_df(
        df.sparkSession,
        [
            (position, value)
            for position, values in enumerate(frequent_items)
            for value in values
        ],
        f"{POSITION} int, {VALUE} string",
    )
    return (
        cells(strings_df, F.array(*strings_df.columns))
        .join(F.broadcast(candidates_df), [POSITION, VALUE], "left_semi")
        .groupBy(POSITION, VALUE)
        .agg(F.count("*").alias("n"))
        .where(~is_rare(F.col("n"), F.lit(df.count()), min_support))
        .select(
            column_name_at_position(column_names),
            F.col(VALUE).alias("column_value"),
            "n",
        )
    )
