"""Exact medians for any number of rows, groups and distinct values.

Spark's built-in `median` collects all distinct values of a group in one task. This module instead
builds a fine-grained histogram with map-side aggregation and uses cumulative counts to find the
bucket containing the median. Measurements have low precision, so that bucket nearly always contains
one distinct value and a single scan is enough. Otherwise the next scan subdivides just that bucket,
reading only the unresolved columns. A double's 53-bit precision limits the search to four scans,
and the raw values are never sorted or shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds, median_thresholds
from tablewash.functions.columns import column, columns
from tablewash.functions.numbers import midpoint, nan_to_null
from tablewash.operators.group_lookup import (
    GROUP_ROWS,
    GroupLookup,
    LookupSize,
    lookup_size_expr,
)
from tablewash.operators.reshape import (
    POSITION,
    VALUE,
    pad_with_null_cells,
    column_name_at_position,
    unpivot_numeric,
)
from tablewash.settings import OUTLIER_FACTOR
from tablewash.workspace import checkpoint_with_metrics

# In the first scan, values share a bucket only if their relative difference is below 1 / resolution.
_BUCKET_RESOLUTION = 4096
# Number of equal-width sub-buckets that later scans split a bucket into.
_SUBDIVISIONS = 65536
# Makes the natural logarithm of every non-zero double positive.
_LOG_OFFSET = 746


def compute_medians(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the interpolated median of each column in `names` per group, ignoring null and NaN.

    Args:
        df: The input DataFrame. Values in string columns are included if they parse as numbers.
        names: The columns to compute medians for.
        by: The grouping columns.
        weight: A frequency weight column, giving the number of identical rows each row represents.

    Returns:
        The `by` columns, GROUP_ROWS, POSITION within `names`, `column_name`, `n_values` and
        `median`, which is null if there are no values.
    """
    return _search_medians(df, names, by, weight)[0]


def build_median_lookup(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    stats: Mapping[str, Column],
    weight: str | None = None,
) -> GroupLookup:
    """Build a per-group lookup with `<stat>_<name>` columns from `stats`, which are expressions over `median`."""
    medians_df, size = _search_medians(df, names, by, weight)
    pivot_exprs = [F.max(GROUP_ROWS).alias(GROUP_ROWS)]
    for position, name in enumerate(names):
        matches_position = F.col(POSITION) == position
        pivot_exprs += [
            F.max(F.when(matches_position, expr)).alias(f"{stat}_{name}")
            for stat, expr in stats.items()
        ]
    return GroupLookup(
        medians_df.groupBy(*columns(by)).agg(*pivot_exprs), tuple(by), size
    )


def compute_column_medians(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `column_name`, `n_values` and `median` per group, with median 0 for a column without values."""
    median = F.zeroifnull("median").alias("median")
    return compute_medians(df, names, by).select(
        *columns(by), "column_name", "n_values", median
    )


def compute_median_bounds(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return `column_name`, `median`, `threshold_min` and `threshold_max` per group."""
    low, high = median_thresholds(F.col("median"), factor)
    return (
        compute_column_medians(df, names, by)
        .drop("n_values")
        .withColumns({"threshold_min": low, "threshold_max": high})
    )


def detect_median_drift(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Find groups whose median is an outlier relative to the table median, e.g. after a change of unit.

    Returns:
        The `by` columns, `column_name`, `n_values`, `group_median`, `table_median` and
        `direction`, which is 'low' or 'high'.
    """
    bounds = Bounds.around(F.col("table_median"), factor)
    median = F.col("median")
    table_medians = (
        compute_medians(df, names)
        .where(median != 0)
        .select(POSITION, median.alias("table_median"))
    )
    joined_df = compute_medians(df, names, by).join(
        F.broadcast(table_medians), POSITION
    )
    return joined_df.where(~bounds.include(median)).select(
        *columns(by),
        "column_name",
        "n_values",
        median.alias("group_median"),
        "table_median",
        F.when(median <= bounds.low, "low").otherwise("high").alias("direction"),
    )


def _search_medians(
    df: DataFrame, names: Sequence[str], by: Sequence[str], weight: str | None
) -> tuple[DataFrame, LookupSize]:
    """Return the result of `compute_medians` and the size of a lookup with one row per group."""
    keys = (*by, POSITION)
    is_unresolved = F.expr("median IS NULL AND n_values > 0")
    weighted_df = df.withColumn(
        "_weight", F.lit(1) if weight is None else column(weight)
    )

    def unpivot_columns(positions: Sequence[int]) -> DataFrame:
        long_df = unpivot_numeric(
            weighted_df, [names[position] for position in positions], [*by, "_weight"]
        )
        position = F.lit(list(positions)).cast("array<int>")[F.col(POSITION)]
        return long_df.withColumns(
            {POSITION: position, VALUE: nan_to_null(F.col(VALUE))}
        )

    def run_scan(buckets: DataFrame) -> tuple[DataFrame, dict[str, list[int]]]:
        ranges_df = _locate_median_range(buckets, keys)
        return checkpoint_with_metrics(
            ranges_df,
            groups=lookup_size_expr(ranges_df, F.col(POSITION) == 0),
            open_groups=lookup_size_expr(ranges_df, is_unresolved),
            open_positions=F.collect_set(F.when(is_unresolved, F.col(POSITION))),
        )

    values_df = unpivot_columns(range(len(names)))
    median_ranges, metrics = run_scan(
        _build_log_buckets(
            values_df if by else pad_with_null_cells(values_df, names), keys
        )
    )
    resolved_dfs = [median_ranges.where(~is_unresolved)]
    size = LookupSize(*metrics["groups"])
    while metrics["open_positions"]:
        unresolved = GroupLookup(
            median_ranges.where(is_unresolved).drop("median"),
            keys,
            LookupSize(*metrics["open_groups"]),
        )
        median_ranges, metrics = run_scan(
            _subdivide_buckets(
                unpivot_columns(sorted(metrics["open_positions"])), unresolved
            )
        )
        resolved_dfs.append(median_ranges.where(~is_unresolved))
    medians_df = reduce(DataFrame.unionByName, resolved_dfs)
    return (
        medians_df.select(
            *columns(by),
            GROUP_ROWS,
            POSITION,
            column_name_at_position(names),
            "n_values",
            "median",
        ),
        size,
    )


def _aggregate_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values_df.groupBy(*columns(keys), bucket.alias("_bucket")).agg(
        F.count("*").alias("_rows"),
        F.sum(F.when(F.col(VALUE).isNotNull(), F.col("_weight")).otherwise(0)).alias(
            "_n"
        ),
        F.min(VALUE).alias("_low"),
        F.max(VALUE).alias("_high"),
    )


def _build_log_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate values into log-scale buckets, which do not require knowing the value range."""
    value = F.col(VALUE)
    bucket = F.signum(value) * F.rint(
        (F.log(F.abs(value)) + _LOG_OFFSET) * _BUCKET_RESOLUTION
    )
    group_window = Window.partitionBy(*columns(keys))
    return _aggregate_buckets(values_df, keys, bucket).withColumns(
        {
            GROUP_ROWS: F.sum("_rows").over(group_window),
            "n_values": F.sum("_n").over(group_window),
            "_n_below": F.lit(0),
        }
    )


def _subdivide_buckets(values_df: DataFrame, unresolved: GroupLookup) -> DataFrame:
    """Split the bucket containing each unresolved median into equal-width sub-buckets."""
    value = F.col(VALUE)
    low = F.col("_low")
    high = F.col("_high")
    lookup_with_size = unresolved.with_frame(
        unresolved.frame.withColumn("_size", F.col(GROUP_ROWS))
    )
    candidates = lookup_with_size.join(values_df).where(value.between(low, high))
    bucket = F.floor((value - low) / (high - low) * _SUBDIVISIONS)
    buckets = _aggregate_buckets(
        candidates, [*unresolved.keys, "_size", "n_values", "_n_below"], bucket
    )
    return buckets.withColumnRenamed("_size", GROUP_ROWS)


def _locate_median_range(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the range containing each group's two middle ranks, and the median if the buckets determine it."""
    cumulative_window = (
        Window.partitionBy(*columns(keys))
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = buckets.withColumn(
        "_last_rank", F.col("_n_below") + F.sum("_n").over(cumulative_window)
    )
    last_rank = F.col("_last_rank")
    low = F.col("_low")
    high = F.col("_high")
    first_rank = last_rank - F.col("_n") + 1
    lower_rank = F.expr("(n_values + 1) div 2")
    upper_rank = F.expr("n_values div 2 + 1")

    def get_value_at_rank(rank: Column) -> Column:
        exact_value = F.when(rank == first_rank, low).when(
            (rank == last_rank) | (low == high), high
        )
        return F.max(F.when(rank.between(first_rank, last_rank), exact_value))

    return (
        ranked_df.where((last_rank >= lower_rank) & (first_rank <= upper_rank))
        .groupBy(*columns(keys), GROUP_ROWS, "n_values")
        .agg(
            midpoint(
                get_value_at_rank(lower_rank), get_value_at_rank(upper_rank)
            ).alias("median"),
            F.min(first_rank - 1).alias("_n_below"),
            F.min(low).alias("_low"),
            F.max(high).alias("_high"),
        )
    )
