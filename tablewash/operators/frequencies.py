"""Count value frequencies, and detect and correct rare values that are likely errors."""

import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.columns import (
    FLOATING_TYPES,
    alias_columns,
    column,
    columns,
    let,
    get_column_type,
)
from tablewash.operators.group_lookup import with_scalar_columns
from tablewash.operators.reshape import POSITION, VALUE, cells, column_name_at_position
from tablewash.operators.spreading import aggregate_per_group
from tablewash.settings import RARE_FREQUENCY_THRESHOLD

MAX_TYPO_DISTANCE = 2

# A column has at most 1 / threshold common values. This minimum keeps that list small enough to broadcast.
_MIN_COMMON_SHARE = 0.0001


def count_values(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count values per group and column, returning `column_name`, `column_value` as a string and the count `n`.

    Null counts as a value. Columns of the same type are read and counted together in their native
    type, so that only the distinct values are cast to string.
    """
    names_by_type = defaultdict(list)
    for name in names:
        names_by_type[get_column_type(df, name)].append(name)
    counts_per_type = []
    for dtype, same_type_names in names_by_type.items():
        unpivoted = cells(df, F.array(*columns(same_type_names)), by)
        counts = unpivoted.groupBy(*columns(by), POSITION, VALUE).agg(
            F.count("*").alias("n")
        )
        value = (
            F.col(VALUE) + F.lit(0).cast(dtype)
            if isinstance(dtype, FLOATING_TYPES)
            else F.col(VALUE)
        )
        counts_per_type.append(
            counts.select(
                *columns(by),
                column_name_at_position(same_type_names),
                value.cast("string").alias("column_value"),
                "n",
            )
        )
    return reduce(DataFrame.unionByName, counts_per_type)


def get_most_frequent_values(
    df: DataFrame, names: Sequence[str], n_values: int
) -> DataFrame:
    """Return each column's top `n_values` rows of `count_values`, in order. Ties sort as strings, nulls first."""
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n"), "column_value")
    )
    ranked = (
        count_values(df, names)
        .withColumn("rank", rank)
        .where(F.col("rank") <= n_values)
    )
    return ranked.orderBy("column_name", "rank").drop("rank")


def is_rare(
    n: Column, n_rows: Column, threshold: float = RARE_FREQUENCY_THRESHOLD
) -> Column:
    """Check whether the relative frequency `n / n_rows` is strictly below `threshold`.

    Dividing keeps the boundary exact: 7 / 700 equals 0.01 as a double, while 700 * 0.01 exceeds 7.
    """
    return F.try_divide(n, n_rows) < threshold


def get_least_frequent_values(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the least frequent value per group and column, with its count `n` and the group's `n_rows`.

    Ties are broken by ascending string order, nulls first.
    """

    def find_rarest(rows: DataFrame) -> DataFrame:
        return (
            count_values(rows, names, by)
            .groupBy(*columns(by), "column_name")
            .agg(
                F.min(F.struct("n", "column_value")).alias("rarest"),
                F.sum("n").alias("n_rows"),
            )
            .select(
                *columns(by), "column_name", "rarest.column_value", "rarest.n", "n_rows"
            )
        )

    return aggregate_per_group(
        df.select(*columns(dict.fromkeys([*by, *names]))), by, find_rarest
    )


def find_rarest_below_threshold(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = RARE_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Filter `get_least_frequent_values` to values whose relative frequency is strictly below `threshold`."""
    return get_least_frequent_values(df, names, by).where(
        is_rare(F.col("n"), F.col("n_rows"), threshold)
    )


def add_rare_flag(
    counts: DataFrame, threshold: float = RARE_FREQUENCY_THRESHOLD
) -> DataFrame:
    """Add `is_rare` to the ungrouped output of `count_values`."""
    n_rows = (
        counts.groupBy("column_name")
        .agg(F.sum("n").alias("n"))
        .agg(F.max("n").alias("n_rows"))
    )
    rare_condition = is_rare(F.col("n"), F.col("n_rows"), threshold)
    return (
        with_scalar_columns(counts, n_rows)
        .withColumn("is_rare", rare_condition)
        .drop("n_rows")
    )


def suggest_rare_value_corrections(
    df: DataFrame,
    names: Sequence[str],
    threshold: float = RARE_FREQUENCY_THRESHOLD,
    max_distance: int = MAX_TYPO_DISTANCE,
) -> DataFrame:
    """Suggest the closest common value for each rare value in the string columns.

    Values are compared by edit distance, ignoring surrounding spaces and ASCII case. Ties are broken
    by higher frequency, then by ascending string order.

    Returns:
        `column_name`, `column_value`, `n`, `suggestion` and `distance`. The last two are null if no
        common value is within `max_distance`.
    """
    rare_values, common_values = _split_rare_and_common(df, names, threshold)
    return (
        rare_values.join(F.broadcast(common_values), "column_name", "left")
        .withColumn(
            "best",
            _find_closest_match(F.col("column_value"), F.col("common"), max_distance),
        )
        .select("column_name", "column_value", "n", "best.suggestion", "best.distance")
    )


def correct_rare_values(
    df: DataFrame,
    names: Sequence[str],
    threshold: float = RARE_FREQUENCY_THRESHOLD,
    max_distance: int = 0,
) -> DataFrame:
    """Replace each rare value with its `suggest_rare_value_corrections` match, if any, without shuffling rows.

    By default only case and surrounding spaces are corrected, since a rare value that is one edit away
    from a common one may still be valid.
    """
    common_per_column = _split_rare_and_common(df, names, threshold)[1].collect()
    corrected = {}
    for name, common_values in common_per_column:
        value = column(name)
        suggestion = F.when(
            ~value.isin(common_values),
            _find_closest_match(value, F.lit(common_values), max_distance).suggestion,
        )
        corrected[name] = F.coalesce(suggestion, value)
    return df.withColumns(corrected)


def _split_rare_and_common(
    df: DataFrame, names: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of rare non-null values, and each column's array of `common` values, most frequent first."""
    if threshold < _MIN_COMMON_SHARE:
        raise ValueError(f"share must be at least {_MIN_COMMON_SHARE}, not {threshold}")
    counts = count_values(df, names).where(F.col("column_value").isNotNull())
    rare_condition = is_rare(F.col("n"), F.lit(df.count()), threshold)
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("n"), "column_value"))
    ).column_value
    return counts.where(rare_condition), counts.where(~rare_condition).groupBy(
        "column_name"
    ).agg(ranked.alias("common"))


def _find_closest_match(value: Column, candidates: Column, max_distance: int) -> Column:
    """Return a struct of the `suggestion` closest to `value` and its `distance`. Ties go to the earlier candidate."""

    def find_best_match(normalized: Column) -> Column:
        def score_candidate(candidate: Column, rank: Column) -> Column:
            distance = F.levenshtein(
                normalized, _normalize_text(candidate), max_distance
            )
            return F.when(
                distance >= 0,
                F.struct(
                    *alias_columns(distance=distance, rank=rank, suggestion=candidate)
                ),
            )

        return F.array_min(F.transform(candidates, score_candidate))

    return let(_normalize_text(value), find_best_match)


def _normalize_text(text: Column) -> Column:
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
