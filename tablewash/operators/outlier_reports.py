"""Reports on the outlier rule's effect on a table and its sensitivity to different settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds
from tablewash.functions.columns import alias_columns, column, columns, get_column_type
from tablewash.functions.numbers import mean_as, midpoint, nan_to_null
from tablewash.operators.cell_rules import coerce_to_numeric
from tablewash.operators.cleaning import normalize_for_dedup
from tablewash.operators.medians import compute_medians
from tablewash.operators.outliers import OutlierRules
from tablewash.operators.reshape import (
    POSITION,
    VALUE,
    pad_with_null_cells,
    column_name_at_position,
    unpivot_numeric,
    summarize_columns,
)
from tablewash.operators.roles import assign_roles
from tablewash.operators.running_total import with_exclusive_running_total
from tablewash.settings import OUTLIER_FACTOR, CleaningSettings, Role
from tablewash.workspace import create_local_df, stage


def build_outlier_report(
    df: DataFrame, settings: CleaningSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Report the number of values `clean` replaces, by reason, and the fill value for each group and measure."""
    measures = assign_roles(df.drop(*by), settings)[Role.NUMERIC]
    rules = OutlierRules.fit(df, measures, settings, by)
    deduped_df = coerce_to_numeric(
        normalize_for_dedup(df, measures, settings).distinct(), measures
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        value, bounds = column(name), rules.bounds(name)
        status = bounds.verdict(value)
        counts = {
            f"n_{label}": F.count_if(status == label)
            for label in ("missing", "low", "high", "kept")
        }
        return counts | {
            "fill_value": mean_as(
                bounds.keep(value), get_column_type(deduped_df, name)
            ).cast("double")
        }

    return summarize_columns(
        rules.lookup.join(deduped_df), measures, build_aggregates, by
    )


def build_cell_change_log(
    df: DataFrame,
    names: Sequence[str],
    row_key: Sequence[str],
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return `old_value`, `new_value` and `reason` for each cell changed by the median rule and mean imputation."""
    value = F.col(VALUE)
    bounds = Bounds(F.col("_low"), F.col("_high"))
    values_df = unpivot_numeric(df, names, row_key)
    low, high = Bounds.around(F.col("median"), factor)
    bounds_per_column = compute_medians(df, names).select(
        POSITION, low.alias("_low"), high.alias("_high")
    )
    fill_per_column = (
        values_df.join(F.broadcast(bounds_per_column), POSITION)
        .groupBy(POSITION)
        .agg(
            *alias_columns(
                _low=F.first("_low"),
                _high=F.first("_high"),
                new_value=F.avg(bounds.keep(nan_to_null(value))),
            )
        )
    )
    return (
        values_df.join(F.broadcast(fill_per_column), POSITION)
        .withColumn("reason", bounds.verdict(value))
        .where((F.col("reason") != "kept") & F.coalesce(value, "new_value").isNotNull())
        .select(
            *columns(row_key),
            column_name_at_position(names),
            nan_to_null(value).alias("old_value"),
            "new_value",
            "reason",
        )
    )


def sweep_outlier_factors(
    df: DataFrame, names: Sequence[str], factors: Sequence[float]
) -> DataFrame:
    """Return low, high and inlier counts, plus the inlier mean and standard deviation, per column and factor."""
    bounds_by_factor = {}
    for index, factor in enumerate(factors):
        bounds_by_factor[f"_low_{index}"], bounds_by_factor[f"_high_{index}"] = (
            Bounds.around(F.col("median"), factor)
        )
    bounds_per_column = compute_medians(df, names).select(
        POSITION, *alias_columns(**bounds_by_factor)
    )
    value = F.col(VALUE)

    def build_factor_stats(index: int, factor: float) -> Column:
        bounds = Bounds(F.col(f"_low_{index}"), F.col(f"_high_{index}"))
        inliers = bounds.keep(value)
        n_low = F.count_if(value <= bounds.low)
        return F.struct(
            *alias_columns(
                factor=F.lit(factor),
                n_low=n_low,
                n_high=F.count(value) - F.count(inliers) - n_low,
                n_kept=F.count(inliers),
                mean_kept=F.avg(inliers),
                stddev_kept=F.stddev_samp(inliers),
            )
        )

    return (
        pad_with_null_cells(unpivot_numeric(df, names), names)
        .withColumn(VALUE, nan_to_null(value))
        .join(F.broadcast(bounds_per_column), POSITION, "left")
        .groupBy(POSITION)
        .agg(
            F.array(
                *(
                    build_factor_stats(index, factor)
                    for index, factor in enumerate(factors)
                )
            ).alias("_outcomes")
        )
        .select(column_name_at_position(names), F.inline_outer("_outcomes"))
    )


@dataclass
class _InlierRange:
    """The rank range of a column's remaining inliers, from `start` (exclusive) to `end` (inclusive)."""

    start: int
    end: int
    n_values: int
    n_passes: int = 0
    median: float | None = None


def iterate_median_bounds(
    df: DataFrame, names: Sequence[str], factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Apply the median rule to each column iteratively until no more values are removed.

    The inliers always form a contiguous range of the sorted values, so the table is scanned once to
    rank its distinct values and each pass only updates the endpoints of that range.

    Returns:
        `column_name`, `n_values`, `n_rounds` (passes that removed values), `n_kept` and `final_median`.
    """
    value_counts = (
        unpivot_numeric(df, names)
        .where(~F.isnan(VALUE) & F.col(VALUE).isNotNull())
        .groupBy(POSITION, VALUE)
        .count()
    )
    ranked_df = with_exclusive_running_total(
        value_counts, [POSITION, VALUE], "count", "start"
    )
    ranked_df = stage(
        ranked_df.select(
            POSITION, VALUE, "start", (F.col("start") + F.col("count")).alias("end")
        )
    )
    inlier_ranges = {
        position: _InlierRange(start, end, end - start)
        for position, start, end in _collect_rank_ranges(ranked_df)
    }

    active_ranges = dict(inlier_ranges)
    while active_ranges:
        for position, median in _collect_inlier_medians(ranked_df, active_ranges):
            active_ranges[position].median = median
        bounds = Bounds.around(
            _lookup_by_position(
                {position: r.median for position, r in active_ranges.items()}
            ),
            factor,
        )
        inliers_df = _filter_active_columns(ranked_df, active_ranges).where(
            bounds.keep(F.col(VALUE)).isNotNull()
        )
        new_ranges = {
            position: (start, end)
            for position, start, end in _collect_rank_ranges(inliers_df)
        }
        active_ranges = {
            position: r
            for position, r in active_ranges.items()
            if _narrow_inlier_range(r, *new_ranges.get(position, (0, 0)))
        }

    results = [
        inlier_ranges.get(position, _InlierRange(0, 0, 0))
        for position in range(len(names))
    ]
    return create_local_df(
        df.sparkSession,
        [
            (name, r.n_values, r.n_passes, r.end - r.start, r.median)
            for name, r in zip(names, results, strict=True)
        ],
        "column_name string, n_values bigint, n_rounds int, n_kept bigint, final_median double",
    )


def _narrow_inlier_range(inlier_range: _InlierRange, start: int, end: int) -> bool:
    """Intersect `inlier_range` with the given range in place, and return whether another pass is needed."""
    start = max(start, inlier_range.start)
    end = max(start, min(end, inlier_range.end))
    if (start, end) == (inlier_range.start, inlier_range.end):
        return False
    inlier_range.start, inlier_range.end, inlier_range.median = start, end, None
    inlier_range.n_passes += 1
    return end > start


def _lookup_by_position(values: Mapping[int, float | None]) -> Column:
    return F.get(
        F.lit([values.get(position) for position in range(max(values) + 1)]), POSITION
    )


def _filter_active_columns(
    ranked_df: DataFrame, active_ranges: Mapping[int, _InlierRange]
) -> DataFrame:
    return ranked_df.where(F.col(POSITION).isin(list(active_ranges)))


def _collect_rank_ranges(ranked_df: DataFrame) -> list[tuple[int, int, int]]:
    return ranked_df.groupBy(POSITION).agg(F.min("start"), F.max("end")).collect()


def _collect_inlier_medians(
    ranked_df: DataFrame, active_ranges: Mapping[int, _InlierRange]
) -> list[tuple[int, float]]:
    doubled_mid_rank = _lookup_by_position(
        {position: r.start + r.end for position, r in active_ranges.items()}
    )
    middle_values = _filter_active_columns(ranked_df, active_ranges).where(
        doubled_mid_rank.between(F.col("start") * 2, F.col("end") * 2)
    )
    return (
        middle_values.groupBy(POSITION)
        .agg(midpoint(F.min(VALUE), F.max(VALUE)))
        .collect()
    )
