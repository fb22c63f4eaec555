"""Median-based outlier detection and mean imputation for numeric columns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds
from tablewash.functions.columns import alias_columns, column, columns, get_column_type
from tablewash.functions.names import word_pattern
from tablewash.functions.numbers import mean_as
from tablewash.operators.cell_rules import parse_numbers
from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup
from tablewash.operators.medians import build_median_lookup, compute_medians
from tablewash.settings import OUTLIER_FACTOR, CleaningSettings, Limits

_LOW, _HIGH, _FILL = "_low", "_high", "_fill"


def get_fixed_limits(name: str, settings: CleaningSettings) -> Limits | None:
    """Return the configured limits that override the median rule for a column, if any."""
    keyword_matches = (
        limits
        for keyword, limits in settings.fixed_ranges.items()
        if re.search(word_pattern([keyword], settings.name_match), name)
    )
    return settings.column_ranges.get(name) or next(keyword_matches, None)


@dataclass(frozen=True)
class OutlierRules:
    """Outlier bounds for a set of measures and, after `with_fills`, their fill values.

    Bounds and fill values are fitted separately because cleaning computes medians before
    deduplication and means after it. `with_fills` and `apply` expect measures of numeric
    type, as returned by `parse_numbers`.

    Attributes:
        measures: The columns that the rules cover.
        limits: The bounds that are constant across all rows, keyed by measure.
        lookup: Per-group bounds for the remaining measures, and fill values for all measures.
    """

    measures: tuple[str, ...]
    limits: Mapping[str, Limits]
    lookup: GroupLookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measures: Sequence[str],
        settings: CleaningSettings,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Self:
        """Derive each group's bounds from its medians. `weight` names a frequency weight column."""
        limits = {
            name: fixed_limits
            for name in measures
            if (fixed_limits := get_fixed_limits(name, settings))
        }
        median_cols = [name for name in measures if name not in limits]
        low, high = Bounds.around(F.col("median"), settings.factor)
        if by and median_cols:
            return cls(
                tuple(measures),
                limits,
                build_median_lookup(
                    df, median_cols, by, {_LOW: low, _HIGH: high}, weight
                ),
            )
        if median_cols:
            bounds_per_column = (
                compute_medians(df, median_cols, weight=weight)
                .select("column_name", low, high)
                .collect()
            )
            limits |= {name: Limits(*bounds) for name, *bounds in bounds_per_column}
        return cls(tuple(measures), limits, GroupLookup.of_groups(df, by))

    @classmethod
    def from_frame(cls, rules_df: DataFrame, measures: Sequence[str]) -> Self:
        """Restore table-level rules from the output of `to_frame`."""
        return cls(tuple(measures), {}, GroupLookup.measure(rules_df, keys=()))

    def to_frame(self) -> DataFrame:
        """Return one row per group with all bounds and fill values, for storage."""
        fixed_bounds = {}
        for name in self.limits:
            (
                fixed_bounds[_lower_bound_name(name)],
                fixed_bounds[_upper_bound_name(name)],
            ) = self.bounds(name)
        return self.lookup.frame.withColumns(fixed_bounds)

    def bounds(self, name: str) -> Bounds:
        """Return a measure's bounds as expressions over rows joined to `lookup`."""
        if name in self.limits:
            return Bounds.fixed(self.limits[name])
        return Bounds(column(_lower_bound_name(name)), column(_upper_bound_name(name)))

    def with_fills(
        self, df: DataFrame, conditions: Mapping[str, Column] | None = None
    ) -> Self:
        """Return rules with each fill value set to the group's mean of the in-bounds values in `df`.

        Args:
            df: The DataFrame to compute the means from.
            conditions: A boolean aggregate expression per measure. Groups for which it is not true
                get neither bounds nor a fill value for that measure.
        """
        conditions = conditions or {}
        limits = {
            name: fixed_limits
            for name, fixed_limits in self.limits.items()
            if name not in conditions
        }
        agg_exprs = {GROUP_ROWS: F.count("*")}
        unbounded = Bounds.fixed(Limits())
        for name in self.measures:
            bounds = self.bounds(name)
            fill_value = mean_as(bounds.keep(column(name)), get_column_type(df, name))
            if name in limits:
                agg_exprs[_fill(name)] = fill_value
            else:
                condition = conditions.get(name, F.lit(True))
                agg_exprs[_fill(name)] = F.when(condition, fill_value)
                agg_exprs[_lower_bound_name(name)] = F.when(
                    condition, F.first(bounds.low)
                ).otherwise(unbounded.low)
                agg_exprs[_upper_bound_name(name)] = F.when(
                    condition, F.first(bounds.high)
                ).otherwise(unbounded.high)
        group_stats = (
            self.lookup.join(df)
            .groupBy(*columns(self.lookup.keys))
            .agg(*alias_columns(**agg_exprs))
        )
        return replace(self, limits=limits, lookup=self.lookup.with_frame(group_stats))

    def computed(self) -> Self:
        """Return the rules with fill values materialized, so they are not recomputed by every query."""
        return replace(
            self, lookup=GroupLookup.measure(self.lookup.frame, self.lookup.keys)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Set outliers to null, then replace all nulls with the fill value if there is one."""
        lookup_cols = self.lookup.frame.columns
        cleaned_cols = {}
        for name in self.measures:
            fill_value = column(_fill(name)) if _fill(name) in lookup_cols else None
            cleaned_cols[name] = self.bounds(name).keep(column(name), fill_value)
        return (
            self.lookup.join(df)
            .withColumns(cleaned_cols)
            .drop(*set(lookup_cols) - set(self.lookup.keys))
        )


def null_median_outliers(
    df: DataFrame,
    names: Sequence[str],
    factor: float = OUTLIER_FACTOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace NaN and values at or beyond `median / factor` or `median * factor` with null."""
    rules = OutlierRules.fit(
        df, names, CleaningSettings(factor=factor, fixed_ranges={}), by
    )
    return rules.apply(parse_numbers(df, names))


def replace_outliers_with_mean(
    df: DataFrame,
    names: Sequence[str],
    settings: CleaningSettings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace outliers and missing values with the inlier mean. Duplicate rows are kept and included in the statistics."""
    numeric_df = parse_numbers(df, names)
    return (
        OutlierRules.fit(df, names, settings, by)
        .with_fills(numeric_df)
        .computed()
        .apply(numeric_df)
    )


def _lower_bound_name(name: str) -> str:
    return f"{_LOW}_{name}"


def _upper_bound_name(name: str) -> str:
    return f"{_HIGH}_{name}"


def _fill(name: str) -> str:
    return f"{_FILL}_{name}"
