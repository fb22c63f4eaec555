"""Outlier detection: a value is valid if it lies strictly between a lower and an upper bound."""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablewash.functions.numbers import typed_literal
from tablewash.settings import OUTLIER_FACTOR, Limits


def median_thresholds(
    median: Column, factor: float = OUTLIER_FACTOR
) -> tuple[Column, Column]:
    """`median / factor` and `median * factor`, smaller first, so that negative medians work."""
    divided = median / factor
    multiplied = median * factor
    return F.least(divided, multiplied), F.greatest(divided, multiplied)


class Bounds(NamedTuple):
    """Exclusive bounds as double expressions. A missing lower bound is null and a missing upper bound is NaN.

    Spark orders NaN above all numbers, so the upper-bound check always excludes NaN as well.
    """

    low: Column
    high: Column

    @classmethod
    def around(cls, median: Column, factor: float = OUTLIER_FACTOR) -> Self:
        """Build bounds from a median. A zero or null median has no scale, so the result is unbounded."""
        low, high = median_thresholds(F.when(median != 0, median), factor)
        return cls(low, F.coalesce(high, F.lit(math.nan)))

    @classmethod
    def fixed(cls, limits: Limits) -> Self:
        """Build bounds from configured limits."""
        high = math.nan if limits.high is None else limits.high
        return cls(
            typed_literal(limits.low, DoubleType()), typed_literal(high, DoubleType())
        )

    def include(self, value: Column) -> Column:
        """Check whether `value` is strictly between the bounds. Returns false for NaN and null for null."""
        return (value < self.high) & (F.isnull(self.low) | (value > self.low))

    def keep(self, value: Column, fill_value: Column | None = None) -> Column:
        """Return `value` if it is within the bounds, otherwise `fill_value` (null by default)."""
        valid_value = F.when(self.include(value), value)
        return valid_value if fill_value is None else valid_value.otherwise(fill_value)

    def verdict(self, value: Column) -> Column:
        """Classify `value` as 'missing', 'nan', 'low', 'high' or 'kept'."""
        return (
            F.when(value.isNull(), "missing")
            .when(F.isnan(value), "nan")
            .when(value <= self.low, "low")
            .when(value >= self.high, "high")
            .otherwise("kept")
        )
