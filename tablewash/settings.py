"""Configuration for the cleaning rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum
from typing import Literal, NamedTuple

# Defaults for the cleaning rules.
OUTLIER_FACTOR = 3.0
MIN_NUMERIC_RATIO = 0.9
RARE_FREQUENCY_THRESHOLD = 0.01
ISO_DATE_FORMAT = "yyyy-MM-dd"

NameMatch = Literal["token", "substring"]


class Role(StrEnum):
    """A column's role, which determines the single cleaning rule applied to it."""

    NUMERIC = "numeric"
    DATE = "date"
    TEXT = "text"


class Limits(NamedTuple):
    """Exclusive lower and upper bounds for valid values. None means unbounded on that side."""

    low: float | None = None
    high: float | None = None


# Ages vary too widely for median-based outlier detection, so use fixed bounds (in years).
AGE_LIMITS = Limits(0.01, 115.0)


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for the cleaning rules.

    Attributes:
        numeric_hints: Only columns whose name matches one of these keywords can be inferred as numeric.
            If None, all columns except `id` and `*_id` are candidates.
        name_match: How keywords match column names. "token" matches whole `_`-separated tokens,
            ignoring case. "substring" matches anywhere and is case-sensitive, so `age` matches `page_id`.
        roles: Roles keyed by exact column name, overriding inference.
        factor: A value is an outlier at or beyond `median / factor` or `median * factor`.
        fixed_ranges: Limits that replace the median-based bounds, keyed by column name keyword.
        column_ranges: Limits keyed by exact column name. These take precedence over `fixed_ranges`.
        min_numeric_ratio: A string column is numeric if more than this fraction of its values are plain numbers.
        date_format: Spark datetime pattern used to parse date strings.
        as_of: Cutoff date. Later dates are set to null. None means today.
        nan_equals_null: Whether deduplication treats NaN and null as equal in measure columns.
        stringify_other: Whether to cast columns with the text role to string regardless of their type.
    """

    numeric_hints: tuple[str, ...] | None = None
    name_match: NameMatch = "token"
    roles: Mapping[str, Role] = field(default_factory=dict)
    factor: float = OUTLIER_FACTOR
    fixed_ranges: Mapping[str, Limits] = field(
        default_factory=lambda: {"age": AGE_LIMITS}
    )
    column_ranges: Mapping[str, Limits] = field(default_factory=dict)
    min_numeric_ratio: float = MIN_NUMERIC_RATIO
    date_format: str = ISO_DATE_FORMAT
    as_of: date | None = None
    nan_equals_null: bool = False
    stringify_other: bool = False

    def __post_init__(self) -> None:
        if self.name_match not in ("token", "substring"):
            raise ValueError(
                f"name_match must be 'token' or 'substring', not {self.name_match!r}"
            )
        if self.factor <= 1:
            raise ValueError(f"factor must be above 1, not {self.factor}")
        if not 0 <= self.min_numeric_ratio <= 1:
            raise ValueError(
                f"min_numeric_ratio must lie in 0..1, not {self.min_numeric_ratio}"
            )
