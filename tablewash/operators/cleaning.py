"""The end-to-end cleaning pipeline for a typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tablewash.functions.columns import FLOATING_TYPES, get_columns_of_type
from tablewash.operators.cell_rules import (
    coerce_to_numeric,
    null_future_dates,
    parse_numbers,
    trim_text,
)
from tablewash.operators.duplicates import drop_duplicate_rows
from tablewash.operators.outliers import OutlierRules
from tablewash.operators.roles import assign_roles
from tablewash.settings import CleaningSettings, Role


def clean(
    df: DataFrame, settings: CleaningSettings | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Clean a table, or each of its groups independently.

    The steps, in order: assign column roles; compute the medians of numeric columns; drop duplicate
    rows; impute outliers and missing values with the mean of the remaining values; set malformed and
    future dates to null; trim text. Medians therefore include duplicate rows while means do not, and
    rows that only become identical through cleaning are all kept.

    The rows are shuffled once, for deduplication, regardless of the number of columns and groups.

    Args:
        df: The table to clean.
        settings: The cleaning rules. Defaults to `CleaningSettings()`.
        by: Grouping columns, such as a file name. They are passed through unchanged.
    """
    settings = settings or CleaningSettings()
    roles = assign_roles(df.drop(*by), settings)
    numeric_cols = roles[Role.NUMERIC]
    cleaned_df = parse_numbers(
        drop_duplicate_rows(
            normalize_for_dedup(df, numeric_cols, settings), keep_together=by
        ),
        numeric_cols,
    )
    if numeric_cols:
        cleaned_df = (
            OutlierRules.fit(df, numeric_cols, settings, by)
            .with_fills(cleaned_df)
            .apply(cleaned_df)
        )
    return clean_dates_and_text(cleaned_df, roles, settings)


def normalize_for_dedup(
    df: DataFrame, numeric_cols: Sequence[str], settings: CleaningSettings
) -> DataFrame:
    """Prepare rows for deduplication, replacing NaN with null in floating-point `numeric_cols` if `nan_equals_null` is set."""
    if not settings.nan_equals_null:
        return df
    return coerce_to_numeric(
        df,
        [
            name
            for name in get_columns_of_type(df, *FLOATING_TYPES)
            if name in numeric_cols
        ],
    )


def clean_dates_and_text(
    df: DataFrame, roles: dict[Role, list[str]], settings: CleaningSettings
) -> DataFrame:
    """Apply the date and text cleaning rules, which need no statistics."""
    string_cols = get_columns_of_type(df, StringType)
    text_cols = [
        name
        for name in roles[Role.TEXT]
        if settings.stringify_other or name in string_cols
    ]
    return trim_text(
        null_future_dates(df, roles[Role.DATE], settings.as_of, settings.date_format),
        text_cols,
    )
