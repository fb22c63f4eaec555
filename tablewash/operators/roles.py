"""Infer each column's cleaning role. The order of precedence is numeric, date, then text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewash.functions.columns import (
    TEMPORAL_TYPES,
    column,
    columns,
    get_columns_of_type,
)
from tablewash.functions.names import (
    date_name_pattern,
    measure_name_pattern,
    word_pattern,
)
from tablewash.functions.numbers import is_plain_number
from tablewash.operators.reshape import summarize_columns
from tablewash.settings import MIN_NUMERIC_RATIO, CleaningSettings, Role


def compute_numeric_string_ratio(
    df: DataFrame, column_names: Sequence[str], min_ratio: float = MIN_NUMERIC_RATIO
) -> DataFrame:
    """Compute the fraction of non-null values that are plain numbers per string column, and flag ratios above `min_ratio`."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_values": F.count(column(name)),
            "n_numeric": F.count_if(is_plain_number(column(name))),
        }

    ratio = F.try_divide("n_numeric", "n_values")
    return summarize_columns(df, column_names, build_aggregates).withColumns(
        {"ratio": ratio, "is_numeric": F.coalesce(ratio > min_ratio, F.lit(False))}
    )


def assign_roles(df: DataFrame, settings: CleaningSettings) -> dict[Role, list[str]]:
    """Map each role to its column names, in schema order.

    Most roles are inferred from column types and names. String columns that may be numeric are
    all checked in a single scan.
    """
    if unknown_cols := sorted(set(settings.roles) - set(df.columns)):
        raise ValueError(
            f"Roles are given for columns that the table lacks: {unknown_cols}"
        )
    string_cols = [
        name
        for name in get_columns_of_type(df, StringType)
        if name not in settings.roles
    ]
    is_measure_name = re.compile(measure_name_pattern(settings)).search
    numeric_cols = set(filter(is_measure_name, get_columns_of_type(df, NumericType)))
    if candidate_cols := list(filter(is_measure_name, string_cols)):
        column_stats = compute_numeric_string_ratio(
            df, candidate_cols, settings.min_numeric_ratio
        ).collect()
        numeric_cols.update(row.column_name for row in column_stats if row.is_numeric)
    date_cols = {
        *get_columns_of_type(df, *TEMPORAL_TYPES),
        *filter(re.compile(date_name_pattern(settings)).search, string_cols),
    }

    columns_by_role: dict[Role, list[str]] = {role: [] for role in Role}
    for name in df.columns:
        inferred_role = (
            Role.NUMERIC
            if name in numeric_cols
            else Role.DATE if name in date_cols else Role.TEXT
        )
        columns_by_role[settings.roles.get(name, inferred_role)].append(name)
    return columns_by_role


def select_columns_by_role(
    df: DataFrame, role: Role, settings: CleaningSettings
) -> DataFrame:
    """Select the columns assigned to `role`, leaving their values unchanged."""
    return df.select(*columns(assign_roles(df, settings)[role]))


def get_numeric_measure_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns not named `id` or `*_id`, using only the schema."""
    is_measure_name = re.compile(measure_name_pattern(CleaningSettings())).search
    return list(filter(is_measure_name, get_columns_of_type(df, NumericType)))


def get_categorical_columns(
    df: DataFrame, measure_cols: Sequence[str], settings: CleaningSettings
) -> list[str]:
    """Return the columns to check for rare values, excluding measures and columns with `id` in their name."""
    is_id_name = re.compile(
        word_pattern(["id"], settings.name_match), re.IGNORECASE
    ).search
    return [
        name for name in df.columns if name not in measure_cols and not is_id_name(name)
    ]
