"""Validate a CSV header (an array of raw column names) against the expected columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns, let
from tablewash.functions.names import sanitize_name

EMPTY_FILE = "the file is empty"


def find_header_positions(header: Column, expected: Sequence[str]) -> Column:
    """Return the zero-based position of each expected column's first match in the header, or -1 if missing."""

    def find_positions(names: Column) -> Column:
        return F.transform(
            _lowercase_names(expected),
            lambda name: F.array_position(names, name).cast("int") - 1,
        )

    return _with_normalized_names(header, find_positions)


def header_drift(header: Column, expected: Sequence[str]) -> Column:
    """Return a struct describing the schema drift between a header and the expected columns.

    `verdict` is 'empty', 'same', 'reordered' or 'mismatch'. `missing_columns` is a comma-separated list
    of the missing names, and `n_extra` is the number of unexpected or duplicate fields.
    """
    expected_names = _lowercase_names(expected)

    def compute_drift(names: Column) -> Column:
        missing = F.array_except(expected_names, names)
        n_extra = F.size(names) - (len(expected) - F.size(missing))
        status = (
            F.when(F.size(names) == 0, "empty")
            .when(names == expected_names, "same")
            .when(F.sort_array(names) == F.sort_array(expected_names), "reordered")
            .otherwise("mismatch")
        )
        return F.struct(
            *alias_columns(
                verdict=status,
                missing_columns=F.array_join(missing, ","),
                n_extra=n_extra,
            )
        )

    return _with_normalized_names(header, compute_drift)


def header_error(header: Column, expected: Sequence[str]) -> Column:
    """Return an error message, or null if the header has exactly the expected columns, ignoring order and case."""

    def format_error(drift: Column) -> Column:
        missing = F.when(
            drift.missing_columns != "",
            F.format_string("missing columns: %s", drift.missing_columns),
        )
        extra = F.when(
            drift.n_extra > 0, F.format_string("extra columns: %d", drift.n_extra)
        )
        mismatch_message = F.concat_ws("; ", missing, extra)
        return F.when(drift.verdict == "empty", EMPTY_FILE).when(
            drift.verdict == "mismatch", mismatch_message
        )

    return let(header_drift(header, expected), format_error)


def _lowercase_names(names: Sequence[str]) -> Column:
    return F.lit([name.lower() for name in names])


def _with_normalized_names(header: Column, func: Callable[[Column], Column]) -> Column:
    return let(
        F.transform(header, lambda raw_name: F.lower(sanitize_name(raw_name))), func
    )
