"""Parse dates from strings and timestamps."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.columns import TEMPORAL_TYPES, column, get_column_type
from tablewash.settings import ISO_DATE_FORMAT

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse `text` as a date, returning null if it is malformed.

    The default format is parsed strictly: ASCII digits, no surrounding whitespace and a valid date from year 1 on.
    """
    if date_format != ISO_DATE_FORMAT:
        return F.try_to_date(text, date_format)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_from_timestamp(text: Column) -> Column:
    """Parse the date from `yyyy-MM-dd`, optionally followed by a space or T and `HH:mm:ss`. Null if malformed."""
    date_part = F.substring(text, 1, len(ISO_DATE_FORMAT))
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?\z"),
        date_part.try_cast("date"),
    )


def column_as_date(
    df: DataFrame, name: str, date_format: str = ISO_DATE_FORMAT
) -> Column:
    """Convert a string, date or timestamp column to a date column."""
    dtype = get_column_type(df, name)
    if isinstance(dtype, StringType):
        return parse_date(column(name), date_format)
    if not isinstance(dtype, TEMPORAL_TYPES):
        raise TypeError(
            f"Column {name!r} of type {dtype.simpleString()} cannot hold dates"
        )
    return column(name).cast("date")


def max_valid_date(as_of: date | None) -> Column:
    """Return `as_of` as a date column, defaulting to the current date in the session time zone."""
    return F.current_date() if as_of is None else F.lit(as_of.isoformat()).cast("date")


def null_if_future(date_col: Column, as_of: date | None = None) -> Column:
    """Replace dates later than `as_of` with null."""
    return F.when(date_col <= max_valid_date(as_of), date_col)
