"""Sanitize column names and match keywords in them.

Names appear both as Python strings in a schema and as values in a DataFrame of CSV headers. These
patterns behave the same in Python and Spark, so both share one definition.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.settings import CleaningSettings, NameMatch

UNSAFE_CHARS_PATTERN = r"[^a-zA-Z0-9_]+"
_NON_ID_PATTERN = r"(?is)^(?!(?:.*_)?id$)"


def word_pattern(words: Iterable[str], name_match: NameMatch) -> str:
    """Build a regex that matches any of `words` in a column name."""
    alternation = "|".join(re.escape(word) for word in words) or "(?!)"
    return (
        alternation
        if name_match == "substring"
        else f"(?i)(?:^|_)(?:{alternation})(?:_|$)"
    )


def measure_name_pattern(settings: CleaningSettings) -> str:
    """Return a regex that matches the names of candidate numeric columns."""
    if settings.numeric_hints is None:
        return _NON_ID_PATTERN
    return word_pattern(settings.numeric_hints, settings.name_match)


def date_name_pattern(settings: CleaningSettings) -> str:
    """Return a regex that matches the names of string columns to parse as dates."""
    return word_pattern(["date"], settings.name_match)


def sanitize_name(raw_name: Column) -> Column:
    """Replace each run of unsafe characters with one `_` and trim `_` from both ends. The result may be empty."""
    return F.btrim(F.regexp_replace(raw_name, UNSAFE_CHARS_PATTERN, "_"), F.lit("_"))


def make_header_unique(header: Column) -> Column:
    """Sanitize an array of raw column names and make them unique, ignoring case.

    An empty name becomes `col_<position>`. A duplicate gets the first available suffix: `_2`, `_3`, ...
    """

    def append_unique_name(names: Column, base: Column) -> Column:
        def is_unused(name: Column) -> Column:
            return ~F.exists(names, lambda existing: F.lower(existing) == F.lower(name))

        suffixes = F.sequence(F.lit(2), F.size(names) + 2)
        candidates = F.transform(
            suffixes, lambda suffix: F.concat_ws("_", base, suffix)
        )
        return F.array_append(
            names,
            F.when(is_unused(base), base).otherwise(F.filter(candidates, is_unused)[0]),
        )

    def get_base_name(raw_name: Column, index: Column) -> Column:
        return F.coalesce(
            F.nullif(sanitize_name(raw_name), F.lit("")),
            F.concat(F.lit("col_"), index + 1),
        )

    return F.aggregate(
        F.transform(header, get_base_name),
        F.array().cast("array<string>"),
        append_unique_name,
    )


def make_names_unique(raw_names: Sequence[str]) -> list[str]:
    """Sanitize a schema's column names and make them unique, using the same rules as `make_header_unique`."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(raw_names, start=1):
        name = base = (
            re.sub(UNSAFE_CHARS_PATTERN, "_", raw_name).strip("_") or f"col_{position}"
        )
        suffixes = count(2)
        while name.lower() in names:
            name = f"{base}_{next(suffixes)}"
        names[name.lower()] = name
    return list(names.values())
