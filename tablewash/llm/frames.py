"""What the corpus operators share: carrying the caller's columns, telling documents apart, hot joins."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns
from tablewash.operators.group_lookup import GroupLookup

# The columns by which `identified` tells documents apart and orders them.
DOCUMENT_KEY = ("doc_key", "version")

# Lookups about a corpus grow with it, so all but the smallest are joined by shuffle.
_BROADCAST_BYTES = 1 << 20


def to_valid_utf8(name: str = "text") -> Column:
    """A column as text, with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def ascii_lower(text: Column) -> Column:
    """`text` with A to Z in lower case, and all other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tokenize(text: Column) -> Column:
    """The runs of characters between spaces, tabs and line breaks. Null has none."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """A number from 0 up to 1 that looks random, but is the same for the same `values` on every attempt."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def apply_arrow_udf(
    function: Callable[..., pa.Array], result_type: str, *arguments: Column
) -> Column:
    """`function` applied to Arrow batches of the `arguments`.

    It is declared nondeterministic only so that a filter on its result does not evaluate it again.
    """
    return F.arrow_udf(
        lambda *arrays: function(*arrays), result_type
    ).asNondeterministic()(*arguments)


def stash_columns(df: DataFrame, **working: Column) -> DataFrame:
    """The `working` columns, beside those of `df` under names that cannot clash. `restored` undoes it."""
    hidden = [_stashed_name(position) for position in range(len(df.columns))]
    return df.select("*", *alias_columns(**working)).toDF(*hidden, *working)


def restore_columns(df: DataFrame, original: DataFrame, **results: Column) -> DataFrame:
    """The columns carried from `original`, and the `results`, which replace columns of their name."""
    selected = [
        results.get(name.lower(), F.col(_stashed_name(position))).alias(name)
        for position, name in enumerate(original.columns)
    ]
    taken = {name.lower() for name in original.columns}
    return df.select(
        *selected,
        *(value.alias(name) for name, value in results.items() if name not in taken),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """`docs` carried, with `doc_id`, `text` and the never-null DOCUMENT columns.

    Documents are ordered by `doc_id`, null last, and then by a hash of the text. Rows that agree in
    `doc_id` and text are one document. Where the ids are unique the hash decides nothing, and is
    left at zero so that it takes no room in shuffles.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    are_unique = (
        docs.groupBy(doc_key)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .isEmpty()
    )
    version = (
        F.lit(0).cast("long")
        if are_unique
        else F.xxhash64(F.col("doc_id").isNull(), to_valid_utf8())
    )
    return stash_columns(
        docs,
        doc_id=F.col("doc_id"),
        doc_key=doc_key,
        version=version,
        text=to_valid_utf8(),
    )


def salted_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """`rows` with the facts of their group, with large groups salted over many tasks.

    Args:
        groups: One row per value of `keys`, with GROUP_ROWS, the number of `rows` that have it.
    """
    return GroupLookup.measure(groups, keys).join(rows, how, _BROADCAST_BYTES)


def _stashed_name(position: int) -> str:
    return f"_input_{position}"
