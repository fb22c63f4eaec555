"""Unpivot wide tables to long format so that any number of columns can be processed in one scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.columns import alias_columns, column, columns, get_column_type
from tablewash.functions.numbers import parse_number

POSITION = "_position"
VALUE = "_value"


def cells(df: DataFrame, values: Column, id_cols: Sequence[str] = ()) -> DataFrame:
    """Explode the `values` array into rows of `id_cols`, zero-based POSITION and VALUE.

    Grouping and joining on a position is much cheaper than on a column name. Use
    `column_name_at_position` to recover the name.
    """
    return df.select(*columns(id_cols), F.posexplode(values).alias(POSITION, VALUE))


def unpivot_numeric(
    df: DataFrame, column_names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric or string columns as doubles. NaN is preserved; non-numeric strings become null."""
    values = [
        (
            parse_number(column(name))
            if isinstance(get_column_type(df, name), StringType)
            else column(name).cast("double")
        )
        for name in column_names
    ]
    return cells(df, F.array(*values).cast("array<double>"), id_cols)


def pad_with_null_cells(long_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """`long` plus one null cell per column, so that an empty table still reports on each of them."""
    positions_df = long_df.sparkSession.range(
        len(column_names), numPartitions=1
    ).select(F.col("id").cast("int").alias(POSITION))
    return long_df.unionByName(positions_df, allowMissingColumns=True)


def column_name_at_position(column_names: Sequence[str]) -> Column:
    """Return a `column_name` expression that looks up POSITION in `column_names`."""
    return (
        F.lit(list(column_names))
        .cast("array<string>")[F.col(POSITION)]
        .alias("column_name")
    )


def summarize_columns(
    df: DataFrame,
    column_names: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with `column_name` and the results of `build_aggregates(name)`."""
    if not column_names:
        raise ValueError("There is no column to summarize")
    summaries = [
        F.struct(*alias_columns(column_name=F.lit(name), **build_aggregates(name)))
        for name in column_names
    ]
    wide_df = df.groupBy(*columns(by)).agg(F.array(*summaries).alias("_summaries"))
    return wide_df.select(*columns(by), F.inline_outer("_summaries"))
