"""Detect and remove duplicate rows within a table, across files and between two tables.

These operators group by whole rows instead of joining on them, and heavily duplicated rows are
combined map-side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tablewash.functions.columns import (
    FLOATING_TYPES,
    alias_columns,
    column,
    columns,
    get_columns_of_type,
    get_column_type,
)
from tablewash.operators.spreading import (
    aggregate_per_record,
    measure_key_distributions,
    estimate_task_count,
)


def drop_duplicate_rows(df: DataFrame, keep_together: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns. Null equals null, NaN equals NaN and 0.0 equals -0.0.

    Rows with the same `keep_together` values are co-located in one partition, unless that would cause skew.
    """
    by_position = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    rows = by_position if len(set(map(str.lower, df.columns))) < len(df.columns) else df
    return aggregate_per_record(
        rows,
        rows.columns,
        lambda part: part.distinct(),
        _keep_first_per_window,
        keep_together,
    ).toDF(*df.columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, breaking ties on the remaining columns in table order.

    Nulls sort lowest. All columns are compared, so the result does not depend on input row order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*columns(keys)).agg(
        F.max(F.struct(*columns([*order_by, *tiebreakers]))).alias("_latest")
    )
    return latest.select(*columns(keys), "_latest.*").select(*columns(df.columns))


def count_cross_file_duplicates(df: DataFrame, file_column: str) -> DataFrame:
    """Count each file's distinct rows, those also in another file, and those in a file whose name sorts earlier.

    Returns:
        `file_column`, `n_distinct`, `n_shared` and `n_redundant`.
    """
    file = column(file_column)

    def attribute_to_files(deduplicated: DataFrame) -> DataFrame:
        first_occurrences = _group_by_record(deduplicated, file_column).agg(
            F.min(file).alias(file_column), F.count("*").alias("_n_files")
        )
        return deduplicated.select(file).unionByName(
            first_occurrences.select(file, "_n_files"), allowMissingColumns=True
        )

    names = df.drop(file_column).columns
    attributions = aggregate_per_record(
        df,
        names,
        lambda rows: attribute_to_files(rows.distinct()),
        lambda rows: attribute_to_files(_keep_first_per_window(rows)),
    )
    n_first = F.count("_n_files")
    n_exclusive = F.count_if(F.col("_n_files") == 1)
    n_distinct = F.count("*") - n_first
    return attributions.groupBy(file).agg(
        *alias_columns(
            n_distinct=n_distinct,
            n_shared=n_distinct - n_exclusive,
            n_redundant=n_distinct - n_first,
        )
    )


def drop_cross_file_duplicates(df: DataFrame, file_column: str) -> DataFrame:
    """Deduplicate records across files, keeping the one from the file whose name sorts first."""
    first_file = F.min(column(file_column)).alias(file_column)
    deduplicated = aggregate_per_record(
        df,
        df.drop(file_column).columns,
        lambda rows: _group_by_record(rows, file_column).agg(first_file),
    )
    return deduplicated.select(*columns(df.columns))


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in `source` (`n_delivered`) and `target` (`n_warehouse`)."""
    data_columns = columns(source.columns)
    combined = source.withColumn("_delivered", F.lit(True)).unionByName(
        target.select(*data_columns, F.lit(False).alias("_delivered"))
    )
    is_source = F.col("_delivered")
    return combined.groupBy(*data_columns).agg(
        *alias_columns(
            n_delivered=F.count_if(is_source), n_warehouse=F.count_if(~is_source)
        )
    )


def find_new_rows(
    source: DataFrame, target: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct `source` rows that are not in `target`, range-partitioned by `order_by`.

    A single shuffle co-locates duplicates and orders the partitions. A hot key is split across
    adjacent partitions by the remaining columns.
    """
    names = source.columns
    combined = source.withColumn("_delivered", F.lit(True)).unionByName(
        target.select(*columns(names), F.lit(False).alias("_delivered"))
    )
    (distribution,) = measure_key_distributions(combined, names)
    if distribution.crowded:
        combined = combined.where(~distribution.is_crowded).union(
            combined.where(distribution.is_crowded).distinct()
        )
    keys = [*columns(order_by), distribution.fingerprint]
    repartitioned = combined.repartitionByRange(
        estimate_task_count(combined.sparkSession, distribution.n_bytes), *keys
    )
    window = Window.partitionBy(
        *keys, *columns(name for name in names if name not in order_by)
    ).orderBy("_delivered")
    return (
        _keep_first_per_window(repartitioned, window)
        .where("_delivered")
        .drop("_delivered")
    )


def reconcile(source: DataFrame, target: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count matched, missing and surplus rows in `target` per group. Duplicates are matched one-to-one."""
    n_delivered = F.sum("n_delivered")
    n_warehouse = F.sum("n_warehouse")
    n_matched = F.sum(F.least("n_delivered", "n_warehouse"))
    totals = alias_columns(
        n_delivered=n_delivered,
        n_warehouse=n_warehouse,
        n_matched=n_matched,
        n_missing=n_delivered - n_matched,
        n_surplus=n_warehouse - n_matched,
    )
    return count_row_occurrences(source, target).groupBy(*columns(by)).agg(*totals)


def _keep_first_per_window(
    rows: DataFrame, copies: WindowSpec | None = None
) -> DataFrame:
    """Keep the first row of each window partition, partitioning by all columns by default.

    After a shuffle, `distinct` would buffer the rows twice.
    """
    copies = copies or Window.partitionBy(*columns(rows.columns)).orderBy(F.lit(0))
    first_rows = (
        rows.withColumn("_copy_no", F.row_number().over(copies))
        .where(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )
    float_columns = get_columns_of_type(rows, *FLOATING_TYPES)
    # Adding zero normalizes -0.0 to 0.0, as `distinct` does.
    return first_rows.withColumns(
        {
            name: column(name) + F.lit(0).cast(get_column_type(rows, name))
            for name in float_columns
        }
    )


def _group_by_record(df: DataFrame, file_column: str) -> GroupedData:
    """Group by every column except `file_column`, with their hash as the leading key.

    Spark uses sort-based aggregation for `min` on strings, and the hash short-circuits most comparisons.
    """
    data_columns = columns(df.drop(file_column).columns)
    return df.groupBy(F.xxhash64(*data_columns), *data_columns)
