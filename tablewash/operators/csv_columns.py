"""Infer the type and cleaning role of every CSV column, independently for each file.

Schemas differ between files, so the data is processed in long format, one row per cell, keyed by
file and column number. All files are profiled in a single scan with map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns
from tablewash.functions.csv_text import field_at, pad_fields
from tablewash.functions.names import (
    date_name_pattern,
    measure_name_pattern,
    sanitize_name,
)
from tablewash.functions.text_kinds import (
    TypeFlag,
    has_type_flag,
    infer_type_flags,
    narrowest_type,
)
from tablewash.settings import CleaningSettings, Role
from tablewash.sources.csv_files import CsvFiles, is_record

COLUMN_KEY = ("file_name", "column_no")


def pad_rows_to_header(files: CsvFiles) -> DataFrame:
    """Return `CsvFiles.rows` with exactly one field per header column. Record 0 holds the raw column names."""
    header = F.col("header")
    fields = F.when(is_record(), pad_fields(F.col("fields"), F.size(header))).otherwise(
        header
    )
    return files.rows().select(
        "file_name", "problem", "record_no", fields.alias("fields")
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode `pad_rows_to_header` output to one row per field: 1-based `column_no` and `cell` (null if empty)."""
    exploded = rows.select(
        "*", F.posexplode_outer("fields").alias("column_no", "cell")
    ).drop("fields")
    return exploded.where(F.isnotnull("column_no")).withColumns(
        {"column_no": F.col("column_no") + 1, "cell": F.nullif("cell", F.lit(""))}
    )


def aggregate_cells(cells: DataFrame, weight: Column, *extra_keys: Column) -> DataFrame:
    """Count each column's cells, weighted by `weight`, and compute their shared type flags.

    Returns:
        COLUMN_KEY, the `extra_keys` columns, `raw_name` (set only for the header cell's group) and the
        metrics of `compute_column_stats`. `n_cells` is the unweighted cell count.
    """
    cell, type_flags = F.col("cell"), F.col("kinds")
    count_conditions = {
        "n_records": is_record(),
        "n_values": type_flags.isNotNull(),
        "n_plain": has_type_flag(type_flags, TypeFlag.PLAIN_NUMBER),
    }
    totals = {
        name: F.sum(F.when(condition, weight).otherwise(0))
        for name, condition in count_conditions.items()
    }
    # Group by the name instead of aggregating it: a string aggregation buffer would make Spark sort all cells.
    return (
        cells.withColumn("kinds", F.when(is_record(), infer_type_flags(cell)))
        .groupBy(*COLUMN_KEY, *extra_keys, F.when(~is_record(), cell).alias("raw_name"))
        .agg(
            *alias_columns(
                kinds=F.bit_and(type_flags), n_cells=F.count_if(is_record()), **totals
            )
        )
    )


def compute_column_stats(cell_stats: DataFrame) -> DataFrame:
    """Roll up `aggregate_cells` output to one row per file and column.

    Returns:
        COLUMN_KEY, `column_name`, `n_records`, `n_values`, `n_plain` (plain numbers) and `kinds`,
        the `TypeFlag` bits that all values share.
    """
    return cell_stats.groupBy(*COLUMN_KEY).agg(
        sanitize_name(F.coalesce(F.max("raw_name"), F.lit(""))).alias("column_name"),
        F.bit_and("kinds").alias("kinds"),
        *(F.sum(name).alias(name) for name in ("n_records", "n_values", "n_plain")),
    )


def describe_columns(files: CsvFiles) -> DataFrame:
    """Run `compute_column_stats` over all records in `files`."""
    return compute_column_stats(
        aggregate_cells(explode_cells(pad_rows_to_header(files)), F.lit(1))
    )


def infer_column_role(settings: CleaningSettings) -> Column:
    """Infer a column's role from its `compute_column_stats` row."""
    name = F.col("column_name")
    type_flags = F.col("kinds")
    is_numeric = has_type_flag(type_flags, TypeFlag.DOUBLE) | (
        F.try_divide("n_plain", "n_values") > settings.min_numeric_ratio
    )
    inferred_role = (
        F.when(
            name.rlike(measure_name_pattern(settings)) & is_numeric, Role.NUMERIC.value
        )
        .when(
            name.rlike(date_name_pattern(settings))
            | has_type_flag(type_flags, TypeFlag.TIMESTAMP),
            Role.DATE.value,
        )
        .otherwise(Role.TEXT.value)
    )
    return F.coalesce(
        *(
            F.when(name == configured_name, str(role))
            for configured_name, role in settings.roles.items()
        ),
        inferred_role,
    )


def infer_types(files: CsvFiles) -> DataFrame:
    """Return the narrowest `dtype` that fits all values, and `n_missing`, per file and column."""
    inferred = alias_columns(
        dtype=narrowest_type(F.col("kinds")),
        n_missing=F.col("n_records") - F.col("n_values"),
    )
    return describe_columns(files).select(*COLUMN_KEY, "column_name", *inferred)


def value_counts(files: CsvFiles, exclude: Sequence[str] = ()) -> DataFrame:
    """Return each raw `column_value` and its count `n` per file and column. Empty fields are counted as null."""
    records = files.rows(names=F.transform("header", sanitize_name)).where(is_record())
    cells = records.select(
        "file_name", "fields", F.posexplode("names").alias("index", "column_name")
    )
    column_no = (F.col("index") + 1).alias("column_no")
    value = field_at(F.col("fields"), F.col("index"))
    return (
        cells.where(~F.col("column_name").isin(list(exclude)))
        .groupBy("file_name", column_no, "column_name", value.alias("column_value"))
        .agg(F.count("*").alias("n"))
    )


def find_numeric_columns(files: CsvFiles, settings: CleaningSettings) -> DataFrame:
    """Return columns with the numeric role. `reason` is 'typed' if all values are numbers, else 'mostly_numeric'."""
    reason = F.when(has_type_flag(F.col("kinds"), TypeFlag.DOUBLE), "typed").otherwise(
        "mostly_numeric"
    )
    numeric_columns = describe_columns(files).where(
        infer_column_role(settings) == Role.NUMERIC.value
    )
    return numeric_columns.select(*COLUMN_KEY, "column_name", reason.alias("reason"))


def infer_column_roles(files: CsvFiles, **settings: CleaningSettings) -> DataFrame:
    """Infer the role per file and column under each of `settings`, with one output column per keyword."""
    roles = {alias: infer_column_role(variant) for alias, variant in settings.items()}
    return describe_columns(files).select(
        *COLUMN_KEY, "column_name", *alias_columns(**roles)
    )
