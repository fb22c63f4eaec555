"""Per-file profiling and data quality reports for raw CSV files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.columns import alias_columns
from tablewash.functions.csv_text import field_at, pad_fields
from tablewash.functions.headers import header_drift
from tablewash.functions.names import make_header_unique
from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.sources.csv_files import CsvFiles, is_record


def summarize_files(files: CsvFiles) -> DataFrame:
    """Return `n_bytes`, `n_columns` and `n_records` for each file."""
    n_records = F.greatest(F.sum(F.size("records")) - 1, F.lit(0)).alias("n_records")
    return files.pieces.groupBy(
        "file_name", "n_bytes", F.size("header").alias("n_columns")
    ).agg(n_records)


def parse_typed_records(files: CsvFiles, schema: StructType) -> DataFrame:
    """Return `file_name` and the typed columns of `schema` from the files that have exactly these columns.

    A field that cannot be cast to its column's type becomes null, and the rest of its record is kept.
    """
    raw_records = (
        files.expecting(schema.names)
        .aligned(schema.names)
        .where(is_record())
        .drop("problem", "record_no")
    )
    return TargetSchema(
        tuple(TargetColumn(field.name, field.dataType) for field in schema)
    ).cast(raw_records)


def find_unreadable_files(files: CsvFiles) -> DataFrame:
    """Return `file_name` and `problem` for each unreadable file."""
    return files.headers.where(F.isnotnull("problem")).select("file_name", "problem")


def find_invalid_files(files: CsvFiles, expected_columns: Sequence[str]) -> DataFrame:
    """Return `file_name` and `problem` for files that are unreadable or do not have exactly `expected_columns`."""
    return find_unreadable_files(files.expecting(expected_columns))


def decode_records(files: CsvFiles) -> DataFrame:
    """Return each record as pipe-delimited `record_text`, with its count of U+FFFD characters as `n_replaced`."""
    text = F.array_join(pad_fields(F.col("fields"), F.size("header")), "|")
    records = (
        files.rows()
        .where(is_record())
        .select("file_name", "record_no", text.alias("record_text"))
    )
    return records.withColumn(
        "n_replaced", F.regexp_count("record_text", F.lit("\ufffd"))
    )


def select_raw_column(files: CsvFiles, raw_name: str) -> DataFrame:
    """Return `file_name`, `record_no` and the raw text of one column, from the files whose header contains it."""
    position = F.array_position("header", raw_name).cast("int") - 1
    records = (
        files.where(F.array_contains("header", raw_name))
        .rows(position=position)
        .where(is_record())
    )
    return records.select(
        "file_name",
        "record_no",
        field_at(F.col("fields"), F.col("position")).alias(raw_name),
    )


def malformed_records(files: CsvFiles) -> DataFrame:
    """Return records whose field count differs from the header's, with their raw text as `record`."""
    n_expected = F.col("n_expected")
    n_found = F.size("fields")
    return (
        files.rows(n_expected=F.size("header"))
        .where(is_record() & ~n_found.eqNullSafe(n_expected))
        .select(
            "file_name",
            "record_no",
            "n_expected",
            *alias_columns(
                n_found=n_found,
                problem=F.when(n_found < n_expected, "short").otherwise("long"),
            ),
            "record",
        )
    )


def list_header_names(files: CsvFiles) -> DataFrame:
    """Return the 1-based `column_no`, `raw_name` and sanitized, unique `column_name` per file and column."""
    header, index = F.col("header"), F.col("index")
    exploded = files.headers.select(
        "*", F.posexplode(make_header_unique(header)).alias("index", "column_name")
    )
    return exploded.select(
        "file_name",
        *alias_columns(column_no=index + 1, raw_name=header[index]),
        "column_name",
    )


def header_drift_report(files: CsvFiles, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with `expected_columns`, returning `verdict`, `missing_columns` and `n_extra`.

    A file that cannot be read has the verdict 'unreadable'.
    """
    drift = files.headers.select(
        "file_name",
        "problem",
        F.inline(F.array(header_drift(F.col("header"), expected_columns))),
    )
    verdict = F.when(F.isnull("problem"), F.col("verdict")).otherwise("unreadable")
    return drift.withColumn("verdict", verdict).drop("problem")


def preview(files: CsvFiles, n: int = 3) -> DataFrame:
    """Return the cells of each file's first `n` records, each with its column's `raw_name`."""
    offset = F.col("records_before")
    leading_chunks = files.pieces.where(offset <= n).withColumn(
        "records", F.slice("records", 1, (n + 1 - offset).cast("int"))
    )
    index = F.col("index")
    return (
        replace(files, pieces=leading_chunks)
        .rows()
        .where(is_record())
        .select("*", F.posexplode("header").alias("index", "raw_name"))
        .select(
            "file_name",
            *alias_columns(
                record_no=F.col("record_no").cast("int"), column_no=index + 1
            ),
            "raw_name",
            field_at(F.col("fields"), index).alias("cell"),
        )
    )
