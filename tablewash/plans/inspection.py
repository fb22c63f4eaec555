"""Profile incoming CSV files with arbitrary schemas before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.operators import csv_columns, csv_reports
from tablewash.sources.csv_files import CsvFiles

# These columns are nearly unique, so their value counts are not informative.
VALUE_COUNT_EXCLUDED_COLUMNS = ("user_id", "age")


def write_profile(
    files: CsvFiles,
    output_dir: str,
    excluded_cols: Sequence[str] = VALUE_COUNT_EXCLUDED_COLUMNS,
) -> dict[str, DataFrame]:
    """Profile each file, write the reports as Parquet under a new `output_dir` and return them by name.

    The reports are `problems` (unreadable files, with the reason), `columns` (types and missing
    values), `first_records` and `value_counts` (which skips `excluded_cols`).
    """
    reports = {
        "problems": csv_reports.find_unreadable_files(files),
        "columns": csv_columns.infer_types(files),
        "first_records": csv_reports.preview(files),
        "value_counts": csv_columns.value_counts(files, excluded_cols),
    }
    for name, report_df in reports.items():
        report_df.write.parquet(f"{output_dir}/{name}")
    reader = files.headers.sparkSession.read
    return {
        name: reader.schema(report_df.schema).parquet(f"{output_dir}/{name}")
        for name, report_df in reports.items()
    }
