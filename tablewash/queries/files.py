"""Jobs that read, inspect and clean the source CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewash import clinical
from tablewash.operators import csv_columns, csv_reports
from tablewash.operators.csv_cleaning import clean_csv_files
from tablewash.plans.inspection import write_profile
from tablewash.queries import inputs
from tablewash.settings import CleaningSettings
from tablewash.sinks.typed_files import write_typed_files
from tablewash.sinks.warehouse import SOURCE_FILE
from tablewash.sources.csv_files import CsvFiles, is_record

# For files with an unknown schema: any non-ID column may be a measure, and `birthdate` matches as a date.
GENERIC_CSV_SETTINGS = CleaningSettings(
    name_match="substring", as_of=inputs.SNAPSHOT_DAY
)

_CLINICAL_COLUMNS = clinical.WAREHOUSE_SCHEMA.names


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clinical CSV files into one typed table by header name, and record invalid files in a separate table."""
    files = _open_inbox_csv_files(spark, data_dir)
    inputs.new_table(spark, "unfit_files").append(
        csv_reports.find_invalid_files(files, _CLINICAL_COLUMNS)
    )
    return csv_reports.parse_typed_records(
        files, clinical.SOURCE_SCHEMA
    ).withColumnRenamed("file_name", SOURCE_FILE)


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the free-text `notes` column where present, preserving commas, quotes and line breaks."""
    return csv_reports.select_raw_column(
        _open_inbox_csv_files(spark, data_dir), "notes"
    )


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inbox CSV files with their size in bytes, column count and record count."""
    return csv_reports.summarize_files(_open_inbox_csv_files(spark, data_dir))


def object_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every CSV object directly from the bucket and align the clinical columns by name."""
    bucket_files = CsvFiles.in_folder(
        spark, inputs.restore_bucket(spark, data_dir), recursive=True
    )
    records = bucket_files.aligned(_CLINICAL_COLUMNS).where(is_record()).drop("problem")
    return records.withColumnRenamed("file_name", "object_name")


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records whose field count does not match the header."""
    malformed_df = csv_reports.malformed_records(_open_inbox_csv_files(spark, data_dir))
    return inputs.write_and_read_back(malformed_df, "malformed_records").drop("record")


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw header into sanitized, unique column names."""
    return csv_reports.list_header_names(inputs.read_archived_inbox(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the warehouse columns to detect schema drift before loading."""
    return csv_reports.header_drift_report(
        inputs.read_archived_inbox(spark, data_dir), _CLINICAL_COLUMNS
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its records and count missing values per column."""
    return csv_columns.infer_types(_open_inbox_csv_files(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of every file."""
    return csv_reports.preview(inputs.read_archived_inbox(spark, data_dir))


def profile_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's schema, missing counts, preview and value counts, and return the value counts."""
    return write_profile(
        _open_inbox_csv_files(spark, data_dir),
        inputs.create_empty_folder(spark, "profile").uri,
    )["value_counts"]


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's columns that match a clinical measure name by substring and contain numeric values."""
    settings = replace(clinical.SETTINGS, name_match="substring")
    return csv_columns.find_numeric_columns(
        inputs.read_archived_inbox(spark, data_dir), settings
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the cleaning role of every column in each file, using both substring and whole-token name matching."""
    token_settings = replace(GENERIC_CSV_SETTINGS, name_match="token")
    return csv_columns.infer_column_roles(
        inputs.read_archived_inbox(spark, data_dir),
        role=GENERIC_CSV_SETTINGS,
        role_by_token=token_settings,
    )


def clean_any_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV files without a predefined schema and write each as Parquet with its own inferred schema."""
    result = clean_csv_files(
        _open_inbox_csv_files(spark, data_dir), GENERIC_CSV_SETTINGS
    )
    write_typed_files(
        result.records(), inputs.create_empty_folder(spark, "cleaned_files")
    )
    inputs.new_table(spark, "failed_files").append(result.failures)
    return result.cells().drop("bigint_value")


def _open_inbox_csv_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.in_folder(spark, inputs.restore_inbox(spark, data_dir))
