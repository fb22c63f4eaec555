"""Shared job setup: the snapshot date, source folders and factories for output tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import clinical
from tablewash.sinks.database import (
    DatabaseTable,
    get_configured_jdbc_options,
    get_embedded_jdbc_options,
)
from tablewash.sinks.keyed_tables import KeyedTable
from tablewash.sinks.tables import Table
from tablewash.sinks.warehouse import Warehouse
from tablewash.sources.csv_files import CsvFiles
from tablewash.sources.folders import Folder, filter_csv_files, unpack_files
from tablewash.sources.tables import read_table
from tablewash.workspace import make_temp_folder_uri, make_unique_name

# Export date of the data folder. Anything later is treated as a future date.
SNAPSHOT_DAY = date(2025, 1, 1)

# Columns of `visit_exports`, grouped by role.
VISIT_MEASURES = ("age", "weight_kg", "weight_change", "insulin_units", "fee")
VISIT_DATES = ("visit_date", "birth_date", "changed_at", "received_at")
VISIT_TEXTS = ("location", "visit_type", "pulse", "notes")


def read_inbox_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `file_name` and `content` for every file in the inbox."""
    return read_table(spark, data_dir, "inbox_files").select("file_name", "content")


def read_bucket_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `file_name` and `content` for every object in the raw bucket."""
    return read_table(spark, data_dir, "bucket_objects").select(
        F.col("object_name").alias("file_name"), "content"
    )


def filter_top_level_csv(files_df: DataFrame) -> DataFrame:
    """Return the top-level `*.csv` files, excluding those in subfolders."""
    return filter_csv_files(files_df).where(~F.col("file_name").contains("/"))


def read_archived_inbox(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the inbox CSV files directly from their archive table."""
    return CsvFiles.in_table(filter_top_level_csv(read_inbox_contents(spark, data_dir)))


def restore_inbox(spark: SparkSession, data_dir: str) -> Folder:
    """Extract all archived inbox files into a new folder."""
    folder = create_empty_folder(spark, "inbox")
    unpack_files(read_inbox_contents(spark, data_dir), folder)
    return folder


def restore_bucket(spark: SparkSession, data_dir: str) -> Folder:
    """Extract all archived raw bucket objects into a new folder."""
    folder = create_empty_folder(spark, "bucket")
    unpack_files(read_bucket_contents(spark, data_dir), folder)
    return folder


def create_empty_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a new temporary folder in the shared workspace."""
    return Folder.at(spark, make_temp_folder_uri(spark, purpose))


def new_table(
    spark: SparkSession,
    purpose: str,
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> Table:
    """Return a handle to a uniquely named table that does not exist yet."""
    return Table(
        make_unique_name(purpose),
        make_temp_folder_uri(spark, purpose),
        tuple(order_by),
        tuple(partition_by),
    )


def new_keyed_table(
    spark: SparkSession, purpose: str, keys: Sequence[str], newest_by: Sequence[str]
) -> KeyedTable:
    """Return a handle to a uniquely named keyed table that does not exist yet."""
    return KeyedTable(
        make_unique_name(purpose),
        make_temp_folder_uri(spark, purpose),
        tuple(keys),
        tuple(newest_by),
    )


def new_database_table(spark: SparkSession) -> DatabaseTable:
    """Return a handle to a clinical table that does not exist yet, in the configured database or an embedded fallback."""
    jdbc_options = get_configured_jdbc_options(spark) or get_embedded_jdbc_options(
        spark
    )
    return DatabaseTable(
        make_unique_name("health_data"),
        jdbc_options,
        split_by=("year", "age", "blood_glucose_level"),
    )


def new_warehouse(
    spark: SparkSession, lineage: Sequence[str] = (), partition_by: Sequence[str] = ()
) -> Warehouse:
    """Return a handle to a clinical warehouse whose tables do not exist yet."""
    name = make_unique_name("health_data")
    location = make_temp_folder_uri(spark, "warehouse")
    return Warehouse.named(
        name, clinical.WAREHOUSE_SCHEMA, location, lineage, partition_by
    )


def write_and_read_back(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as a new table, and read it back."""
    table = new_table(df.sparkSession, purpose)
    table.append(df)
    return table.read(df.sparkSession)
