"""Keep a warehouse in sync with source files that change after they are loaded."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.operators.duplicates import get_latest_records
from tablewash.operators.group_lookup import GroupLookup, count_rows_per_group
from tablewash.plans.csv_loads import load_files
from tablewash.plans.resumable import get_next_load_no
from tablewash.settings import CleaningSettings
from tablewash.sinks.tables import LOAD_NO, Table
from tablewash.sinks.warehouse import SOURCE_FILE, Warehouse
from tablewash.sources.csv_files import CsvFiles
from tablewash.sources.folders import Folder, FileListing, filter_csv_files, with_sha256

_LEDGER_COLUMNS = (
    f"file_name string, sha256 string, change string, n_files bigint, {LOAD_NO} bigint"
)


@dataclass(frozen=True)
class FolderSync:
    """Loads new CSV files, replaces the rows of changed files and skips unchanged files.

    Each load is written under its load number and committed to the ledger last, so a run can be
    interrupted at any point and restarted. Only one run may use a ledger at a time.

    Attributes:
        warehouse: The target, with SOURCE_FILE as lineage and partitioned by LOAD_NO.
        ledger: The name and content hash of every loaded file, partitioned by LOAD_NO.
        load_bytes: The approximate maximum CSV size per load. Deleting a file's old rows rewrites
            only the load that contains them, so this bounds the cost of a correction regardless
            of warehouse size.
    """

    warehouse: Warehouse
    ledger: Table
    settings: CleaningSettings
    load_bytes: int = 64 << 30

    def run(self, spark: SparkSession, folder: Folder) -> range:
        """Ingest the folder's `*.csv` files and return the load numbers used. Rows from deleted files are retained."""
        loaded_df = self.loaded_files(spark).select(
            "file_name", F.col("sha256").alias("known_sha256"), LOAD_NO
        )
        joined_df = with_sha256(filter_csv_files(folder.files(spark)), folder).join(
            loaded_df, "file_name", "left"
        )
        pending = FileListing.of(
            joined_df.where(
                F.isnull(LOAD_NO) | ~F.col("sha256").eqNullSafe(F.col("known_sha256"))
            )
        )
        n_loads = min(
            pending.n_files, max(1, math.ceil(pending.total_bytes / self.load_bytes))
        )
        first_load_no = load_no = get_next_load_no(spark, self.ledger)
        for bucket in range(n_loads):
            in_bucket = F.pmod(F.hash("file_name"), F.lit(n_loads)) == bucket
            batch = (
                pending
                if n_loads == 1
                else FileListing.of(pending.files.where(in_bucket))
            )
            if batch.n_files:
                self._load(folder, batch, load_no)
                load_no += 1
        return range(first_load_no, load_no)

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        """Return the latest committed `sha256`, LOAD_NO and `change` ('new' or 'changed') for each `file_name`."""
        self.ledger.create_if_absent(spark, StructType.fromDDL(_LEDGER_COLUMNS))
        self.warehouse.create_for_loads(spark)
        committed_df = self.ledger.read(spark).where(
            F.col(LOAD_NO) < get_next_load_no(spark, self.ledger)
        )
        return get_latest_records(
            committed_df.drop("n_files"), ["file_name"], [LOAD_NO]
        )

    def _load(self, folder: Folder, batch: FileListing, load_no: int) -> None:
        warehouse = self.warehouse
        files = CsvFiles.listed(folder, batch)
        load_files(
            files,
            warehouse.schema,
            self.settings,
            lambda df, metadata: warehouse.put_load(df, load_no, metadata),
        )

        (affected_loads,) = batch.files.select(F.collect_set(LOAD_NO)).first()
        for table in (
            (warehouse.catalog_table, warehouse.rejects) if affected_loads else ()
        ):
            existing_df = table.read(batch.files.sparkSession).where(
                F.col(LOAD_NO).isin(affected_loads)
            )
            flagged_df = with_file_metadata(
                existing_df,
                batch.files.select("file_name", F.lit(True).alias("_withdrawn")),
            )
            table.replace_loads(
                flagged_df.where(F.isnull("_withdrawn")).drop("_withdrawn"),
                affected_loads,
            )

        change_type = (
            F.when(F.isnull(LOAD_NO), "new").otherwise("changed").alias("change")
        )
        n_files = F.lit(batch.n_files).alias("n_files")
        self.ledger.put_load(
            batch.files.select("file_name", "sha256", change_type, n_files), load_no
        )


def with_file_metadata(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join the columns of `files_df` to `df` on SOURCE_FILE = `file_name`, salting the join key for large files."""
    metadata_df = files_df.withColumnRenamed("file_name", SOURCE_FILE)
    lookup_df = count_rows_per_group(df, [SOURCE_FILE]).join(
        metadata_df, SOURCE_FILE, "left"
    )
    return GroupLookup.measure(lookup_df, [SOURCE_FILE]).join(df)
