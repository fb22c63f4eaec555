"""Multi-file loads that can be interrupted at any point and resumed."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.operators.cleaning import clean
from tablewash.operators.group_lookup import GroupLookup, count_rows_per_group
from tablewash.operators.running_total import with_exclusive_running_total
from tablewash.settings import CleaningSettings
from tablewash.sinks.tables import LOAD_NO, Table
from tablewash.sinks.warehouse import SOURCE_FILE, Warehouse

logger = logging.getLogger(__name__)

_LEDGER_COLUMNS = f"{SOURCE_FILE} string, n_files bigint, {LOAD_NO} bigint"


@dataclass(frozen=True)
class FileBatch:
    """A batch of files written under one load number."""

    load_no: int
    files: GroupLookup

    @property
    def n_files(self) -> int:
        """The number of files in the batch."""
        return self.files.size.n_groups


@dataclass(frozen=True)
class ResumableLoad:
    """Loads every file exactly once, keeping all state in its tables.

    Files are loaded in batches. Each batch is written under its load number and then committed to
    the ledger. A restart resumes from the number after the last commit, so its first write
    overwrites any partial output of a failed attempt. Only one run may use a ledger at a time.

    Attributes:
        warehouse: The target, partitioned by LOAD_NO.
        ledger: The table that tracks loaded files, partitioned by LOAD_NO.
        settings: The cleaning rules, applied to each file independently.
    """

    warehouse: Warehouse
    ledger: Table
    settings: CleaningSettings

    def run(self, source_df: DataFrame, n_waves: int = 1) -> int:
        """Load the files in `source_df` that are not yet in the ledger and return the number loaded.

        More batches (`n_waves`) mean less work lost on failure but more scans of `source_df`.
        """
        n_loaded = 0
        for batch in self.plan(source_df, n_waves):
            self.write(source_df, batch)
            self.commit(batch)
            n_loaded += batch.n_files
        return n_loaded

    def plan(self, source_df: DataFrame, n_waves: int) -> Iterator[FileBatch]:
        """Split the pending files into at most `n_waves` batches, ordered by file name."""
        spark = source_df.sparkSession
        self.warehouse.create_for_loads(spark)
        self.ledger.create_if_absent(spark, StructType.fromDDL(_LEDGER_COLUMNS))
        first_load_no = get_next_load_no(spark, self.ledger)
        committed_df = self.ledger.read(spark).where(F.col(LOAD_NO) < first_load_no)
        pending_df = count_rows_per_group(source_df, [SOURCE_FILE]).join(
            committed_df, SOURCE_FILE, "left_anti"
        )
        pending = GroupLookup.measure(pending_df, [SOURCE_FILE])
        n_files = pending.size.n_groups
        n_waves = min(n_waves, n_files)
        if n_waves == 1:
            yield FileBatch(first_load_no, pending)
        elif n_waves > 1:
            ones_df = pending.frame.withColumn("_one", F.lit(1))
            numbered_df = with_exclusive_running_total(
                ones_df, [SOURCE_FILE], "_one", "_file_no"
            )
            for index in range(n_waves):
                start, end = (
                    n_files * boundary // n_waves for boundary in (index, index + 1)
                )
                batch_files_df = numbered_df.where(
                    F.col("_file_no").between(start, end - 1)
                ).drop("_one", "_file_no")
                yield FileBatch(
                    first_load_no + index,
                    GroupLookup.measure(batch_files_df, [SOURCE_FILE]),
                )

    def write(self, source_df: DataFrame, batch: FileBatch) -> None:
        """Clean and write a batch. It is not considered loaded until `commit` is called."""
        cleaned_df = clean(
            batch.files.join(source_df, "left_semi"), self.settings, [SOURCE_FILE]
        )
        self.warehouse.put_load(cleaned_df, batch.load_no)

    def commit(self, batch: FileBatch) -> None:
        """Commit a written batch to the ledger."""
        entries_df = batch.files.frame.select(
            SOURCE_FILE, F.lit(batch.n_files).cast("bigint").alias("n_files")
        )
        self.ledger.put_load(entries_df, batch.load_no)
        logger.info("Committed load %d with %d files", batch.load_no, batch.n_files)


def get_next_load_no(spark: SparkSession, ledger: Table) -> int:
    """Return the load number that follows the last fully committed load.

    Each ledger entry stores its load's `n_files`, so partial commits can be detected.
    """
    complete_loads_df = (
        ledger.read(spark)
        .groupBy(LOAD_NO, "n_files")
        .count()
        .where(F.col("count") == F.col("n_files"))
    )
    return complete_loads_df.agg(F.zeroifnull(F.max(LOAD_NO) + 1)).first()[0]
