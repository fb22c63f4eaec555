"""Clean a typed table and write the result."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.cleaning import clean
from tablewash.settings import CleaningSettings
from tablewash.sinks.tables import Table
from tablewash.sinks.warehouse import Warehouse
from tablewash.workspace import create_local_df

logger = logging.getLogger(__name__)


class CleaningCounts(NamedTuple):
    """Row counts before and after cleaning."""

    rows_before: int
    rows_after: int


class LoadCounts(NamedTuple):
    """Row counts for a load: read, remaining after cleaning, rejected and appended."""

    rows_before: int
    rows_after: int
    rows_rejected: int
    rows_appended: int


def clean_into_table(
    df: DataFrame, table: Table, settings: CleaningSettings, by: Sequence[str] = ()
) -> CleaningCounts:
    """Clean `df` and write the result to `table`, which must be new or empty."""
    spark = df.sparkSession
    cleaned_df = clean(df, settings, by)
    table.create_if_absent(spark, cleaned_df.schema)
    if table.read(spark).inputFiles():
        raise FileExistsError(f"{table.location or table.name} already holds data")
    table.append(cleaned_df)
    counts = CleaningCounts(df.count(), table.read(spark).count())
    logger.info("Cleaned into %s: %s", table.name, counts)
    return counts


def load_batch(
    df: DataFrame,
    warehouse: Warehouse,
    settings: CleaningSettings,
    by: Sequence[str] = (),
) -> LoadCounts:
    """Clean `df`, append valid rows to the warehouse, quarantine the rest and record the row counts."""
    spark = df.sparkSession
    warehouse.batches.prepare(counts_to_dataframe(spark, LoadCounts(0, 0, 0, 0)))
    # Count explicitly: cleaning may start with a sample, and Spark optimizes away an empty sample
    # along with any observed count.
    n_read = df.count()
    n_appended, n_rejected = warehouse.append(clean(df, settings, by))
    counts = LoadCounts(n_read, n_appended + n_rejected, n_rejected, n_appended)
    warehouse.batches.append(counts_to_dataframe(spark, counts))
    logger.info("Loaded a batch: %s", counts)
    return counts


def counts_to_dataframe(
    spark: SparkSession, counts: CleaningCounts | LoadCounts
) -> DataFrame:
    """Convert the counts to a single-row DataFrame for writing."""
    return create_local_df(
        spark, [counts], ", ".join(f"{name} bigint" for name in counts._fields)
    )
