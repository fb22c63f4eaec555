"""Parquet tables registered in the Spark catalog."""

import json
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.columns import alias_columns, columns, quote_identifier
from tablewash.operators.running_total import with_exclusive_running_total
from tablewash.operators.spreading import estimate_task_count
from tablewash.workspace import (
    exists,
    create_local_df,
    make_folder,
    qualify_uri,
    rename_if_present,
    make_unique_name,
    concurrent_output_writers,
)

LOAD_NO = "load_no"

# One third of a cell's in-memory size: sorting needs less memory than aggregation, and this avoids small files.
_SORT_BYTES_PER_CELL = 4


class Sink(Protocol):
    """A readable write target that matches columns by name."""

    holds_infinity: ClassVar[bool]

    def prepare(self, df: DataFrame) -> None:
        """Create the target if it is missing, and raise ValueError if its columns are incompatible with `df`."""

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df`."""

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with `df`, which may read from the existing data."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows."""


@dataclass(frozen=True)
class Table:
    """A catalog table. Every write creates the table if needed and matches columns by name.

    Attributes:
        name: The table's SQL identifier.
        location: The data directory. If None, the catalog's default location is used.
        order_by: Sort columns. Each write is sorted across its output files, so readers can use
            statistics to skip files and row groups.
        partition_by: Partition columns, stored as subdirectories.
    """

    name: str
    location: str | None = None
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    holds_infinity: ClassVar[bool] = True

    def beside(self, suffix: str) -> "Table":
        """Return an unsorted, unpartitioned report table with `_<suffix>` appended to the name and location."""
        return Table(
            f"{self.name}_{suffix}",
            self.location and f"{self.location.rstrip('/')}_{suffix}",
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the catalog."""
        return spark.catalog.tableExists(self.name)

    def create_if_absent(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table if it does not exist. Existing files at its location become part of the table."""
        self._finish_overwrite(spark)
        if self.exists(spark):
            return
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet"
        if self.partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(quote_identifier, self.partition_by))})"
        if self.location:
            make_folder(spark, self.location)
            escaped_location = (
                qualify_uri(spark, self.location)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            statement += f" LOCATION '{escaped_location}'"
        spark.sql(statement)
        if self.partition_by and self.location:
            spark.catalog.recoverPartitions(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self._finish_overwrite(spark)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def prepare(self, df: DataFrame) -> None:
        """Create the table if it is missing, and raise ValueError if its column names do not match `df`."""
        self.create_if_absent(df.sparkSession, df.schema)
        table_columns = df.sparkSession.table(self.name).columns
        if sorted(map(str.lower, table_columns)) != sorted(map(str.lower, df.columns)):
            raise ValueError(
                f"Table {self.name} has the columns {table_columns}, not {df.columns}"
            )

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df`."""
        self._arranged(df).write.insertInto(self.name)

    def append_ranged(self, df: DataFrame) -> None:
        """Append a DataFrame that is already range-partitioned by `order_by`, avoiding another shuffle."""
        self._arranged(df, is_ranged=True).write.insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows as an all-or-nothing operation. `df` may read from this table.

        The data is written to a sibling staging directory and swapped in once complete. The old
        directory is kept as `<folder>.replaced_<id>` and must be deleted manually.
        """
        spark = df.sparkSession
        output_df = self._arranged(df)
        table_path = self._folder(spark)
        staging_path = f"{table_path}.{make_unique_name('unfinished')}"
        output_df.write.parquet(
            staging_path, partitionBy=list(self.partition_by) or None
        )
        rename_if_present(spark, f"{table_path}.next", f"{staging_path}_earlier")
        rename_if_present(spark, staging_path, f"{table_path}.next")
        rename_if_present(
            spark, table_path, f"{table_path}.{make_unique_name('replaced')}"
        )
        self._finish_overwrite(spark)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, committing once all are written. `df` may read from them."""
        if not self.partition_by:
            raise ValueError(f"Table {self.name} has no partitions")
        with (
            nullcontext()
            if self.order_by
            else concurrent_output_writers(df.sparkSession)
        ):
            self._insert_overwrite(self._arranged(df), "dynamic")

    def put_load(self, df: DataFrame, load_no: int) -> None:
        """Overwrite the `load_no` partition with `df`, replacing any previous attempt at that load."""
        if self.partition_by != (LOAD_NO,):
            raise ValueError(f"Table {self.name} must be partitioned by {LOAD_NO}")
        output_df = self._arranged(with_load_no(df, load_no)).drop(LOAD_NO)
        self._insert_overwrite(
            output_df, "static", f"PARTITION ({LOAD_NO} = {load_no:d})"
        )

    def replace_loads(self, df: DataFrame, load_nos: Sequence[int]) -> None:
        """Overwrite the `load_nos` partitions with the matching rows of `df`, dropping loads that have none."""
        matching_df = df.where(F.col(LOAD_NO).isin(list(load_nos)))
        (nonempty_load_nos,) = matching_df.select(F.collect_set(LOAD_NO)).first()
        self.overwrite_partitions(matching_df)
        for load_no in set(load_nos).difference(nonempty_load_nos):
            self.drop_load(df.sparkSession, load_no)

    def drop_load(self, spark: SparkSession, load_no: int) -> None:
        """Delete a load's rows and drop its partition."""
        self.put_load(
            create_local_df(spark, [], spark.table(self.name).schema.toDDL()), load_no
        )
        spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({LOAD_NO} = {load_no:d})"
        )

    def _folder(self, spark: SparkSession) -> str | None:
        if not self.exists(spark):
            return self.location and qualify_uri(spark, self.location)
        (metadata_row,) = spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()
        return json.loads(metadata_row[0])["location"]

    def _finish_overwrite(self, spark: SparkSession) -> None:
        """Swap in the new directory if an overwrite has moved the old one. Also recovers an interrupted swap."""
        table_path = self._folder(spark)
        if (
            not table_path
            or exists(spark, table_path)
            or not exists(spark, f"{table_path}.next")
        ):
            return
        rename_if_present(spark, f"{table_path}.next", table_path)
        if self.exists(spark):
            if self.partition_by:
                spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
            spark.catalog.refreshTable(self.name)

    def _insert_overwrite(
        self, df: DataFrame, mode: str, partition_clause: str = ""
    ) -> None:
        """Run INSERT OVERWRITE with a per-statement mode, without using or changing the session setting."""
        target = (
            f"{self.name} WITH (partitionOverwriteMode = '{mode}') {partition_clause}"
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )

    def _arranged(self, df: DataFrame, is_ranged: bool = False) -> DataFrame:
        self.prepare(df)
        df = df.to(df.sparkSession.table(self.name).schema)
        if self.order_by:
            sort_keys = list(dict.fromkeys([*self.partition_by, *self.order_by]))
            df = (
                df.sortWithinPartitions(*columns(sort_keys))
                if is_ranged
                else range_partition_and_sort(df, sort_keys)
            )
        return df


def with_load_no(df: DataFrame, load_no: int) -> DataFrame:
    """Return `df` with the LOAD_NO column set to `load_no`."""
    return df.withColumn(LOAD_NO, F.lit(load_no).cast("bigint"))


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order_by` and sort within each partition.

    The input partition ID is the tiebreaker. This spreads a skewed key over adjacent partitions,
    even when its rows are identical, and is deterministic across task retries.
    """
    spark = df.sparkSession
    sort_keys = columns(order_by)
    n_tasks = estimate_task_count(
        spark, df.count() * len(df.columns) * _SORT_BYTES_PER_CELL
    )
    partition_count_args = (
        [n_tasks] if n_tasks > spark.sparkContext.defaultParallelism else []
    )
    tagged_df = df.withColumn("_input_partition", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *partition_count_args, *sort_keys, "_input_partition"
    )
    return partitioned_df.drop("_input_partition").sortWithinPartitions(*sort_keys)


def get_stored_key_ranges(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row range of each key in a Parquet table, with files ordered by path.

    Returns:
        The `keys`, `n_rows`, and the 1-based `first_row` and `last_row`. The table is sorted
        if and only if these ranges are consecutive in key order.
    """
    file_path = F.col("_metadata.file_path").alias("_file")
    row_index = F.col("_metadata.row_index")
    offsets_df = with_exclusive_running_total(
        table_df.groupBy(file_path).count(), ["_file"], "count", "_rows_before"
    )
    file_aggs = alias_columns(
        _n=F.count("*"), _first=F.min(row_index), _last=F.max(row_index)
    )
    file_ranges_df = table_df.groupBy(file_path, *columns(keys)).agg(*file_aggs)
    file_start_row = F.col("_rows_before") + 1
    range_aggs = alias_columns(
        n_rows=F.sum("_n"),
        first_row=F.min(file_start_row + F.col("_first")),
        last_row=F.max(file_start_row + F.col("_last")),
    )
    return (
        file_ranges_df.join(offsets_df, "_file")
        .groupBy(*columns(keys))
        .agg(*range_aggs)
    )
