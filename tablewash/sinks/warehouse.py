"""The warehouse table and its companion tables for rejected rows and per-file load reports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewash.functions.columns import column, columns
from tablewash.operators.conform import FAILURE_COLUMN, TargetSchema, split_by_failure
from tablewash.sinks.tables import LOAD_NO, Sink, Table, with_load_no
from tablewash.workspace import observe_metrics, staged

SOURCE_FILE = "source_file"

# Sentinel LOAD_NO for rows rejected from an unnumbered load.
UNASSIGNED_LOAD_NO = -1

_IS_REJECTED = "is_rejected_row"


class ValidatedBatch(NamedTuple):
    """Accepted and rejected rows, formatted for the warehouse's `table` and `rejects`, with row counts."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


@dataclass(frozen=True)
class Warehouse:
    """A load target that routes every row to exactly one of `table` and `rejects`.

    Each table has the same columns for every load type. A load validates the columns of all its
    target tables before writing to any of them.

    Attributes:
        schema: The target schema that rows in `table` must satisfy.
        table: The accepted rows, cast to the schema's types.
        rejects: The rejected rows: SOURCE_FILE, the schema's columns in their wide types, the first
            `bad_column`, its `reason`, the full `original` row as JSON, and LOAD_NO.
        reports: One row per file processed by a load.
        batches: One row of counts per typed batch that was loaded.
        lineage: String columns such as SOURCE_FILE that `table` stores before the schema's columns.
    """

    schema: TargetSchema
    table: Sink
    rejects: Table
    reports: Table
    batches: Table
    lineage: tuple[str, ...] = ()

    @classmethod
    def named(
        cls,
        name: str,
        schema: TargetSchema,
        location: str | None = None,
        lineage: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Build a warehouse of catalog tables `name`, `<name>_rejects`, etc., in subdirectories of `location`.

        Partition by LOAD_NO to use `put_load`. The reports table is then also partitioned by LOAD_NO.
        """

        def get_location(subdir: str) -> str | None:
            return f"{location}/{subdir}" if location else None

        report_partition_by = (LOAD_NO,) if LOAD_NO in partition_by else ()
        return cls(
            schema,
            Table(name, get_location("rows"), schema.order_by, tuple(partition_by)),
            Table(f"{name}_rejects", get_location("rejects"), partition_by=(LOAD_NO,)),
            Table(
                f"{name}_reports",
                get_location("reports"),
                partition_by=report_partition_by,
            ),
            Table(f"{name}_batches", get_location("batches")),
            tuple(lineage),
        )

    @property
    def catalog_table(self) -> Table:
        """`table` as a catalog table. Required for partition overwrites, which database tables do not support."""
        if not isinstance(self.table, Table):
            raise TypeError(
                f"This step needs a catalog table, not a {type(self.table).__name__}"
            )
        return self.table

    def create_for_loads(self, spark: SparkSession) -> None:
        """Create the typed table for numbered loads if it is missing, so it can be read before the first load."""
        lineage_fields = [StructField(name, StringType()) for name in self.lineage]
        load_no_field = StructField(LOAD_NO, LongType())
        self.catalog_table.create_if_absent(
            spark, StructType([*lineage_fields, *self.schema.struct, load_no_field])
        )

    @contextmanager
    def screened(self, df: DataFrame) -> Iterator[ValidatedBatch]:
        """Validate and stage `df` once. Within the context, accepted and rejected rows scan separate partitions."""
        schema = (
            self.schema if self.table.holds_infinity else self.schema.without_infinity()
        )
        validated_df = df.withColumn(
            FAILURE_COLUMN, schema.first_failure(df)
        ).withColumn(_IS_REJECTED, F.isnotnull(FAILURE_COLUMN))
        validated_df, counts = observe_metrics(
            validated_df,
            n_accepted=F.count_if(F.isnull(FAILURE_COLUMN)),
            n_rejected=F.count(FAILURE_COLUMN),
        )
        with staged(validated_df, partition_by=[_IS_REJECTED]) as staged_df:
            accepted_df = split_by_failure(
                staged_df.where(~F.col(_IS_REJECTED)), schema
            ).accepted
            rejected_df = self._as_rejects(staged_df.where(_IS_REJECTED), df.columns)
            yield ValidatedBatch(
                accepted_df.select(*columns([*self.lineage, *schema.names])),
                rejected_df,
                **counts.get,
            )

    def append(
        self, df: DataFrame, report_df: DataFrame | None = None
    ) -> tuple[int, int]:
        """Append `df` and return the accepted and rejected counts. Not idempotent: a rerun duplicates the rows."""
        with self.screened(df) as batch:
            for table, output_df in self._prepared(batch, report_df):
                table.append(output_df)
        return batch.n_accepted, batch.n_rejected

    def overwrite(self, df: DataFrame, report_df: DataFrame | None = None) -> None:
        """Overwrite the warehouse with `df`. A failure leaves each table entirely in its old or new state."""
        with self.screened(df) as batch:
            for table, output_df in self._prepared(batch, report_df):
                table.overwrite(output_df)

    def put_load(
        self, df: DataFrame, load_no: int, report_df: DataFrame | None = None
    ) -> None:
        """Write `df` as a numbered load. A rerun overwrites the load, so it is safe to retry after any failure."""
        self.create_for_loads(df.sparkSession)
        with self.screened(df) as batch:
            for table, output_df in self._prepared(batch, report_df, load_no):
                table.put_load(output_df, load_no)

    def _as_rejects(
        self, invalid_df: DataFrame, input_columns: Sequence[str]
    ) -> DataFrame:
        source_file = (
            column(SOURCE_FILE).cast("string")
            if SOURCE_FILE in input_columns
            else F.lit(None).cast("string")
        )
        wide_exprs = {
            target.name: column(target.name).try_cast(target.wide_type)
            for target in self.schema.columns
        }
        exprs = {SOURCE_FILE: source_file, **wide_exprs}
        original_json = F.to_json(F.struct(*columns(input_columns))).alias("original")
        normalized_df = invalid_df.select(
            *(expr.alias(name) for name, expr in exprs.items()),
            original_json,
            FAILURE_COLUMN,
        )
        rejected_df = split_by_failure(normalized_df, self.schema).rejected
        return rejected_df.select(*columns(exprs), "bad_column", "reason", "original")

    def _prepared(
        self,
        batch: ValidatedBatch,
        report_df: DataFrame | None,
        load_no: int | None = None,
    ) -> list[tuple[Sink, DataFrame]]:
        """Prepare the sinks and pair each with its data. The report is last, so it never covers unwritten rows."""
        writes = [
            (self.table, batch.accepted),
            (self.rejects, with_load_no(batch.rejected, UNASSIGNED_LOAD_NO)),
        ]
        if report_df is not None:
            writes.append((self.reports, report_df))
        if load_no is not None:
            writes = [
                (table, with_load_no(output_df, load_no)) for table, output_df in writes
            ]
        for table, output_df in writes:
            table.prepare(output_df)
        return writes
