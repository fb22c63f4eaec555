"""Reprocess quarantined rows, loading the repairable ones into the warehouse exactly once."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewash.functions.columns import all_of, column, columns
from tablewash.functions.numbers import is_finite, typed_literal
from tablewash.sinks.tables import LOAD_NO
from tablewash.sinks.warehouse import UNASSIGNED_LOAD_NO, Warehouse
from tablewash.workspace import exists, rename_if_present, make_unique_name


class ReplayResult(NamedTuple):
    """The result of a replay: every rejected row after any repairs, with its `status`, and the count per status."""

    outcome: DataFrame
    n_released: int
    n_held: int


@dataclass(frozen=True)
class Quarantine:
    """The rejected rows of a warehouse partitioned by LOAD_NO.

    A replay records all its decisions in a write-ahead journal, applies them idempotently and
    writes its counts last as a commit marker. The next replay first completes any uncommitted one,
    so a replay can be interrupted at any point without losing or duplicating rows. Replays must
    not run concurrently.

    Attributes:
        journal: The directory that stores each replay's `outcome` and `counts`.
        fillable: The columns whose invalid values are imputed with the mean of the warehouse's
            finite values, mapped to the type that the mean is cast to.
    """

    warehouse: Warehouse
    journal: str
    fillable: Mapping[str, DataType]

    def replay(self, spark: SparkSession) -> ReplayResult:
        """Release rejected rows whose invalid values can all be imputed, and leave the rest unchanged.

        Released rows get negative load numbers, which never collide with those of regular loads.
        """
        replay_no = next(
            n for n in count(1) if not exists(spark, f"{self.journal}/{n}/counts")
        )
        if exists(spark, f"{self.journal}/{replay_no}/outcome"):
            self._carry_out(spark, replay_no)
            replay_no += 1
        _write_atomically(self._decide(spark), f"{self.journal}/{replay_no}/outcome")
        return self._carry_out(spark, replay_no)

    def _decide(self, spark: SparkSession) -> DataFrame:
        rejects_df = self.warehouse.rejects.read(spark)
        fill_values = self._fills(spark)
        column_specs = self.warehouse.schema.columns
        is_invalid = {
            spec.name: spec.is_missing(rejects_df) | spec.is_out_of_range(rejects_df)
            for spec in column_specs
        }
        is_repairable = all_of(
            ~is_invalid[name] for name in is_invalid if name not in fill_values
        )
        classified_df = rejects_df.withColumn(
            "status", F.when(is_repairable, "released").otherwise("held")
        )
        is_released = F.col("status") == "released"
        return classified_df.withColumns(
            {
                name: F.when(is_released & is_invalid[name], value).otherwise(
                    column(name)
                )
                for name, value in fill_values.items()
            }
        )

    def _fills(self, spark: SparkSession) -> dict[str, Column]:
        def finite_mean(name: str) -> Column:
            value = column(name).cast("double")
            return F.avg(F.when(is_finite(value), value)).cast(self.fillable[name])

        means = zip(
            self.fillable,
            self.warehouse.table.read(spark)
            .select(*map(finite_mean, self.fillable))
            .first()
            or (),
        )
        return {
            name: typed_literal(value, self.fillable[name])
            for name, value in means
            if value is not None
        }

    def _carry_out(self, spark: SparkSession, replay_no: int) -> ReplayResult:
        warehouse = self.warehouse
        outcome_df = spark.read.parquet(f"{self.journal}/{replay_no}/outcome")
        is_released = F.col("status") == "released"
        counts_df = outcome_df.select(
            F.count_if(is_released).alias("n_released"),
            F.count_if(~is_released).alias("n_held"),
        )
        (affected_loads,) = (
            outcome_df.where(is_released).select(F.collect_set(LOAD_NO)).first()
        )
        if affected_loads:
            released_df = warehouse.schema.cast(outcome_df.where(is_released))
            output_cols = columns([*warehouse.lineage, *warehouse.schema.names])
            warehouse.catalog_table.put_load(
                released_df.select(*output_cols), UNASSIGNED_LOAD_NO - replay_no
            )
            warehouse.rejects.replace_loads(
                outcome_df.where(~is_released).drop("status"), affected_loads
            )
        _write_atomically(counts_df, f"{self.journal}/{replay_no}/counts")
        return ReplayResult(
            outcome_df,
            *spark.read.parquet(f"{self.journal}/{replay_no}/counts").first(),
        )


def _write_atomically(df: DataFrame, output_dir: str) -> None:
    """Write `df` to a staging directory and rename it, so that `output_dir` exists only once it is complete."""
    staging_dir = f"{output_dir}.{make_unique_name('unfinished')}"
    df.write.parquet(staging_dir)
    rename_if_present(df.sparkSession, staging_dir, output_dir)
