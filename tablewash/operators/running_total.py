"""Compute global running totals without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.columns import column, columns
from tablewash.workspace import checkpoint


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of the integer column `value_col` over all preceding rows.

    `order_by` must be a unique key. Each range partition is summed by its own task, and only one
    subtotal per shuffle partition is collected to the driver.
    """
    sort_cols = columns(order_by)
    partitioned_df = checkpoint(
        df.repartitionByRange(*sort_cols).withColumn("_range", F.spark_partition_id())
    )
    subtotals = dict(
        partitioned_df.groupBy("_range").agg(F.sum(column(value_col))).collect()
    )
    offsets = accumulate(
        (
            subtotals.get(partition_id, 0)
            for partition_id in range(max(subtotals, default=0))
        ),
        initial=0,
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[F.col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.zeroifnull(F.sum(column(value_col)).over(window))
    ).drop("_range")
