"""Readers for the Parquet tables in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.settings import Limits


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_limits(rules_df: DataFrame, column_names: Sequence[str]) -> dict[str, Limits]:
    """Read the limits for `column_names` from a table of `column_name`, `min_value` and `max_value`.

    The table has at most one rule per column, so at most `len(column_names)` rows are collected.
    """
    rules = rules_df.where(F.col("column_name").isin(list(column_names))).collect()
    return {rule.column_name: Limits(rule.min_value, rule.max_value) for rule in rules}
