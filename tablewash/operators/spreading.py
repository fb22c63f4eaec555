"""Skew-aware aggregation of high-cardinality data with bounded partition sizes.

Spark runs a partial aggregation in the scan task before shuffling. With few duplicates this saves
nothing: the task buffers its entire input split, many times larger than on disk, and spills it.
This module instead repartitions first, choosing the partition count from the data size. Only hot
keys, which would overload a task, still use map-side aggregation.

Sizes are estimated from a sample, which affects partitioning but never the results.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tablewash.functions.columns import columns, get_columns_of_type

TASK_BYTES_SETTING = "spark.tablewash.taskBytes"
DEFAULT_TASK_BYTES = 48 * 1024 * 1024

_PARTITION_KEY = "_place"
_SAMPLED_BYTES_PER_TASK = 128 * 1024
# Inputs that fit in this many tasks use Spark's default aggregation.
_SMALL_INPUT_TASKS = 4
# Tasks may grow to this multiple of their target size before a sort-based shuffle is allowed.
_MAX_TASK_SIZE_FACTOR = 16


class KeyDistribution(NamedTuple):
    """The estimated distribution of a table's rows over a key.

    Attributes:
        fingerprint: A hash expression that gives equal keys the same value.
        n_tasks: The number of tasks needed, or 0 if the data is small once deduplicated by key.
        crowded: The fingerprints of hot keys, each large enough to fill a task.
        n_bytes: The estimated total size of the rows.
    """

    fingerprint: Column
    n_tasks: int = 0
    crowded: Sequence[int] = ()
    n_bytes: float = 0

    @property
    def is_crowded(self) -> Column:
        """Whether a row has a hot key."""
        return self.fingerprint.isin(list(self.crowded))


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the target uncompressed data size per task, in bytes."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_task_count(spark: SparkSession, n_bytes: float) -> int:
    """Estimate the number of tasks needed for `n_bytes` of rows.

    Where possible, the count stays within the bypass merge threshold so that Spark shuffles without buffering.
    """
    ideal_task_count = n_bytes / get_target_task_bytes(spark)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return math.ceil(
        max(
            min(ideal_task_count, bypass_threshold),
            ideal_task_count / _MAX_TASK_SIZE_FACTOR,
            spark.sparkContext.defaultParallelism,
        )
    )


def measure_key_distributions(
    df: DataFrame, *keys: Sequence[str]
) -> list[KeyDistribution]:
    """Estimate the distribution of each key, given as a list of column names, in a single scan."""
    distributions = [KeyDistribution(_fingerprint(df, key)) for key in keys]
    if df.isStreaming:
        return distributions
    spark = df.sparkSession
    target_bytes = get_target_task_bytes(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_BYTES_PER_TASK / target_bytes)
    fingerprints = F.posexplode(
        F.array(*(dist.fingerprint for dist in distributions))
    ).alias("key_no", "fingerprint")
    key_sizes_df = (
        df.sample(sample_fraction, seed=0)
        .select(
            fingerprints, (_estimate_row_bytes(df) / sample_fraction).alias("width")
        )
        .groupBy("key_no", "fingerprint")
        .agg(F.sum("width").alias("n_bytes"), F.max("width").alias("width"))
    )
    is_hot_key = F.col("n_bytes") - F.col("width") > target_bytes
    aggregates = (
        F.sum("n_bytes"),
        F.sum("width"),
        F.collect_list(F.when(is_hot_key, F.col("fingerprint"))),
    )
    for key_index, n_bytes, distinct_bytes, hot_keys in (
        key_sizes_df.groupBy("key_no").agg(*aggregates).collect()
    ):
        n_tasks = (
            estimate_task_count(spark, n_bytes)
            if distinct_bytes > _SMALL_INPUT_TASKS * target_bytes
            else 0
        )
        distributions[key_index] = KeyDistribution(
            distributions[key_index].fingerprint, n_tasks, sorted(hot_keys), n_bytes
        )
    return distributions


def aggregate_per_record(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    local_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply an aggregation whose grouping key includes `key_cols`.

    Args:
        df: The input DataFrame.
        key_cols: The columns that identify a record.
        aggregate: The aggregation. Its input may have an extra partition key column, which it
            must also group by.
        local_aggregate: A cheaper equivalent of `aggregate`, used when no group spans partitions.
        by: A subset of `key_cols`. Each such group that fits in a task is kept in one partition,
            so that downstream per-group aggregations reduce the data before shuffling.
    """
    record_dist, *group_dists = measure_key_distributions(
        df, key_cols, *([by] if by else [])
    )
    if not record_dist.n_tasks:
        return aggregate(df)
    partition_key = record_dist.fingerprint
    for group_dist in group_dists:
        partition_key = F.when(group_dist.is_crowded, partition_key).otherwise(
            group_dist.fingerprint
        )
    partitioned_df = df.where(~record_dist.is_crowded).repartition(
        record_dist.n_tasks, partition_key
    )
    result_df = (local_aggregate or aggregate)(
        partitioned_df.select(partition_key.alias(_PARTITION_KEY), "*")
    )
    if record_dist.crowded:
        result_df = result_df.union(
            aggregate(
                df.where(record_dist.is_crowded).select(
                    partition_key.alias(_PARTITION_KEY), "*"
                )
            )
        )
    return result_df.drop(_PARTITION_KEY)


def aggregate_per_group(
    df: DataFrame, by: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation that handles each `by` group independently.

    Each group that fits in a task is aggregated within a single partition.
    """
    if not by:
        return aggregate(df)
    spark, (group_dist,) = df.sparkSession, measure_key_distributions(df, by)
    if group_dist.n_bytes <= _SMALL_INPUT_TASKS * get_target_task_bytes(spark):
        return aggregate(df)
    result_df = aggregate(
        df.where(~group_dist.is_crowded).repartition(
            estimate_task_count(spark, group_dist.n_bytes), *columns(by)
        )
    )
    return (
        result_df.union(aggregate(df.where(group_dist.is_crowded)))
        if group_dist.crowded
        else result_df
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column, 16 per array element, plus string and binary lengths."""
    sizes = [
        F.octet_length(value)
        for value in columns(get_columns_of_type(df, StringType, BinaryType))
    ]
    sizes += [
        F.array_size(array) * 16.0
        for array in columns(get_columns_of_type(df, ArrayType))
    ]
    return sum(map(F.zeroifnull, sizes), F.lit(8.0 * (len(df.columns) + 1)))


def _fingerprint(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the key columns, skipping collated strings because equal values can hash differently."""
    hashable_cols = [
        name
        for name, dtype in df.select(*columns(key_cols)).dtypes
        if " collate " not in dtype
    ]
    return F.xxhash64(*columns(hashable_cols), F.lit(0))
