"""Join a per-group lookup table back onto the input rows, for any number and size of groups."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tablewash.functions.columns import all_of, column, columns, get_columns_of_type
from tablewash.functions.numbers import typed_literal
from tablewash.workspace import checkpoint_with_metrics

GROUP_ROWS = "_group_rows"
BROADCAST_SETTING = "spark.tablewash.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16


class LookupSize(NamedTuple):
    """Size statistics used to choose a lookup's join strategy.

    Attributes:
        n_groups: The number of rows in the lookup.
        n_rows: The sum of GROUP_ROWS.
        text_bytes: The total bytes of variable-length data. Nested values are measured as JSON.
        widest_text: The maximum bytes of variable-length data in a single row.
    """

    n_groups: int = 1
    n_rows: int = 0
    text_bytes: int = 0
    widest_text: int = 0


def lookup_size_expr(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an array expression that aggregates the `LookupSize` fields over rows of `df` matching `condition`."""
    text_columns = columns(get_columns_of_type(df, StringType, BinaryType))
    text_columns += map(
        F.to_json, columns(get_columns_of_type(df, ArrayType, MapType, StructType))
    )
    is_counted = F.lit(True) if condition is None else condition
    text_bytes = F.when(
        is_counted,
        sum(
            (F.zeroifnull(F.octet_length(text)) for text in text_columns), F.expr("0L")
        ),
    )
    sizes = (
        F.count_if(is_counted),
        F.sum(F.when(is_counted, F.col(GROUP_ROWS))),
        F.sum(text_bytes),
        F.max(text_bytes),
    )
    return F.array(*map(F.zeroifnull, sizes))


@dataclass(frozen=True)
class GroupLookup:
    """A lookup table with one row per group, and its measured size.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the input rows. A larger
    one uses a shuffle join, with every large group salted across several tasks.

    Attributes:
        frame: The `keys`, the group's row count GROUP_ROWS, and any per-group value columns.
        keys: The grouping columns, matched null-safely. If empty, `frame` has one row.
        size: An upper bound on the size of `frame`.
        constants: The values as literals, set once the single row of a lookup without keys is computed.
    """

    frame: DataFrame
    keys: tuple[str, ...] = ()
    size: LookupSize = LookupSize()
    constants: Mapping[str, Column] | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup by materializing `df` once and measuring its size."""
        if not keys:
            return cls(df, constants=_as_literals(df.drop(GROUP_ROWS)))
        checkpointed, metrics = checkpoint_with_metrics(df, size=lookup_size_expr(df))
        return cls(checkpointed, tuple(keys), LookupSize(*metrics["size"]))

    @classmethod
    def of_groups(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup of the groups in `df`, with only their keys and row counts."""
        return cls.measure(count_rows_per_group(df, keys), keys)

    def with_frame(self, df: DataFrame) -> Self:
        """Return a lookup with different fixed-width values for the same groups, or a subset of them.

        The measured size is still an upper bound for `df`, so it can be evaluated lazily.
        """
        return type(self)(df, self.keys, self.size)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        default_threshold: int = DEFAULT_BROADCAST_BYTES,
    ) -> DataFrame:
        """Join each row of `df` to its group's lookup values.

        Args:
            how: inner, left, left_semi or left_anti.
            default_threshold: The broadcast threshold in bytes, unless the session sets BROADCAST_SETTING.
        """
        if self.constants is not None:
            return df.withColumns(self.constants)
        lookup = self.frame.drop(GROUP_ROWS)
        if not self.keys:
            return with_scalar_columns(df, lookup)
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(default_threshold))
        )
        if (
            self.size.text_bytes
            + self.size.n_groups * len(lookup.columns) * _BYTES_PER_FIELD
            <= broadcast_threshold
        ):
            return null_safe_join(df, F.broadcast(lookup), self.keys, how)
        return self._salted_join(df, how, broadcast_threshold)

    def _salted_join(
        self, df: DataFrame, how: str, broadcast_threshold: int
    ) -> DataFrame:
        # Fewer than k groups can each hold more than 1/k of the rows, so `hot_keys` is small enough to broadcast.
        k = max(
            1,
            broadcast_threshold
            // (self.size.widest_text + (len(self.keys) + 1) * _BYTES_PER_FIELD),
        )
        rows_per_salt = max(1, math.ceil(self.size.n_rows / k))
        n_salts = F.greatest(F.ceil(F.col(GROUP_ROWS) / rows_per_salt), F.lit(1))
        hot_keys = (
            self.frame.where(n_salts > 1)
            .select(*columns(self.keys), n_salts.alias("_n_salts"))
            .distinct()
        )

        # Salt by input partition ID: it is stable across retries and, unlike a hash, also splits duplicate rows.
        salted = (
            null_safe_join(df, F.broadcast(hot_keys), self.keys, "left")
            .withColumn(
                "_salt", F.spark_partition_id() % F.coalesce("_n_salts", F.lit(1))
            )
            .drop("_n_salts")
        )
        replicated = self.frame.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return null_safe_join(
            salted, replicated.drop(GROUP_ROWS), [*self.keys, "_salt"], how
        ).drop("_salt")


def count_rows_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` and row count (GROUP_ROWS) of every group."""
    return df.groupBy(*columns(keys)).agg(F.count("*").alias(GROUP_ROWS))


def with_scalar_columns(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to `df` using a scalar subquery."""
    subquery = single_row.select(F.struct("*")).scalar()
    return df.withColumn("_facts", subquery).select("*", "_facts.*").drop("_facts")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the key columns from `left`."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(column(right_key))
        for key, right_key in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _as_literals(single_row: DataFrame) -> dict[str, Column]:
    """Collect the numeric values of a single-row DataFrame as typed literals, keyed by column name."""
    if not single_row.columns:
        return {}
    (values,) = single_row.collect()
    fields = zip(single_row.schema, values, strict=True)
    return {field.name: typed_literal(value, field.dataType) for field, value in fields}
