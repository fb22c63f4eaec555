"""Group files that contain overlapping records.

Rows that appear in few files are counted pairwise, at a bounded cost per row. A hot row, such as a
template record present in every file, is not expanded into file pairs. Instead:

- Files with identical sets of hot rows are linked and reduced to one representative.
- Files with few hot rows are joined on each subset of those rows that is large enough for a link.
- Files with many hot rows become pivots, in small batches, and are compared with the other files
  containing those rows. A row is pruned once all its files belong to the same group.

The result is exact. Only the last strategy can take quadratic time: when many files each contain a
different large set of hot rows, yet share too few with one another to be linked.
"""

from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.columns import column, columns, row_digest
from tablewash.operators.components import connected_components
from tablewash.operators.group_lookup import (
    GROUP_ROWS,
    GroupLookup,
    count_rows_per_group,
)
from tablewash.workspace import checkpoint, checkpoint_with_metrics, stage

_MAX_PIVOTS_PER_PASS = 256
_MAX_SUBSETS_PER_FILE = 5000


def group_overlapping_files(
    df: DataFrame, file_column: str, min_shared: int = 5, crowd: int = 32
) -> DataFrame:
    """Return each file with `group_file`, the minimum file name in its group, and the group size `n_files`.

    Two files are linked if they share at least `min_shared` distinct rows without null or NaN.
    Groups are the connected components of the resulting graph.

    Args:
        df: The rows of all files.
        file_column: The column that identifies a row's source file.
        min_shared: The minimum number of shared rows required to link two files.
        crowd: A row in more files than this is treated as hot. Affects performance, never the result.
    """
    shared_rows, metrics = checkpoint_with_metrics(
        _find_shared_rows(df, file_column), most_holders=F.max("n_holders")
    )
    pairs = _count_shared_rows_per_pair(shared_rows.where(F.col("n_holders") <= crowd))
    if (metrics["most_holders"] or 0) <= crowd:
        components = connected_components(_build_edges(pairs, min_shared))
    else:
        hot_rows = stage(
            _with_group_size(
                shared_rows.where(F.col("n_holders") > crowd), "file", "n_crowded"
            )
        )
        components = _find_components_with_hot_rows(
            hot_rows, checkpoint(pairs), min_shared
        )
    files = _with_group_file(
        checkpoint(df.select(column(file_column).alias("file")).distinct()), components
    )
    return _with_group_size(files, "group_file", "n_files").withColumnRenamed(
        "file", file_column
    )


def _with_group_size(
    rows: DataFrame, key: str, alias: str, at_least: int = 1
) -> DataFrame:
    group_sizes = (
        count_rows_per_group(rows, [key])
        .where(F.col(GROUP_ROWS) >= at_least)
        .withColumn(alias, F.col(GROUP_ROWS))
    )
    return GroupLookup.measure(group_sizes, [key]).join(rows)


def _with_group_file(rows: DataFrame, groups: DataFrame) -> DataFrame:
    roots = count_rows_per_group(rows, ["file"]).join(
        groups.withColumnRenamed("node", "file"), "file", "left"
    )
    labelled_df = GroupLookup.measure(roots, ["file"]).join(rows)
    return labelled_df.withColumn("group_file", F.coalesce("root", "file")).drop("root")


def _find_shared_rows(df: DataFrame, file_column: str) -> DataFrame:
    """Return `file`, `row` and `n_holders` for complete rows that appear in multiple files."""
    data_cols = df.drop(file_column).columns
    # Most rows are unique. Counting 8-byte hashes filters them out without shuffling full rows.
    hashed_df = df.dropna().withColumn("_hash", F.xxhash64(*columns(data_cols)))
    duplicates_df = _with_group_size(hashed_df, "_hash", "_n_alike", at_least=2)
    file_rows = duplicates_df.select(
        column(file_column).alias("file"), row_digest(df, data_cols).alias("row")
    ).distinct()
    return _with_group_size(checkpoint(file_rows), "row", "n_holders", at_least=2)


def _count_shared_rows_per_pair(infrequent_rows: DataFrame) -> DataFrame:
    """Return `file`, `other` and `n_shared` per file pair. Assumes each row appears in few files."""
    files_per_row = infrequent_rows.groupBy("row").agg(
        F.sort_array(F.collect_list("file")).alias("holders")
    )
    return (
        files_per_row.groupBy("holders")
        .count()
        .select("*", F.posexplode("holders").alias("n_lower", "file"))
        .select(
            "file",
            F.explode(F.slice("holders", 1, F.col("n_lower"))).alias("other"),
            "count",
        )
        .groupBy("file", "other")
        .agg(F.sum("count").alias("n_shared"))
    )


def _build_edges(pairs: DataFrame, min_shared: int) -> DataFrame:
    return pairs.where(F.col("n_shared") >= min_shared).select("file", "other")


def _add_hot_row_counts(pairs: DataFrame, hot_rows: DataFrame) -> DataFrame:
    """Add the number of hot rows present in both files to each pair's `n_shared`."""
    file_rows = hot_rows.select("file", "row")
    pair_keys = pairs.select("file", "other")
    pair_counts = count_rows_per_group(pair_keys, ["file"]).withColumn(
        "n_partners", F.col(GROUP_ROWS)
    )
    lookup_df = (
        GroupLookup.measure(pair_counts, ["file"])
        .join(file_rows)
        .withColumnRenamed("n_partners", GROUP_ROWS)
    )
    candidate_rows = GroupLookup.measure(lookup_df, ["file"]).join(pair_keys)
    shared_rows = candidate_rows.join(
        file_rows.withColumnRenamed("file", "other"), ["other", "row"], "left_semi"
    )
    partial_counts = pairs.unionByName(
        shared_rows.select("file", "other", F.lit(1).alias("n_shared"))
    )
    return partial_counts.groupBy("file", "other").agg(
        F.sum("n_shared").alias("n_shared")
    )


def _subsets(hot_rows: DataFrame, size: int) -> DataFrame:
    """Return `file` and a digest `key` for each `size`-element subset of a file's hot rows, which must be few."""
    subsets_df = hot_rows.groupBy("file").agg(
        F.lit(b"").alias("key"), F.sort_array(F.collect_list("row")).alias("rest")
    )
    for n_remaining in reversed(range(size)):
        next_rows = F.posexplode(
            F.slice("rest", 1, F.size("rest") - n_remaining)
        ).alias("index", "row")
        subsets_df = subsets_df.select("*", next_rows).select(
            "file",
            F.concat("key", "row").alias("key"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        )
    return subsets_df.select("file", F.unhex(F.sha2("key", 256)).alias("key"))


def _link_to_min_file(file_keys: DataFrame) -> DataFrame:
    """Build an edge from each `file` to `other`, the minimum file name with the same `key`."""
    min_files = file_keys.groupBy("key").agg(
        F.count("*").alias(GROUP_ROWS), F.min("file").alias("other")
    )
    edges = GroupLookup.measure(min_files.where(F.col(GROUP_ROWS) > 1), ["key"]).join(
        file_keys
    )
    return (
        edges.where(F.col("file") != F.col("other")).select("file", "other").distinct()
    )


def _find_components_with_hot_rows(
    hot_rows: DataFrame, pairs: DataFrame, min_shared: int
) -> DataFrame:
    """Find connected components, counting hot rows both for existing `pairs` and for files sharing only hot rows."""
    eligible_df = hot_rows.where(F.col("n_crowded") >= min_shared)
    set_digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(3))
    )
    same_set_edges = checkpoint(
        _link_to_min_file(eligible_df.groupBy("file").agg(set_digest.alias("key")))
    )
    deduped_df = (
        _with_group_file(eligible_df, same_set_edges.toDF("node", "root"))
        .where("group_file = file")
        .drop("group_file")
    )

    pivot_threshold = next(
        n_rows
        for n_rows in count(min_shared)
        if comb(n_rows, min_shared) > _MAX_SUBSETS_PER_FILE
    )
    has_many_hot_rows = F.col("n_crowded") >= pivot_threshold
    subset_edges = _link_to_min_file(
        _subsets(deduped_df.where(~has_many_hot_rows), min_shared)
    )
    components = connected_components(
        _build_edges(_add_hot_row_counts(pairs, hot_rows), min_shared)
        .union(same_set_edges)
        .union(subset_edges)
    )
    if deduped_df.where(has_many_hot_rows).isEmpty():
        return components

    # Prefix filtering: files that share k rows must share one outside their k - 1 most frequent rows.
    frequency_window = Window.partitionBy("file").orderBy(F.desc("n_holders"), "row")
    most_frequent_rows = deduped_df.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).where(F.col("rank") < min_shared)
    pending_df = deduped_df.join(most_frequent_rows, ["file", "row"], "left_anti")

    n_pivots = 1
    while True:
        labelled_df = stage(_with_group_file(pending_df, components))
        pivots = _pivots_of_divided_rows(labelled_df, has_many_hot_rows, n_pivots)
        if pivots.size.n_groups == 0:
            return components
        pivot_matches = pivots.join(labelled_df)
        candidate_pairs = (
            pivot_matches.where(F.col("group_file") != F.col("other_group"))
            .select("file", "other")
            .distinct()
        )
        overlap_counts = _add_hot_row_counts(
            checkpoint(candidate_pairs).withColumn("n_shared", F.lit(0)), hot_rows
        )
        components = connected_components(
            components.union(_build_edges(overlap_counts, min_shared))
        )
        pending_df = (
            pivot_matches.groupBy("file", "row", "n_crowded")
            .agg(F.bool_or(F.col("file") == F.col("other")).alias("was_pivot"))
            .where(~F.col("was_pivot"))
            .drop("was_pivot")
        )
        n_pivots = min(n_pivots * 4, _MAX_PIVOTS_PER_PASS)


def _pivots_of_divided_rows(
    labelled_df: DataFrame, has_many_hot_rows: Column, n_pivots: int
) -> GroupLookup:
    """For each row that spans multiple groups, select its files with the most hot rows as pivots."""
    cross_group_rows = (
        labelled_df.groupBy("row")
        .agg(
            F.count("*").alias(GROUP_ROWS),
            (F.min("group_file") != F.max("group_file")).alias("is_divided"),
        )
        .where("is_divided")
    )
    size_window = Window.partitionBy("row").orderBy(F.desc("n_crowded"), "file")
    top_files = (
        labelled_df.where(has_many_hot_rows)
        .withColumn("rank", F.row_number().over(size_window))
        .where(F.col("rank") <= n_pivots)
    )
    pivots = top_files.join(cross_group_rows, "row").select(
        "row",
        GROUP_ROWS,
        F.col("file").alias("other"),
        F.col("group_file").alias("other_group"),
    )
    return GroupLookup.measure(pivots, ["row"])
