"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates become a single point. The top of the tree
is fitted on a sample and partitions the points into shards. Each point is indexed in its home shard
and sent as a query to every later shard whose boundary is within the Hamming distance threshold.
Each shard then builds a subtree over its own points and streams the queries from other shards
through it. The sample only affects shard balance: every matching pair is found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    DOCUMENT_KEY,
    ascii_lower,
    with_document_key,
    salted_join,
    restore_columns,
    tokenize,
)
from tablewash.llm.vantage_tree import PointSet, VantageTree
from tablewash.operators.components import connected_components
from tablewash.operators.group_lookup import GROUP_ROWS
from tablewash.workspace import observe_metrics, stage

# Sample size per shard for fitting the top of the tree, capped at MAX_SAMPLE points in total.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 22

SHARD_POINTS = 1 << 20

# Chunks to combine, amortising the fixed cost of each tree traversal and Arrow batch.
_CHUNKS_PER_BATCH = 64


def fingerprints(keyed_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return a sortable `key`, the SimHash `fingerprint` and the row count `n_copies` per document key.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the full text's
    shingles. A shingle is `shingle_words` ASCII-lowercased words joined by spaces, and is weighted
    by frequency. Shorter texts form a single shingle. Null text or text with no words has fingerprint 0.
    """
    key_cols = (*DOCUMENT_KEY, "doc_id")
    words_df = keyed_df.select(
        *key_cols, tokenize(ascii_lower(F.col("text"))).alias("words")
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    )
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("first") + offset) for offset in range(shingle_words)),
    )
    hashed_df = words_df.withColumn("first", starts).withColumn(
        "hash", F.when(F.size("words") > 0, F.xxhash64(shingle))
    )

    # Each 64-bit sum packs the counters for two bit positions, one in each 32-bit half.
    sum_exprs = [
        f"sum(shiftrightunsigned(hash, {bit}) & {1 + 2**32}) AS sum_{bit}"
        for bit in range(32)
    ]
    counts_df = hashed_df.groupBy(*key_cols).agg(
        *map(F.expr, ["count(*) AS n", "count_if(first = 0) AS n_copies", *sum_exprs])
    )
    bit_counts = (
        f"shiftrightunsigned(sum_{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}"
        for bit in range(64)
    )
    simhash_expr = " | ".join(
        f"if(2 * ({count}) > n, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    return counts_df.select(
        F.struct(*key_cols).alias("key"),
        F.expr(simhash_expr).alias("fingerprint"),
        "n_copies",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. Null and empty texts have
    fingerprint 0 and are linked as usual. Duplicate rows are preserved. A row with a null `doc_id`
    still links other rows, and `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns an empty result.

    Args:
        shard_points: Approximate maximum number of distinct fingerprints per shard. Does not affect
            the result.
    """
    clustered_df = _cluster_fingerprints(
        with_document_key(docs), shingle_words, max_distance, shard_points
    )
    exploded_df = clustered_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
    )
    return exploded_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns of `docs`.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily.
    """
    keyed_df = with_document_key(docs)
    clustered_df = _cluster_fingerprints(
        keyed_df, shingle_words, max_distance, shard_points
    )
    is_first = F.col("key") == F.col("first")
    duplicates_df = stage(
        clustered_df.where(~is_first | (F.col("n_copies") > 1)).select(
            "key.*", is_first.alias("is_first")
        )
    )
    if not duplicates_df.where("is_first").isEmpty():
        keyed_df = keyed_df.dropDuplicates(list(DOCUMENT_KEY))
    return restore_columns(
        keyed_df.join(
            duplicates_df.where(~F.col("is_first")), list(DOCUMENT_KEY), "left_anti"
        ),
        docs,
    )


def find_close_pairs(
    points: DataFrame, n_points: int, max_distance: int, shard_points: int
) -> DataFrame:
    """Return all unique pairs within Hamming distance `max_distance` among `n_points` distinct fingerprints."""
    sc = points.sparkSession.sparkContext
    n_shards = max(math.ceil(n_points / shard_points), sc.defaultParallelism)
    sample_df = points.orderBy(F.xxhash64("fingerprint")).limit(
        min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    )
    top_tree = VantageTree.fit(
        _fingerprints_as_uint64(sample_df.select("fingerprint").toArrow()),
        SAMPLE_PER_SHARD,
    )
    tree_bc = sc.broadcast(tuple(top_tree))

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*tree_bc.value)
        for batch in filter(len, batches):
            values = _fingerprints_as_uint64(batch)
            home_shard = np.empty(len(batch), np.int64)
            for shard, indices in tree.reach(values, 0):
                home_shard[indices] = shard
            shards, indices = zip(*tree.reach(values, max_distance))
            shard = np.repeat(shards, list(map(len, indices)))
            row_idx = np.concatenate(indices)
            columns = {
                "shard": shard,
                "fingerprint": values[row_idx].view(np.int64),
                "is_home": shard == home_shard[row_idx],
            }
            yield pa.record_batch(columns).filter(shard >= home_shard[row_idx])

    routed_df = points.select("fingerprint").mapInArrow(
        route_points, "shard long, fingerprint long, is_home boolean"
    )
    sorted_df = routed_df.repartition(n_shards, "shard").sortWithinPartitions(
        "shard", F.desc("is_home")
    )
    return sorted_df.mapInArrow(
        partial(_search_shards, max_distance=max_distance), "left long, right long"
    )


def _cluster_fingerprints(
    keyed_df: DataFrame, shingle_words: int, max_distance: int, shard_points: int
) -> DataFrame:
    """Return the `fingerprints` rows with `first`, the smallest `key` in each row's connected component."""
    fingerprints_df = stage(fingerprints(keyed_df, shingle_words))
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias(GROUP_ROWS)
    )
    observed_df, metrics = observe_metrics(distinct_df, n=F.count("*"))
    points = stage(observed_df)
    components_df = connected_components(
        stage(find_close_pairs(points, metrics.get["n"], max_distance, shard_points))
    )

    labelled_df = points.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_df = stage(
        labelled_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = labelled_df.groupBy("root").agg(
        F.min("first").alias("first"),
        F.count("*").alias(GROUP_ROWS),
        F.sum(GROUP_ROWS).alias("n_rows"),
    )
    lookup_df = salted_join(
        labelled_df.drop("first"),
        groups_df.where(F.col("n_rows") > 1).drop("n_rows"),
        ["root"],
    )
    joined_df = salted_join(
        fingerprints_df, lookup_df.drop("root"), ["fingerprint"], "left"
    )
    return joined_df.withColumn("first", F.coalesce("first", "key"))


def _search_shards(
    visits: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield matching pairs per shard. Only a shard's own points, which must come first, stay in memory."""
    for (_, is_home), runs in groupby(_iter_shard_runs(visits), itemgetter(0)):
        chunks = map(itemgetter(1), runs)
        if is_home:
            points = np.concatenate(list(chunks))
            shard_index = PointSet(points)
            matches = (
                pairs[:, pairs[0] < pairs[1]]
                for pairs in shard_index.near(points, max_distance)
            )
        else:
            query_batches = map(np.concatenate, batched(chunks, _CHUNKS_PER_BATCH))
            matches = (
                pairs
                for queries in query_batches
                for pairs in shard_index.near(queries, max_distance)
            )
        for pair_chunks in batched(matches, _CHUNKS_PER_BATCH):
            left, right = np.hstack(pair_chunks).view(np.int64)
            yield pa.record_batch({"left": left, "right": right})


def _iter_shard_runs(
    visits: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Yield the (`shard`, `is_home`) key and fingerprints for each run of equal keys within a batch."""
    for batch in filter(len, visits):
        shard = batch["shard"].to_numpy()
        is_home = batch["is_home"].to_numpy(zero_copy_only=False)
        boundaries = np.flatnonzero(np.diff(shard) | np.diff(is_home)) + 1
        for start, values in zip(
            [0, *boundaries], np.split(_fingerprints_as_uint64(batch), boundaries)
        ):
            yield (shard[start], is_home[start]), values


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
