"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The top of the tree is fitted on a small sample. For each of its leaves, a task then fits a subtree
on a bounded sample, and every vector is assigned to a leaf of the combined tree. Leaves are packed
into shards of bounded size, and large leaves are split across several shards.

Each query is routed to the shards that contain its closest leaves, and each shard returns its local
top k. A shard is replicated only if it receives more queries than fit in one task. The number of
leaves to probe is calibrated by increasing it until a sample of the queries reaches the target
recall, measured against an exhaustive search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tablewash.llm.frames import apply_arrow_udf, deterministic_uniform
from tablewash.llm.kmeans_tree import KMeansTree
from tablewash.llm.text import concat_ranges, prefix_sum
from tablewash.operators.group_lookup import (
    GROUP_ROWS,
    GroupLookup,
    count_rows_per_group,
)
from tablewash.workspace import create_local_df, stage

# Approximate cap on the float64 values in one sample, and in the leaf centroids (64 MiB).
MAX_VALUES = 1 << 23

# Leaves over this multiple of the target size are checked for duplicate vectors, which no tree can split.
_CROWDED = 8

_PAIR_BATCH_SIZE = 1 << 20
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the tree shape and task size.

    Attributes:
        max_sample: Approximate maximum sample size for fitting the top of the tree or one subtree.
        branching: Maximum number of children per node.
        leaf_size: Maximum number of sampled vectors per leaf.
        leaf_factor: For n rows, the target number of leaves is `leaf_factor * sqrt(n)`.
        shard_rows: Approximate maximum number of vectors, and of queries, per task. Reduced for
            high-dimensional vectors.
        max_calibration_queries: Maximum number of queries searched exhaustively for calibration.
    """

    max_sample: int = 20_000
    branching: int = 32
    leaf_size: int = 48
    leaf_factor: float = 8.0
    shard_rows: int = 1 << 16
    max_calibration_queries: int = 256


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall it achieved on the query sample."""

    n_visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate `k` nearest `vectors`.

    The score is the exact distance in double precision, with ties broken by the smaller `vec_id`. Rows
    with the query's own id are excluded. Each query returns `k` rows, or all candidates if there are fewer.

    A row is skipped if its id is null, or its vector is null, all zeros, has a null or non-finite
    component, or differs from the most common dimension. Duplicate rows in `vectors` are separate
    candidates, while queries are deduplicated by id, keeping the minimum vector. Other columns are
    ignored. The result is empty if either input is empty.

    Args:
        vectors, queries: DataFrames with `vec_id` and `embedding` columns.
        recall: Target fraction of the true neighbours to find.
    """
    index = VectorIndex.build(vectors, settings)
    if index is None:
        return create_local_df(
            vectors.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    index = index.with_ties_settled(k)
    queries_df = index.prepare(queries)
    return index.search(
        queries_df, k, index.calibrate(queries_df, k, recall).n_visits
    ).drop("leaf")


@dataclass(frozen=True)
class VectorIndex:
    """A k-means `tree` with its indexed `rows` (`vec_id`, `vector`, `leaf`) and per-node row counts."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self | None:
        """Index the valid rows of `vectors`, or return None if there are none."""
        valid_df = _filter_valid_vectors(vectors)
        modal_dim = (
            valid_df.groupBy(F.size("vector").alias("n"))
            .count()
            .orderBy(F.desc("count"), "n")
            .first()
        )
        if modal_dim is None:
            return None
        valid_df = valid_df.where(F.size("vector") == modal_dim.n)
        tree = _build_tree(valid_df, modal_dim["count"], modal_dim.n, settings)
        rows = stage(_with_leaf(valid_df, tree))
        return cls(tree, rows, _count_rows_per_node(rows, tree), settings)

    def with_ties_settled(self, k: int) -> Self:
        """Return an index with the same top-`k` results and excess duplicates pruned from oversized leaves.

        Identical vectors tie for every query, and ties are broken by the smaller id. Only their `k` + 1
        smallest ids can therefore be returned (one may be the query's own), each at most `k` times.
        """
        n_rows = int(self.leaf_rows.sum())
        target_size = max(
            self.settings.leaf_size,
            n_rows / _n_leaves(n_rows, self.tree.centres.shape[1], self.settings),
        )
        oversized_leaves = np.flatnonzero(
            self.leaf_rows > _CROWDED * target_size
        ).tolist()
        if not oversized_leaves:
            return self
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector", "vec_id").orderBy("leaf")
        )
        id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
        is_oversized = F.col("leaf").isin(oversized_leaves)
        pruned_df = self.rows.where(is_oversized)
        for rank, max_rank in ((duplicate_rank, k), (id_rank, k + 1)):
            # Spark also applies each limit before its shuffle, so no single task receives all the duplicates.
            pruned_df = (
                pruned_df.withColumn("rank", rank)
                .where(F.col("rank") <= max_rank)
                .drop("rank")
            )
        rows = self.rows.where(~is_oversized).union(stage(pruned_df))
        return replace(self, rows=rows, leaf_rows=_count_rows_per_node(rows, self.tree))

    def prepare(self, queries: DataFrame) -> DataFrame:
        """Return `query_id`, `vector` and `n_own` (count of indexed rows with that id) per valid query."""
        valid_df = _filter_valid_vectors(queries).where(
            F.size("vector") == self.tree.centres.shape[1]
        )
        deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        counts_df = deduped_df.join(
            self.rows.groupBy("vec_id").count(), "vec_id", "left"
        )
        return stage(
            counts_df.select(
                F.col("vec_id").alias("query_id"),
                "vector",
                F.zeroifnull("count").alias("n_own"),
            )
        )

    def calibrate(self, queries_df: DataFrame, k: int, recall: float) -> Calibration:
        """Increase the number of probed leaves until a sample of the prepared queries reaches `recall` at `k`."""
        sample_df = stage(
            queries_df.orderBy(F.xxhash64("query_id")).limit(
                self.settings.max_calibration_queries
            )
        )
        exact_df = (
            self.search(sample_df, k, len(self.leaf_rows))
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        true_leaf_ranks = []
        for _, vector, _, leaves in sample_df.join(exact_df, "query_id").collect():
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins(np.array(vector)), 1)
            }
            true_leaf_ranks += [rank_by_leaf[leaf] for leaf in leaves]
        required_visits = np.array(true_leaf_ranks or [1])
        n_visits = 1
        while (sample_recall := float(np.mean(required_visits <= n_visits))) < min(
            recall, 1
        ):
            n_visits = math.ceil(1.1 * n_visits)
        return Calibration(n_visits, sample_recall)

    def search(self, queries_df: DataFrame, k: int, n_visits: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id`, `score` and `leaf` for each prepared query's top `k` matches.

        Each query probes its `n_visits` closest leaves, or more if they contain fewer than `k` candidates.
        """
        # Larger shards reduce query replication, but there should still be a shard for every core.
        max_rows = max(
            1,
            min(
                self.settings.shard_rows, MAX_VALUES // (2 * self.tree.centres.shape[1])
            ),
        )
        n_cores = queries_df.sparkSession.sparkContext.defaultParallelism
        shard_rows = min(max_rows, math.ceil(self.leaf_rows.sum() / n_cores))
        shard_layout = prefix_sum(self.leaf_rows)[:-1] // shard_rows, np.maximum(
            1, self.leaf_rows // shard_rows
        )
        index_bc = queries_df.sparkSession.sparkContext.broadcast(
            (tuple(self.tree), self.leaf_rows, *shard_layout)
        )

        def assign_shards(leaves: pa.Array, salts: pa.Array) -> pa.Array:
            *_, first_shard, n_shards = index_bc.value
            return pa.array(
                first_shard[leaves.to_numpy()]
                + salts.to_numpy() % n_shards[leaves.to_numpy()]
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield _visits(batch.slice(row_idx, 1), k, n_visits, *index_bc.value)

        vector_type = queries_df.schema["vector"].dataType.simpleString()
        probes_df = queries_df.repartition("query_id").mapInArrow(
            route_queries,
            f"query_id long, vector {vector_type}, shard long, leaves array<int>",
        )
        # Include the partition id in the salt so that even identical rows are spread across shards.
        shard = apply_arrow_udf(
            assign_shards,
            "long",
            F.col("leaf"),
            F.xxhash64("vec_id", F.spark_partition_id()),
        )
        cogrouped = _cogroup_probe_blocks(
            self.rows.withColumn("shard", shard), stage(probes_df), max_rows
        )
        matches_df = cogrouped.applyInArrow(
            partial(_search_shard, k), _NEIGHBOURS_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "vector",
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )
    vectors_df = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    return vectors_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _cogroup_probe_blocks(
    held: DataFrame, probes_df: DataFrame, block_rows: int
) -> PandasCogroupedOps:
    """Cogroup each shard's indexed vectors (`held`) with its probes, in blocks of up to about `block_rows`."""
    counts_df = count_rows_per_group(probes_df, ["shard"]).withColumn(
        "n_blocks", F.ceil(F.col(GROUP_ROWS) / block_rows)
    )
    shard_lookup = GroupLookup.measure(counts_df, ["shard"])

    def group_by_block(rows: DataFrame, block: Column) -> GroupedData:
        return (
            shard_lookup.join(rows)
            .withColumn("block", block)
            .drop("n_blocks")
            .groupBy("shard", "block")
        )

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return group_by_block(held, all_blocks).cogroup(
        group_by_block(probes_df, F.pmod(F.xxhash64("query_id"), "n_blocks"))
    )


def _max_vectors(n_dimensions: int) -> int:
    return max(1, MAX_VALUES // n_dimensions)


def _n_leaves(n_rows: int, n_dimensions: int, settings: IndexSettings) -> float:
    return min(settings.leaf_factor * n_rows**0.5, _max_vectors(n_dimensions))


def _build_tree(
    rows: DataFrame, n_rows: int, n_dimensions: int, settings: IndexSettings
) -> KMeansTree:
    max_sample = min(settings.max_sample, _max_vectors(n_dimensions))
    n_leaves = _n_leaves(n_rows, n_dimensions, settings)

    # Include the minimum vector so the sample is non-empty even if there are few distinct rows.
    raw_sample_df = rows.where(
        deterministic_uniform("vec_id", "vector")
        < settings.leaf_size * n_leaves / n_rows
    ).select("vector")
    sample_df = stage(raw_sample_df.union(rows.select(F.min("vector"))).distinct())
    sort_key = deterministic_uniform("vector")

    # Size the top tree to have about as many leaves as each subtree.
    n_top = min(
        max_sample,
        math.ceil(
            settings.leaf_size * min(n_leaves, n_rows / settings.leaf_size) ** 0.5
        ),
    )
    top_sample = sample_df.orderBy(sort_key).limit(n_top).toArrow()
    top_tree = KMeansTree.fit(
        _to_matrix(top_sample["vector"].combine_chunks()),
        settings.branching,
        settings.leaf_size,
    )

    def fit_subtree(group: pa.Table) -> pa.Table:
        subtree = KMeansTree.fit(
            _to_matrix(group["vector"].combine_chunks()),
            settings.branching,
            settings.leaf_size,
        )
        flat_fields = {
            name: [values.ravel()] for name, values in subtree._asdict().items()
        }
        return pa.table({"leaf": group["leaf"][:1], **flat_fields})

    row_number = F.row_number().over(Window.partitionBy("leaf").orderBy(sort_key))
    capped_df = (
        _with_leaf(sample_df, top_tree)
        .withColumn("turn", row_number)
        .where(F.col("turn") <= max_sample)
    )
    subtrees = (
        capped_df.groupBy("leaf")
        .applyInArrow(
            fit_subtree, "leaf int, centres array<double>, children array<long>"
        )
        .toArrow()
    )
    return top_tree.grafted(
        {
            leaf: KMeansTree(centres.reshape(-1, n_dimensions), children.reshape(-1, 2))
            for leaf, centres, children in zip(
                *(column.to_numpy() for column in subtrees.columns)
            )
        }
    )


def _with_leaf(rows: DataFrame, tree: KMeansTree) -> DataFrame:
    tree_bc = rows.sparkSession.sparkContext.broadcast(tuple(tree))

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(KMeansTree(*tree_bc.value).leaves_of(_to_matrix(vectors)))

    return rows.withColumn(
        "leaf", apply_arrow_udf(assign_leaves, "int", F.col("vector"))
    )


def _count_rows_per_node(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _visits(
    query: pa.RecordBatch,
    k: int,
    n_visits: int,
    tree: tuple,
    leaf_rows: np.ndarray,
    first_shard: np.ndarray,
    n_shards: np.ndarray,
) -> pa.RecordBatch:
    """Expand a query into one row per target `shard`, with the `leaves` to probe in that shard."""
    leaves = []
    n_remaining = k + query["n_own"][0].as_py()
    for leaf in KMeansTree(*tree).best_bins(_to_matrix(query["vector"])[0]):
        leaves.append(leaf)
        n_remaining -= leaf_rows[leaf]
        if len(leaves) >= n_visits and n_remaining <= 0:
            break
    leaves = np.sort(np.array(leaves, np.int32))
    shards, counts = np.unique(
        concat_ranges(first_shard[leaves], n_shards[leaves]), return_counts=True
    )
    probe_leaves = pa.ListArray.from_arrays(
        prefix_sum(counts), np.repeat(leaves, n_shards[leaves])
    )
    replicas = query.select(["query_id", "vector"]).take(np.zeros_like(shards))
    return replicas.append_column("shard", pa.array(shards)).append_column(
        "leaves", probe_leaves
    )


def _search_shard(k: int, held: pa.Table, probes: pa.Table) -> pa.Table:
    """Return each query's `k` nearest vectors within its probed leaves, breaking ties by `vec_id`."""
    held = held.sort_by("vec_id")
    scores = np.full((len(probes), k), np.inf)
    nearest = np.full((len(probes), k), -1)
    if len(held) and len(probes):
        vectors, queries = (
            _to_matrix(table["vector"].combine_chunks()) for table in (held, probes)
        )
        vec_ids = held["vec_id"].to_numpy()
        query_ids = probes["query_id"].to_numpy()
        for query_rows, vector_rows in _iter_leaf_batches(
            probes["leaves"].combine_chunks(), held["leaf"].to_numpy()
        ):
            is_self_match = query_ids[query_rows, None] == vec_ids[vector_rows]
            query_idx, vector_idx, score = _find_candidate_pairs(
                queries[query_rows],
                vectors[vector_rows],
                is_self_match,
                scores[query_rows],
            )
            query_idx = np.concatenate(
                [np.arange(len(query_rows)).repeat(k), query_idx]
            )
            candidates = np.append(nearest[query_rows], vector_rows[vector_idx])
            score = np.append(scores[query_rows], score)
            order = np.lexsort((candidates, score, query_idx))
            top_k = order[
                np.searchsorted(query_idx[order], np.arange(len(query_rows)))[:, None]
                + np.arange(k)
            ]
            nearest[query_rows], scores[query_rows] = candidates[top_k], score[top_k]
    is_found = nearest >= 0
    matches = held.select(["vec_id", "leaf"]).take(nearest[is_found])
    query_id = probes["query_id"].take(is_found.nonzero()[0])
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": matches["vec_id"],
            "score": scores[is_found],
            "leaf": matches["leaf"],
        }
    )


def _iter_leaf_batches(
    probe_leaves: pa.ListArray, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, vector indices) for each leaf, splitting its queries into bounded batches."""
    vector_order = np.argsort(leaves)
    probe_order = np.argsort(probe_leaves.flatten().to_numpy())
    sorted_probes = probe_leaves.flatten().to_numpy()[probe_order]
    query_rows = probe_leaves.value_parent_indices().to_numpy()[probe_order]
    for vector_rows in np.split(
        vector_order, np.flatnonzero(np.diff(leaves[vector_order])) + 1
    ):
        lo, hi = np.searchsorted(
            sorted_probes, [leaves[vector_rows[0]], leaves[vector_rows[0]] + 1]
        )
        step = max(1, _PAIR_BATCH_SIZE // len(vector_rows))
        yield from (
            (query_rows[start : min(start + step, hi)], vector_rows)
            for start in range(lo, hi, step)
        )


def _find_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    is_self_match: np.ndarray,
    best_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and exact distance of pairs that could enter `best_scores`.

    Candidates are selected with a matrix product. That is subject to rounding error, so the cutoff
    includes a tolerance and the selected distances are recomputed exactly.
    """
    k = best_scores.shape[1]
    sq_norms = np.square(queries).sum(axis=1, keepdims=True)
    sq_dists = np.where(
        is_self_match,
        np.inf,
        sq_norms + np.square(vectors).sum(axis=1) - 2 * (queries @ vectors.T),
    )
    cutoffs = best_scores[:, -1:] ** 2
    if len(vectors) >= k:
        cutoffs = np.minimum(
            cutoffs, np.partition(sq_dists, k - 1, axis=1)[:, k - 1 : k]
        )
    query_idx, vector_idx = np.nonzero(
        (sq_dists <= cutoffs + 1e-9 * (np.abs(cutoffs) + sq_norms)) & ~is_self_match
    )
    batches = np.array_split(
        np.arange(len(query_idx)),
        1 + len(query_idx) * vectors.shape[1] // _PAIR_BATCH_SIZE,
    )
    exact_sq_dists = [
        np.square(queries[query_idx[batch]] - vectors[vector_idx[batch]]).sum(axis=1)
        for batch in batches
    ]
    return query_idx, vector_idx, np.sqrt(np.concatenate(exact_sq_dists))
