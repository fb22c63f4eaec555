import math
from collections import defaultdict

import numpy as np
import pytest

from tablewash.llm import queries
from tablewash.llm.kmeans_tree import KMeansTree
from tablewash.llm.nearest_neighbours import (
    IndexSettings,
    VectorIndex,
    find_nearest_neighbours,
)
from tests.helpers import INF, NAN, assert_same_rows, table
from tests.llm.corpora import with_conflicting_columns

SMALL_INDEX_SETTINGS = IndexSettings(
    max_sample=500, branching=4, leaf_size=10, shard_rows=64, max_calibration_queries=60
)


def make_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def brute_force_knn(rows, is_query, k):
    for query_id, query in filter(lambda row: is_query(row[0]), rows):
        neighbours = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbours[:k], 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len({(row[0], row[2]) for row in actual} & expected_pairs) / len(
        expected_pairs
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(7)
    centres = 2 * rng.normal(size=(30, 8)).repeat(50, axis=0)
    return list(enumerate((centres + rng.normal(size=centres.shape)).tolist()))


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once(clustered):
    vectors = np.array([vector for _, vector in clustered])
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=10)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 10
    for i in range(0, 1500, 100):
        visit_order = list(tree.best_bins(vectors[i]))
        assert visit_order[0] == leaves[i] and sorted(visit_order) == sorted(
            set(leaves)
        )


def test_calibration_reaches_target_recall_with_few_leaves(spark, clustered):
    vectors_df = make_embeddings_df(spark, clustered)
    index = VectorIndex.build(vectors_df, SMALL_INDEX_SETTINGS)
    prepared_queries = index.prepare(vectors_df.where("vec_id % 10 = 0"))
    low_recall, high_recall = (
        index.calibrate(prepared_queries, 10, recall) for recall in (0.5, 0.96)
    )
    assert index.leaf_rows.sum() == len(clustered)
    assert (
        low_recall.n_visits
        < high_recall.n_visits
        < np.count_nonzero(index.leaf_rows) / 3
    )
    actual = index.search(prepared_queries, 10, high_recall.n_visits).collect()
    assert (
        compute_recall(
            actual, brute_force_knn(clustered, lambda vec_id: vec_id % 10 == 0, 10)
        )
        >= 0.9
    )


def test_full_recall_is_exact_with_large_offset_and_duplicate_vectors(spark, clustered):
    shifted_vectors = [[value + 1e6 for value in vector] for _, vector in clustered]
    rows = [
        (vec_id, vector if vec_id % 3 else shifted_vectors[0])
        for vec_id, vector in enumerate(shifted_vectors)
    ]
    vectors_df = make_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 50 = 0"),
        k=5,
        recall=1,
        settings=SMALL_INDEX_SETTINGS,
    )
    assert_same_rows(
        result_df, brute_force_knn(rows, lambda vec_id: vec_id % 50 == 0, 5)
    )


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(
    spark, clustered, nothing_fits_a_broadcast
):
    duplicate_vector = clustered[0][1]
    rows = [
        *clustered[1:100],
        *(
            (vec_id, duplicate_vector)
            for vec_id in [100] * 200 + [101] * 2 + list(range(102, 400))
        ),
    ]
    vectors_df = make_embeddings_df(spark, rows)
    candidates_df = (
        VectorIndex.build(vectors_df, SMALL_INDEX_SETTINGS)
        .with_ties_settled(3)
        .rows.where("vec_id >= 100")
    )
    assert sorted(row.vec_id for row in candidates_df.collect()) == [
        100,
        100,
        100,
        101,
        101,
        102,
        103,
    ]

    query_ids = (1, 100, 101, 399)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where(f"vec_id IN {query_ids}"),
        k=3,
        recall=1,
        settings=SMALL_INDEX_SETTINGS,
    )
    assert_same_rows(
        result_df, set(brute_force_knn(rows, lambda vec_id: vec_id in query_ids, 3))
    )


def test_search_handles_shard_with_more_queries_than_fit_in_one_task(spark, clustered):
    vectors_df = make_embeddings_df(spark, clustered[:300])
    index = VectorIndex.build(vectors_df, SMALL_INDEX_SETTINGS)
    result_df = index.search(index.prepare(vectors_df), 2, len(index.leaf_rows)).drop(
        "leaf"
    )
    assert_same_rows(result_df, brute_force_knn(clustered[:300], lambda _: True, 2))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 1.0, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "score", "query_id"
    )
    expected = [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 3, 2), (3, 1, 1, 2), (3, 2, 2, 4)]
    assert_same_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id IS DISTINCT FROM 2")
        ),
        expected,
    )


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []


def test_query_reaches_target_recall_with_exact_scores(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = queries.embedding_neighbours(spark, f"{data_root}/sf0.1")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = result_df.orderBy("rank").collect()
    vectors = dict(rows)
    neighbours_by_query = defaultdict(list)
    assert (
        compute_recall(
            actual, brute_force_knn(rows, lambda vec_id: vec_id % 100 == 0, 10)
        )
        >= 0.9
    )
    for query_id, rank, vec_id, score in actual:
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
    assert all(
        len(neighbours) == 10 and neighbours == sorted(neighbours)
        for neighbours in neighbours_by_query.values()
    )
