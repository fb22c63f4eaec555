import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablewash.llm import queries
from tablewash.llm.simhash_dedup import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tablewash.llm.vantage_tree import PointSet, VantageTree, hamming_distance
from tests.helpers import assert_same_rows, session_settings, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def brute_force_simhash_dedup(rows, max_distance):
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]


def collect_hex_fingerprints(groups_df):
    return [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    ]


@pytest.mark.parametrize(
    ("max_distance", "batch_rows"), [(1, 10_000), (2, 10_000), (5, 10_000), (2, 2)]
)
def test_small_shards_find_every_pair_once(spark, max_distance, batch_rows):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) - 2**63 for _ in range(200)] + [0, -1]
    for _ in range(800):
        values.append(
            rng.choice(values) ^ 1 << rng.randrange(63) ^ rng.choice([0, 1, -(2**63)])
        )
    values = sorted(set(values))
    fingerprints_df = table(spark, "fingerprint long", zip(values)).repartition(3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = find_close_pairs(
            fingerprints_df, len(values), max_distance, shard_points=100
        ).collect()
    expected = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    tree = VantageTree.fit(points, 64)
    n_visits = sum(len(leaf_queries) for _, leaf_queries in tree.reach(points, 2))
    assert n_visits < 0.06 * len(points) * np.count_nonzero(tree.inner == 0)


def test_deep_tree_prunes_with_cumulative_bounds():
    points = np.random.default_rng(2).integers(2**64, size=200_000, dtype=np.uint64)
    tree = VantageTree.fit(points, 16)
    queries = points[:1000]
    assert np.count_nonzero(tree.inner == 0) > 15_000
    assert sum(
        len(leaf_queries) for _, leaf_queries in tree.reach(queries, 2)
    ) < 50 * len(queries)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 7, 64])
@pytest.mark.parametrize(
    "varying", [0xFFF, 0x7000_0E00_0038_8003], ids=["one quarter", "all quarters"]
)
def test_dense_cluster_pairs_match_brute_force(max_distance, varying):
    values = np.unique(
        np.random.default_rng(3).integers(2**64, size=600, dtype=np.uint64)
        & np.uint64(varying)
    )
    points, queries = values[::2], values[::3]
    query_indices, point_indices = np.nonzero(
        hamming_distance(queries[:, None], points) <= max_distance
    )
    actual = np.hstack(list(PointSet(points, leaf_size=2).near(queries, max_distance)))
    assert sorted(zip(*actual)) == list(
        zip(queries[query_indices], points[point_indices])
    )


def test_edit_chain_groups_match_brute_force(spark, nothing_fits_a_broadcast):
    rng = random.Random(3)
    rows = [(900, "One"), (901, "oNE"), (902, "É two"), (903, "é\ttwo"), (904, " \n")]
    for chain in range(6):
        words = generate_text(chain, 400).split()
        for step in range(25):
            words[rng.randrange(len(words))] = f"edit{step}"
            rows.append((step * 7 % 25 * 10 + chain, " ".join(words)))
    expected = brute_force_simhash_dedup(rows, 2)
    assert (
        10
        < len({group_id for *_, group_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
    )
    assert_same_rows(
        collect_hex_fingerprints(
            find_near_duplicate_groups(make_documents_df(spark, rows), shard_points=32)
        ),
        expected,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a b c"),
    (3, "a b c"),
    (None, "A b c"),
    (None, "x y"),
    (4, generate_text(4, 100_000)),
]


def test_grouping_handles_edge_case_rows(spark):
    actual = collect_hex_fingerprints(
        find_near_duplicate_groups(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS), "component_id"
            )
        )
    )
    group_ids = [1, 1, 3, 3, 3, None, 4]
    assert_same_rows(
        actual,
        [
            (row[0], f"{simhash(row[1]):016x}", group_id)
            for row, group_id in zip(EDGE_CASE_ROWS, group_ids)
        ],
    )


def test_dedup_keeps_one_edge_case_row_per_group(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (3, "d e f")])
        )
    )
    assert_conflicting_columns_preserved(deduped_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, None), (3, "a b c"), (3, "d e f"), *EDGE_CASE_ROWS[-2:]],
    )


@pytest.mark.parametrize("operator", [find_near_duplicate_groups, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.simhash_groups(spark, f"{data_root}/sf0.01"),
        brute_force_simhash_dedup(rows, 2),
    )
