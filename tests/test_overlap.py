"""Tests for file grouping and connected components, compared against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest

from tablewash.operators import overlap
from tablewash.operators.components import connected_components
from tablewash.operators.group_lookup import BROADCAST_SETTING
from tablewash.operators.overlap import group_overlapping_files
from tests.brute_force import file_groups, find_connected_components
from tests.helpers import NAN, assert_same_rows, session_settings, table


def find_file_groups(spark, rows_by_file, **options):
    rows = [
        (file, float(value))
        for file, values in rows_by_file.items()
        for value in values
    ]
    return group_overlapping_files(
        table(spark, "file string, value double", rows), "file", **options
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((260, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    root_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    # Use tiny Arrow batches so that no single task sees an entire component.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual_df = connected_components(
            table(spark, "a int, b int", rng.sample(edges, len(edges)))
        )
    assert_same_rows(
        actual_df, [(node, root) for node, root in root_by_node.items() if node != root]
    )


def test_overlap_requires_five_distinct_complete_rows(spark):
    files = {
        "a": [0.0, 1, 2, 3, 4],
        "b": [-0.0, 1, 2, 3, 4, 10, 11, 12, 13, 14],
        "c": [10, 11, 12, 13, 14, NAN],
        "repeats": [11, 11, 12, 13, 14, NAN],
        "incomplete": [NAN],
    }
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("repeats", "repeats", 1),
        ("incomplete", "incomplete", 1),
    ]
    assert_same_rows(find_file_groups(spark, files), expected)


@pytest.mark.parametrize("crowd", [1, 6, 100])
def test_groups_are_independent_of_hot_row_threshold(spark, crowd):
    rng = random.Random(6)
    files = {
        f"{i:02}": rng.sample(range(12), rng.randrange(7))
        + rng.sample(range(100, 160), 5)
        for i in range(45)
    }
    expected = file_groups(files)
    assert 3 < len({group for _, group, _ in expected}) < 40
    assert_same_rows(find_file_groups(spark, files, crowd=crowd), expected)


@pytest.mark.parametrize("n_template_rows", [4, 5])
def test_rows_shared_by_all_files_do_not_cause_join_explosion(spark, n_template_rows):
    files = {f"{i:05}": [*range(n_template_rows), 100 + i] for i in range(20_000)}
    expected = [
        (file, "00000", 20_000) if n_template_rows == 5 else (file, file, 1)
        for file in files
    ]
    assert_same_rows(find_file_groups(spark, files), expected)


@pytest.mark.parametrize("max_subsets", [0, 30])
def test_pivot_and_subset_strategies_together_find_all_overlaps(
    spark, monkeypatch, max_subsets
):
    monkeypatch.setattr(overlap, "_MAX_SUBSETS_PER_FILE", max_subsets)
    rng = random.Random(7)
    files = {f"{i:02}": rng.sample(range(24), rng.randrange(4, 10)) for i in range(30)}
    files |= {"twin of 01": files["01"], "twin of 02": files["02"]}
    expected = file_groups(files)
    assert 3 < len({group for _, group, _ in expected}) < 25
    with session_settings(spark, {BROADCAST_SETTING: "400"}):
        assert_same_rows(find_file_groups(spark, files, crowd=2), expected)


def test_files_with_distinct_hot_row_sets_produce_one_key_each_and_no_pairs(
    spark, monkeypatch
):
    row_sets = random.Random(8).sample(list(combinations(range(35), 5)), 1600)
    files = {f"{i:04}": rows for i, rows in enumerate(row_sets)}
    key_counts = []
    make_subsets = overlap._subsets

    def subsets_spy(*args):
        key_counts.append(make_subsets(*args).count())
        return make_subsets(*args)

    monkeypatch.setattr(overlap, "_subsets", subsets_spy)
    monkeypatch.delattr(overlap, "_pivots_of_divided_rows")
    assert_same_rows(
        find_file_groups(spark, files), [(file, file, 1) for file in files]
    )
    assert key_counts == [len(files)]
