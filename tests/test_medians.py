"""Tests for exact medians, compared against a sort-based reference."""

import math
import random
from itertools import zip_longest
from statistics import median

import pytest

from tablewash.operators.medians import (
    compute_column_medians,
    detect_median_drift,
    compute_medians,
)
from tablewash.operators.outlier_reports import iterate_median_bounds
from tests.brute_force import remove_outliers_until_stable
from tests.helpers import INF, NAN, assert_same_rows, table


def make_edge_case_samples():
    rng = random.Random(1)
    return {
        "one value": [7.0],
        "middle ranks far apart": [1.0, 1e9],
        "mostly zero": [0.0, -0.0, 0.0, 5.0, -3.0],
        "around zero": [-1e-300, 1e-300, 5e-324, -5e-324, 1e-323],
        "infinite": [1.0, INF, INF, -INF, INF],
        "largest doubles": [1.7e308, 1.7e308, 1.6e308],
        "continuous, even": [rng.gauss(100, 1) for _ in range(4000)],
        "continuous, negative": [rng.gauss(-100, 0.01) for _ in range(3001)],
        "neighbouring doubles": [1e9 + step * math.ulp(1e9) for step in range(500)]
        + [1.00001e9],
        "clusters within clusters": [
            1 + 10.0**-digits * rng.random()
            for digits in range(5, 16)
            for _ in range(30)
        ],
        "one dominant value": [5.0] * 2000
        + [5 + rng.gauss(0, 1e-7) for _ in range(3000)],
        None: [3.0, 4.0],
    }


@pytest.mark.parametrize("salted", [False, True])
def test_medians_are_exact(spark, request, salted):
    if salted:
        request.getfixturevalue("nothing_fits_a_broadcast")
    samples = make_edge_case_samples()
    rows = [
        (group, value)
        for group, values in samples.items()
        for value in [*values, None, NAN]
    ]
    actual = compute_medians(
        table(spark, "g string, x double", rows).repartition(5), ["x"], by=["g"]
    ).collect()
    assert len(actual) == len(samples)
    assert {row.g: (row.n_values, row.median) for row in actual} == {
        group: (len(values), median(values)) for group, values in samples.items()
    }


def test_weighted_median_matches_repeated_rows(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(50, 0.001), rng.randint(1, 9)) for _ in range(800)]
    actual = compute_medians(
        table(spark, "x double, copies bigint", rows), ["x"], weight="copies"
    ).first()
    assert actual.median == median(
        value for value, weight in rows for _ in range(weight)
    )


def test_median_of_two_large_values_does_not_overflow(spark):
    assert (
        compute_medians(table(spark, "x double", [(1.7e308,), (1.5e308,)]), ["x"])
        .first()
        .median
        == 1.6e308
    )


@pytest.mark.parametrize("rows", [[], [(None, NAN)]])
def test_columns_without_values_report_zero(spark, rows):
    assert_same_rows(
        compute_column_medians(table(spark, "a int, b double", rows), ["a", "b"]),
        [("a", 0, 0.0), ("b", 0, 0.0)],
    )


def test_median_drift_thresholds_are_inclusive(spark):
    rows = [("usual", 90)] * 9 + [
        ("third", 30),
        ("near", 31),
        ("triple", 270),
        ("blank", None),
    ]
    drift_df = detect_median_drift(
        table(spark, "file string, x int", rows), ["x"], by=["file"]
    )
    assert_same_rows(
        drift_df,
        [("third", "x", 1, 30.0, 90.0, "low"), ("triple", "x", 1, 270.0, 90.0, "high")],
    )


def test_median_bounds_iterate_until_convergence(spark):
    rng = random.Random(3)
    samples = {
        "long_tail": [rng.lognormvariate(0, 2) for _ in range(900)],
        "creeping": [rng.paretovariate(0.3) for _ in range(900)],
        "negative": [-round(rng.expovariate(0.1)) + 0.0 for _ in range(500)],
        "all_removed": [-1.0, 100.0, 1000.0, -10.0, 1.0, -0.9],
        "zero": [0.0, 0.0, 8.0],
        "stable": [2.0, 3.0],
        "empty": [],
    }
    wide_df = table(
        spark,
        ", ".join(f"{name} double" for name in samples),
        zip_longest(*samples.values(), fillvalue=NAN),
    )
    expected = [
        (name, len(values), *remove_outliers_until_stable(values))
        for name, values in samples.items()
    ]
    assert (
        max(row[2] for row in expected) > 3
        and ("all_removed", 6, 1, 0, None) in expected
    )
    assert_same_rows(iterate_median_bounds(wide_df, list(samples)), expected)
