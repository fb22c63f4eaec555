"""Tests for profiling reports without a SQL reference, and edge cases for those that have one."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewash import clinical
from tablewash.operators import frequencies, prevalence, profiling, sketches
from tablewash.queries import profiling as jobs
from tests.brute_force import suggest_corrections
from tests.helpers import INF, NAN, assert_same_rows, collect_rows, table


@pytest.mark.parametrize(
    ("n_odd", "n_rows", "is_flagged"),
    [(1, 100, False), (1, 101, True), (7, 700, False)],
)
def test_flags_rare_values_strictly_below_one_percent(spark, n_odd, n_rows, is_flagged):
    df = table(spark, "s string", [("odd",)] * n_odd + [("usual",)] * (n_rows - n_odd))
    assert_same_rows(
        frequencies.find_rarest_below_threshold(df, ["s"]),
        [("s", "odd", n_odd, n_rows)] * is_flagged,
    )


def test_least_frequent_values_break_ties_lexicographically_with_nulls_first(spark):
    df = table(
        spark, "s string, t string, n int", [("b", "🩺", 9), (None, "\uffee", 10)]
    )
    rarest_df = frequencies.get_least_frequent_values(df, df.columns).select(
        "column_name", "column_value"
    )
    assert_same_rows(rarest_df, [("s", None), ("t", "\uffee"), ("n", "10")])


def test_value_counts_use_shortest_string_representation(spark):
    timestamps = [datetime(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5, 120_000), None]
    df = table(spark, "x double, t timestamp_ntz", zip([-0.0, 0.0, NAN], timestamps))
    counts_df = frequencies.count_values(df, ["x", "t"])
    assert dict(collect_rows(counts_df.select("column_value", "n"))) == {
        "0.0": 2,
        "NaN": 1,
        "2024-01-02 00:00:00": 1,
        "2024-01-02 03:04:05.12": 1,
        None: 1,
    }


def test_rare_value_corrections_match_brute_force(spark, data_root):
    records = pq.read_table(data_root / "sf0.01" / "clinical_raw.parquet")
    expected = [
        (name, *row)
        for name in clinical.CATEGORIES
        for row in suggest_corrections(records[name].to_pylist())
    ]
    assert_same_rows(
        jobs.rare_value_corrections(spark, str(data_root / "sf0.01")), expected
    )


def test_corrections_use_code_point_distance_and_ascii_case_folding(spark):
    rng = random.Random(7)
    words = [
        "".join(rng.choices("aAbéÉ🩺再 \t", k=rng.randrange(7))) for _ in range(600)
    ]
    values = [*words, *words[:12] * 30, *[""] * 25, *[None] * 9]
    actual_df = frequencies.suggest_rare_value_corrections(
        table(spark, "s string", zip(values)), ["s"]
    )
    assert_same_rows(actual_df.drop("column_name"), suggest_corrections(values))


@pytest.mark.parametrize(("max_distance", "typo"), [(0, "Mael"), (2, "Male")])
def test_corrects_only_rare_values_within_max_edit_distance(spark, max_distance, typo):
    common_values = ["Male"] * 200 + ["male"] * 100
    df = table(
        spark,
        "s string, blank string",
        [(s, None) for s in [*common_values, " MALE", "Mael", "Other", None]],
    )
    corrected_df = frequencies.correct_rare_values(
        df, ["s", "blank"], max_distance=max_distance
    )
    assert_same_rows(
        corrected_df, [(s, None) for s in [*common_values, "Male", typo, "Other", None]]
    )


def test_histogram_floors_values_to_bin_start(spark):
    df = table(
        spark, "x double", zip([-0.5, -0.1, -0.0, 0.4, 0.5, 1e30, INF, NAN, None])
    )
    bins_df = prevalence.compute_histograms(df, F.lit(True), {"x": 0.5}).select(
        "bin_start", "n_rows"
    )
    assert_same_rows(bins_df, [(-0.5, 2), (0.0, 2), (0.5, 1), (1e30, 1)])


def test_preview_and_schema_report_for_typed_table(spark):
    df = table(spark, "n int, s string", [(n, "x") for n in (4, 1, 3, 2)])
    assert collect_rows(profiling.preview_rows(df, order_by=["n"])) == [
        (1, "x"),
        (2, "x"),
        (3, "x"),
    ]
    assert_same_rows(
        profiling.build_schema_report(df), [(1, "n", "int"), (2, "s", "string")]
    )


def assert_near_median(estimate, values):
    assert estimate.n_values == len(values)
    limit = 0.501 * len(values) + 1
    assert (values < estimate.approx_median).sum() <= limit and (
        values > estimate.approx_median
    ).sum() <= limit
    thresholds = sorted([estimate.approx_median / 3, estimate.approx_median * 3])
    assert [estimate.threshold_min, estimate.threshold_max] == thresholds


def test_approximate_medians_are_within_tolerance(spark, data_root):
    panels = pd.read_parquet(data_root / "sf0.1" / "lab_panels.parquet")
    estimates = {
        row.column_name: row
        for row in jobs.approx_median_bounds(spark, str(data_root / "sf0.1")).collect()
    }
    assert len(estimates) == 32 and estimates["retired_assay"].approx_median == 0
    for name, estimate in estimates.items():
        assert_near_median(estimate, panels[name].dropna())


def test_approximate_medians_stay_accurate_across_many_sorted_partitions(spark):
    estimate = sketches.approx_median_bounds(
        spark.range(1_000_000, numPartitions=97), ["id"]
    ).first()
    assert_near_median(estimate, np.arange(1_000_000))


def test_approximate_distinct_counts_are_within_tolerance(spark, data_root):
    visits = pq.read_table(data_root / "sf0.1" / "visit_exports.parquet")
    estimates = collect_rows(
        jobs.approx_distinct_counts(spark, str(data_root / "sf0.1"))
    )
    assert [name for name, _, _ in estimates] == visits.column_names
    for name, n_values, estimate in estimates:
        values = visits[name].drop_null()
        assert n_values == len(values) >= estimate
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)


def test_distinct_counts_handle_signed_zeros_nans_blanks_and_nulls(spark):
    rows = [(0.0, "", None), (-0.0, "", None), (NAN, None, None), (NAN, " ", None)]
    df = table(spark, "x double, s string, n int", rows)
    assert_same_rows(
        sketches.approx_distinct_counts(df), [("x", 4, 2), ("s", 3, 2), ("n", 0, 0)]
    )


def test_finds_frequent_value_at_exactly_one_percent_in_long_tailed_data(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, "frequent")
        .when(row_id % 101 == 0, "nearly")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(100_000, numPartitions=13).select(value.alias("s"))
    assert_same_rows(
        sketches.find_frequent_values(df, ["s"]), [("s", "frequent", 1000)]
    )
