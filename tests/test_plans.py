"""Tests for physical plans and execution cost: scans, shuffles, joins and partition skew."""

import re

import pytest
from pyspark.sql import functions as F

from tablewash import clean
from tablewash.operators.group_lookup import GroupLookup
from tablewash.operators.outliers import null_median_outliers
from tablewash.operators.profiling import (
    compute_column_means,
    count_missing,
    profile_table,
)
from tablewash.workspace import make_unique_name
from tests.helpers import collect_rows, session_settings

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def write_and_read_measures(spark, path, n_measures):
    measures = [
        (F.col("id") * (i + 1) % 50 + 20.0).alias(f"m{i}") for i in range(n_measures)
    ]
    spark.range(2000).select(
        "id", (F.col("id") % 7).cast("string").alias("file"), *measures
    ).write.parquet(str(path))
    return spark.read.parquet(str(path))


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = make_unique_name("jobs")
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_grouped_cleaning_shuffles_rows_once(spark, tmp_path, capsys):
    plan = get_final_plan(
        clean(write_and_read_measures(spark, tmp_path / "rows", 3), by=["file"]), capsys
    )
    assert len(re.findall(r"- Exchange hashpartitioning\([^\n]*\bid#", plan)) == 1
    assert "ReusedExchange" in plan and "SortMergeJoin" not in plan
    assert not any(operator in plan for operator in SLOW_OPERATORS)


def test_global_bounds_are_applied_without_shuffle_join_or_subquery(
    spark, tmp_path, capsys
):
    plan = get_final_plan(
        null_median_outliers(
            write_and_read_measures(spark, tmp_path / "rows", 3), ["m0", "m1"]
        ),
        capsys,
    )
    assert not any(operator in plan for operator in ("Exchange", "Join", "Subquery"))


def test_column_means_prune_unused_columns(spark, tmp_path, capsys):
    plan = get_final_plan(
        compute_column_means(
            write_and_read_measures(spark, tmp_path / "rows", 5), ["m1", "m3"]
        ),
        capsys,
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<m1:double,m3:double>"]


@pytest.mark.parametrize(
    "job",
    [clean, count_missing, lambda df: profile_table(df, df.columns[2:])],
    ids=["clean", "missing counts", "profile"],
)
def test_job_count_is_independent_of_column_count(spark, tmp_path, job):
    narrow_df, wide_df = (
        write_and_read_measures(spark, tmp_path / str(width), width)
        for width in (2, 24)
    )
    assert count_jobs(spark, lambda: job(narrow_df).collect()) == count_jobs(
        spark, lambda: job(wide_df).collect()
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skewed_join_key_is_spread_across_partitions(spark):
    join_key = F.when(F.col("id") % 2 == 0, None).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(40_000, numPartitions=16).select(join_key.alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = GroupLookup.of_groups(skewed_df, ["key"]).join(skewed_df)
        partition_sizes = [
            n
            for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4
