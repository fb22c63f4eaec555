"""Tests for streaming query restarts and crash recovery."""

from datetime import datetime, timedelta

import pytest

from tablewash import CleaningSettings
from tablewash.sinks.keyed_tables import KeyedTable
from tablewash.sinks.tables import Table
from tablewash.streaming import feeds
from tablewash.streaming.runs import STATE_STORE_SETTINGS, StreamRun
from tablewash.workspace import make_unique_name
from tests.helpers import (
    NAN,
    assert_same_rows,
    delete_last_commit,
    session_settings,
    table,
)

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def feed_twice(spark, tmp_path):
    """Return a helper that runs a query twice per batch, simulating a crash just before the checkpoint commit."""

    def run_batches(ddl, batches, start_query):
        source_path = str(tmp_path / "feed")
        run = StreamRun(str(tmp_path / "checkpoint"))
        for rows in batches:
            table(spark, ddl, rows).coalesce(1).write.parquet(
                source_path, mode="append"
            )
            start_query(
                spark.readStream.schema(ddl).parquet(source_path), run
            ).awaitTermination()
            delete_last_commit(tmp_path / "checkpoint")
            start_query(
                spark.readStream.schema(ddl).parquet(source_path), run
            ).awaitTermination()

    return run_batches


def test_deduplicates_across_restarts(spark, tmp_path, feed_twice):
    noon = datetime(2024, 1, 1, 12)
    initial_rows = [("a", None, 0.0, noon), ("a", None, NAN, None)]
    new_rows = [
        (None, "a", 0.0, noon),
        ("a", "", 0.0, noon),
        ("a", None, 0.0, noon + timedelta(microseconds=1)),
    ]
    target = Table(make_unique_name("test"), str(tmp_path / "table"))
    feed_twice(
        "s string, t string, x double, at timestamp_ntz",
        [initial_rows, [*initial_rows, ("a", None, -0.0, noon), *new_rows]],
        lambda df, run: run.append_to(feeds.deduplicate_stream(df), target),
    )
    assert_same_rows(target.read(spark), initial_rows + new_rows)


@pytest.mark.parametrize("chosen", [None, HDFS_STATE_STORE_PROVIDER])
def test_uses_rocksdb_state_store_across_restarts_unless_overridden(
    spark, tmp_path, feed_twice, chosen
):
    target = Table(make_unique_name("test"), str(tmp_path / "table"))
    queries = []

    def start_query(stream_df, run):
        queries.append(run.append_to(feeds.deduplicate_stream(stream_df), target))
        return queries[-1]

    with session_settings(
        spark,
        {"spark.sql.streaming.stateStore.providerClass": chosen} if chosen else {},
    ):
        feed_twice("x int", [[(1,), (1,)]], start_query)
    for query in queries:
        assert (
            "rocksdbSstFileSize"
            in query.recentProgress[0].stateOperators[0].customMetrics
        ) == (chosen is None)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_late_arriving_older_version_is_counted_once_and_does_not_replace_latest(
    spark, tmp_path, feed_twice
):
    target = KeyedTable(
        make_unique_name("test"),
        str(tmp_path / "table"),
        keys=("id",),
        newest_by=("n_received",),
    )
    feed_twice(
        "id int, changed int, s string",
        [
            [(1, 5, "new"), (2, None, "first")],
            [(1, 3, "old"), (1, 5, "new"), (2, 1, None)],
        ],
        lambda df, run: run.upsert_into(
            feeds.get_latest_versions(df, ["id"], ["changed", "s"]), target
        ),
    )
    assert_same_rows(target.read(spark), [(1, 5, "new", 3), (2, 1, None, 2)])


def test_restart_reuses_initial_statistics(spark, tmp_path, feed_twice):
    ddl, measures = "x int, age double", ["x", "age"]
    statistics, target = (
        Table(make_unique_name(name), str(tmp_path / name))
        for name in ("statistics", "table")
    )
    history_batches = iter([[(10, None), (21, None)], *[[(1000, 50.0)]] * 3])

    def start_query(stream_df, run):
        feeds.save_statistics(
            table(spark, ddl, next(history_batches)),
            measures,
            CleaningSettings(),
            statistics,
        )
        return run.append_to(
            feeds.clean_with_saved_statistics(stream_df, measures, [], statistics),
            target,
        )

    feed_twice(ddl, [[(None, 30.0)], [(1000, 115.0), (12, NAN)]], start_query)
    assert_same_rows(target.read(spark), [(15, 30.0), (15, None), (12, None)])


def test_daily_quality_counts_delays_over_24_hours_as_late(spark):
    changed_at = datetime(2024, 3, 30, 23, 30)
    delays = [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=-3),
    ]
    ddl = "changed_at timestamp_ntz, received_at timestamp_ntz, age int, visit_date string"
    quality_df = feeds.compute_daily_quality(
        table(
            spark, ddl, [(changed_at, changed_at + delay, 1, None) for delay in delays]
        )
    )
    assert_same_rows(quality_df, [(changed_at.date(), 3, 1, 0, 0, 0)])
