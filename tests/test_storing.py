"""Tests for table and database sinks, upserts and recovery from interrupted loads."""

from dataclasses import replace
from unittest.mock import Mock, call

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, FloatType, LongType, ShortType, StringType

from tablewash import CleaningSettings
from tablewash.operators.conform import TargetColumn, TargetSchema, conform_to_schema
from tablewash.plans.batch_loads import LoadCounts, clean_into_table, load_batch
from tablewash.plans.resumable import ResumableLoad
from tablewash.sinks.database import (
    DatabaseTable,
    get_configured_jdbc_options,
    get_embedded_jdbc_options,
)
from tablewash.sinks.keyed_tables import KeyedTable
from tablewash.sinks.tables import LOAD_NO, Table, get_stored_key_ranges
from tablewash.sinks.warehouse import SOURCE_FILE, Warehouse
from tablewash.workspace import make_unique_name
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    collect_rows,
    session_settings,
    table,
)

SCHEMA = TargetSchema(
    (TargetColumn("x", ShortType(), (0, 255)), TargetColumn("s", StringType())),
    ("x", "s"),
)


def make_table(path, **options):
    return Table(make_unique_name("test"), str(path), **options)


def make_warehouse(path, **options):
    return Warehouse.named(make_unique_name("test"), SCHEMA, str(path), **options)


def read_rejects(spark, warehouse, *extra_columns):
    return warehouse.rejects.read(spark).select(
        "x", "s", "bad_column", "reason", *extra_columns
    )


def read_stored_files(path):
    return [
        pq.read_table(file, partitioning=None).to_pylist()
        for file in sorted(path.rglob("*.parquet"))
    ]


def test_values_are_truncated_before_range_check(spark):
    values = [0.08, -0.5, 255.9, 256.0, -1.0, 1e30, INF, NAN, None]
    df = table(
        spark, "x double, s string", [(value, "") for value in values] + [(None, None)]
    )
    conformed_df = conform_to_schema(df, SCHEMA)
    valid_rows = [(0, "", True, ""), (0, "", True, ""), (255, "", True, "")]
    assert_same_rows(
        conformed_df,
        valid_rows + [(None, "", False, "x")] * 6 + [(None, None, False, "x,s")],
    )


@pytest.mark.parametrize(
    "integer_range", [(1, 3), (-3, -1), (-2, 2), (0, 0), (-(2**63), 2**63 - 1)]
)
@pytest.mark.parametrize("dtype", ["double", "string", "decimal(5,2)"])
def test_integer_range_accepts_values_in_bounds_after_truncation(
    spark, integer_range, dtype
):
    values = [step / 2 for step in range(-9, 10)]
    df = table(spark, "x double", zip(values)).select(F.col("x").cast(dtype))
    conformed_df = conform_to_schema(
        df, TargetSchema((TargetColumn("x", LongType(), integer_range),))
    )
    lower, upper = integer_range
    assert [row.x for row in conformed_df.collect()] == [
        x if lower <= x <= upper else None for x in map(int, values)
    ]


@pytest.mark.parametrize("dtype", [ByteType(), FloatType()])
def test_range_must_fit_integer_type(dtype):
    with pytest.raises(ValueError, match="cannot span"):
        TargetColumn("x", dtype, (0, 255))


def test_append_rejects_mismatched_columns(spark, tmp_path):
    target = make_table(tmp_path / "it's here")
    target.append(table(spark, "a int, b int", [(1, 2)]))
    with pytest.raises(ValueError, match="has the columns"):
        target.append(table(spark, "a int, c int", [(3, 4)]))
    assert_same_rows(target.read(spark), [(1, 2)])


def test_clean_into_table_does_not_overwrite_existing_data(spark, tmp_path):
    df = table(spark, "x int", [(1,), (1,), (2,)])
    assert clean_into_table(df, make_table(tmp_path), CleaningSettings()) == (3, 2)
    with pytest.raises(FileExistsError):
        clean_into_table(df, make_table(tmp_path), CleaningSettings())


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_sorted_write_splits_skewed_key_and_preserves_order(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") * 37 % 101)
    target = make_table(tmp_path, order_by=("key",))
    target.append(spark.range(16_000, numPartitions=16).select(key.alias("key")))

    files = read_stored_files(tmp_path)
    keys = [row["key"] for rows in files for row in rows]
    assert keys == sorted(keys) and len(keys) == 16_000
    assert max(map(len, files)) < 16_000 / 4
    expected = [
        (key, keys.count(key), keys.index(key) + 1, keys.index(key) + keys.count(key))
        for key in set(keys)
    ]
    assert_same_rows(get_stored_key_ranges(target.read(spark), ["key"]), expected)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(
    spark, tmp_path, session_mode
):
    target = make_table(tmp_path, partition_by=("p",))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        target.append(table(spark, "x int, p int", [(1, 1), (2, 2)]))
        target.overwrite_partitions(table(spark, "x int, p int", [(3, 2)]))
        assert_same_rows(target.read(spark), [(1, 1), (3, 2)])
        target.overwrite(table(spark, "x int, p int", [(4, 2)]))
        assert_same_rows(target.read(spark), [(4, 2)])


def test_empty_load_overwrites_previous_attempt(spark, tmp_path):
    target = make_table(tmp_path, partition_by=(LOAD_NO,))
    for load_no, rows in [(0, [(1,)]), (1, [(2,)]), (1, [])]:
        target.put_load(table(spark, "x int", rows), load_no)
    assert_same_rows(target.read(spark), [(1, 0)])


def test_every_cleaned_row_is_appended_or_rejected(spark, tmp_path):
    df = table(
        spark,
        "x int, s string",
        [(200, "a"), (200, "a"), (300, "b"), (None, "c"), (250, None)],
    )
    warehouse = make_warehouse(tmp_path)
    counts = load_batch(df, warehouse, CleaningSettings())
    assert counts == LoadCounts(
        rows_before=5, rows_after=4, rows_rejected=2, rows_appended=2
    )
    assert_same_rows(warehouse.table.read(spark), [(200, "a"), (250, "c")])
    assert_same_rows(
        read_rejects(spark, warehouse),
        [(300, "b", "x", "range"), (250, None, "s", "missing")],
    )
    assert_same_rows(warehouse.batches.read(spark), [counts])


def test_grouped_batch_load_counts_rows_once(spark, tmp_path):
    df = spark.range(3000).selectExpr("id % 1000 / 7 + 100 AS x", "string(id % 2) AS s")
    assert load_batch(df, make_warehouse(tmp_path), CleaningSettings(), by=["s"]) == (
        3000,
        1000,
        0,
        1000,
    )


def test_batch_too_small_to_sample_is_still_counted(spark, tmp_path):
    df = table(spark, "x int", [(200,), (200,), (300,)])
    schema = TargetSchema((TargetColumn("x", ShortType(), (0, 255)),))
    warehouse = Warehouse.named(make_unique_name("test"), schema, str(tmp_path))
    counts = load_batch(df, warehouse, CleaningSettings())
    assert counts == LoadCounts(
        rows_before=3, rows_after=2, rows_rejected=1, rows_appended=1
    )
    assert_same_rows(warehouse.table.read(spark), [(200,)])
    assert_same_rows(warehouse.batches.read(spark), [counts])


def test_upsert_ignores_late_arriving_older_versions(spark, tmp_path):
    ddl = "id int, value double, changed int"
    versions = [
        (1, 1.0, 9),
        (2, NAN, 3),
        (None, 1.0, 1),
        (1, 2.0, 5),
        (1, 3.0, None),
        (2, INF, 3),
        (None, None, 1),
    ]
    target = KeyedTable(
        make_unique_name("test"), str(tmp_path), keys=("id",), newest_by=("changed",)
    )
    for batch in (versions[:3], [], versions[3:], versions[3:]):
        target.upsert(table(spark, ddl, batch))
    assert_same_rows(target.read(spark), versions[:3])


def test_small_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    def open_table(**options):
        return KeyedTable(
            make_unique_name("test"),
            str(tmp_path),
            keys=("id",),
            newest_by=("changed",),
            **options,
        )

    open_table().upsert(spark.range(5000).withColumn("changed", F.lit(1)))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    updates_df = table(spark, "id long, changed int", [(key, 2) for key in range(20)])
    target = open_table()
    expected = [(key, 2 if key < 20 else 1) for key in range(5000)]
    for n_partitions in ("3", "11"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            target.upsert(updates_df)
        assert_same_rows(target.read(spark), expected)
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    assert sum(map(len, read_stored_files(tmp_path))) == 5040

    compacting_table = open_table(min_files_to_fold=1)
    compacting_table.create_if_absent(spark, updates_df.schema)
    compacting_table.fold(spark)
    n_compacted_files = sum(map(bool, read_stored_files(tmp_path)))
    for n_appended in [*range(1, n_compacted_files + 1), 0]:
        compacting_table.upsert(updates_df)
        assert sum(map(len, read_stored_files(tmp_path))) == 5000 + 20 * n_appended
    assert_same_rows(compacting_table.read(spark), expected)


class TestResumableLoad:
    ROWS = [
        (f"{file_no}.csv", value, "a") for file_no in range(7) for value in (200, 300)
    ]

    def load(self, tmp_path):
        """Create a load with new table names over the same paths, simulating a restart with a fresh catalog."""
        warehouse = make_warehouse(
            tmp_path, lineage=[SOURCE_FILE], partition_by=[LOAD_NO]
        )
        return ResumableLoad(
            warehouse,
            make_table(tmp_path / "ledger", partition_by=(LOAD_NO,)),
            CleaningSettings(),
        )

    @pytest.mark.parametrize(
        "stop", ["before writing", "after writing", "within the commit"]
    )
    def test_resumed_load_matches_uninterrupted_load(self, spark, tmp_path, stop):
        source_df = table(spark, f"{SOURCE_FILE} string, x int, s string", self.ROWS)
        first_run = self.load(tmp_path)
        finished, unfinished, _ = first_run.plan(source_df, n_waves=3)
        first_run.write(source_df, finished)
        first_run.commit(finished)
        if stop != "before writing":
            first_run.write(source_df, unfinished)
        if stop == "within the commit":
            first_run.commit(
                replace(
                    unfinished,
                    files=unfinished.files.with_frame(unfinished.files.frame.limit(1)),
                )
            )

        resumed_run = self.load(tmp_path)
        assert resumed_run.run(source_df) == 7 - finished.n_files
        assert resumed_run.run(source_df) == 0
        warehouse = resumed_run.warehouse
        assert_same_rows(warehouse.table.read(spark).drop(LOAD_NO), self.ROWS[0::2])
        assert_same_rows(
            warehouse.rejects.read(spark).select(SOURCE_FILE, "x", "s"), self.ROWS[1::2]
        )


class TestDatabase:
    ROWS = [
        (1, "", 0.1),
        (1, " padded ", -2.5),
        (None, "🩺" * 40_000, 3.0),
        (90, None, None),
    ]

    @pytest.fixture
    def rows(self, spark):
        return table(spark, "k int, s string, x float", self.ROWS)

    @pytest.fixture(params=[False, True], ids=["through a scratch table", "direct"])
    def target(self, spark, request):
        jdbc_options = get_embedded_jdbc_options(spark)
        return DatabaseTable(
            make_unique_name("test"),
            jdbc_options,
            batch_rows=3,
            split_by=("k",),
            direct=request.param,
        )

    def test_read_balances_skewed_values_across_configured_partitions(
        self, spark, target
    ):
        target = replace(
            target,
            connection={**target.connection, "numPartitions": "12"},
            batch_rows=100,
        )
        target.append(table(spark, "k int", zip([*range(-60, 60), 65535])))
        partition_sizes = [
            n
            for _, n in collect_rows(
                target.read(spark).groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sorted(partition_sizes) == [10] * 11 + [11]

    def test_overwrite_preserves_table_schema(self, spark, target, rows):
        target.append(rows)
        target.overwrite(table(spark, "x double, k bigint, s string", []))
        assert target.read(spark).dtypes == rows.dtypes and target.read(spark).isEmpty()

    def test_rejects_numbered_loads(self, tmp_path, target, rows):
        with pytest.raises(TypeError, match="needs a catalog table"):
            replace(make_warehouse(tmp_path), table=target).put_load(rows, 0)

    def test_skips_commit_and_rollback_without_transaction_support(
        self, spark, monkeypatch
    ):
        dialect = Mock()
        connection = dialect.createConnectionFactory().apply()
        connection.getMetaData().supportsTransactions.return_value = False
        connection.createStatement().execute.side_effect = [
            None,
            None,
            OSError("made up for the test"),
        ]
        monkeypatch.setattr(DatabaseTable, "_dialect", lambda *_: dialect)
        target = DatabaseTable("t", get_embedded_jdbc_options(spark))
        target._execute(spark, "first", "second")
        with pytest.raises(OSError):
            target._execute(spark, "third")
        assert (
            connection.setAutoCommit.mock_calls == [call(True)] * 2
            and connection.close.call_count == 2
        )
        assert not connection.commit.called and not connection.rollback.called

    def test_jdbc_options_come_from_session_and_are_hidden_from_repr(self, spark):
        # Dummy credentials for testing.
        conf = {
            "spark.tablewash.jdbc.url": "jdbc:example://host/db",
            "spark.tablewash.jdbc.password": "made-up",
        }
        assert get_configured_jdbc_options(spark) is None
        with session_settings(spark, conf):
            jdbc_options = get_configured_jdbc_options(spark)
        assert jdbc_options == {"url": "jdbc:example://host/db", "password": "made-up"}
        assert "made-up" not in repr(DatabaseTable("t", jdbc_options))
