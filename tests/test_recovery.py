"""Tests for recovery from task failures and for staging of intermediate results."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType

from tablewash import CleaningSettings
from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.plans.batch_loads import load_batch
from tablewash.sinks.database import (
    DatabaseTable,
    PartialAppendError,
    get_embedded_jdbc_options,
)
from tablewash.sinks.tables import Table
from tablewash.sinks.warehouse import Warehouse
from tablewash.sources.csv_files import CsvFiles
from tablewash.sources.folders import Folder
from tablewash.workspace import get_shared_folder, staged, make_unique_name
from tests.helpers import (
    assert_same_rows,
    make_folder_with_files,
    fail_first_attempt_after_output,
    session_settings,
)

SCHEMA = TargetSchema(
    (TargetColumn("id", IntegerType()), TargetColumn("x", ShortType(), (0, 255))),
    ("x",),
)


def make_flaky_folder(folder, failing_name):
    """Return a copy of `folder` that fails to open `failing_name` on a task's first attempt."""

    class FlakyFolder(Folder):
        def open(self, name):
            if name == failing_name and TaskContext.get().attemptNumber() == 0:
                raise TimeoutError("a storage fault, made up for the test")
            return super().open(name)

    return FlakyFolder(folder.uri, folder.filesystem, folder.root)


def test_batch_load_counts_and_writes_rows_once_on_task_retry(spark, tmp_path):
    df = spark.range(400, numPartitions=4).selectExpr(
        "int(id % 200) AS id", "int(id % 200 + 150) AS x"
    )
    warehouse = Warehouse.named(make_unique_name("test"), SCHEMA, str(tmp_path))
    assert load_batch(
        fail_first_attempt_after_output(df), warehouse, CleaningSettings()
    ) == (400, 200, 94, 106)
    assert_same_rows(warehouse.table.read(spark), [(i, i + 150) for i in range(106)])


@pytest.mark.parametrize("direct", [False, True])
def test_database_append_discards_rows_from_failed_task(spark, direct):
    target = DatabaseTable(
        make_unique_name("test"),
        get_embedded_jdbc_options(spark),
        batch_rows=10,
        direct=direct,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        target.append(
            fail_first_attempt_after_output(spark.range(200, numPartitions=2))
        )
    assert_same_rows(target.read(spark), zip(range(200)))


def test_database_append_deduplicates_repeated_task_commits(spark):
    duplicate_batches = iter([spark.range(50)])

    class DuplicateCommitTable(DatabaseTable):
        def _send(self, df, mode):
            super()._send(df, mode)
            if mode == "overwrite" and (duplicate_df := next(duplicate_batches, None)):
                super()._send(duplicate_df, "append")

    target = DuplicateCommitTable(
        make_unique_name("test"), get_embedded_jdbc_options(spark)
    )
    target.append(spark.range(100))
    assert next(duplicate_batches, None) is None
    assert_same_rows(target.read(spark), zip(range(100)))


def test_rejected_overwrite_leaves_database_unchanged(spark):
    jdbc_options = get_embedded_jdbc_options(spark)
    target = DatabaseTable(make_unique_name("test"), jdbc_options)
    catalog = DatabaseTable("SYS.SYSTABLES", jdbc_options)
    target.append(spark.range(3).selectExpr("int(id) AS id"))
    n_tables = catalog.read(spark).count()
    with pytest.raises(Exception, match="outside the range"):
        target.overwrite(spark.range(2**31 - 2, 2**31 + 2))
    assert_same_rows(target.read(spark), zip(range(3)))
    assert catalog.read(spark).count() == n_tables


@pytest.mark.parametrize("piece_bytes", [4, 10_000])
def test_file_that_grows_after_listing_is_not_partially_read(
    spark, tmp_path, piece_bytes
):
    folder = make_folder_with_files(spark, tmp_path, {"a.csv": "id,x\n1,7\n"})
    listing_df = folder.file(spark, "a.csv")
    make_folder_with_files(spark, tmp_path, {"a.csv": "id,x\n1,7\n2,8\n"})
    df = CsvFiles.listed(folder, listing_df, piece_bytes).rows()
    assert_same_rows(
        df.select("record_no", "problem"), [(0, "the file changed after it was listed")]
    )


@pytest.mark.parametrize("partition_by", [(), ("p",)])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, partition_by):
    target = Table(
        make_unique_name("test"), str(tmp_path / "the table"), partition_by=partition_by
    )
    target.append(spark.range(9).withColumn("p", F.col("id") % 2))
    failing_expr = F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error("made up for the test")
    )
    with pytest.raises(Exception, match="made up for the test"):
        target.overwrite(target.read(spark).withColumn("id", failing_expr))
    assert_same_rows(target.read(spark), [(i, i % 2) for i in range(9)])
    target.overwrite(target.read(spark).withColumn("p", F.lit(5)))
    assert_same_rows(target.read(spark), [(i, 5) for i in range(9)])


def test_append_evaluates_input_once_and_commits_bounded_chunks(spark):
    n_computed = spark.sparkContext.accumulator(0)
    row_counts = []

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    class SpyTable(DatabaseTable):
        def _execute(self, spark, *statements):
            super()._execute(spark, *statements)
            row_counts.append(self.read(spark).count())

    target = SpyTable(
        make_unique_name("test"), get_embedded_jdbc_options(spark), chunk_rows=40
    )
    target.append(spark.range(100, numPartitions=1).mapInArrow(count_rows, "id long"))
    assert (n_computed.value, row_counts) == (100, [40, 80, 100])


def test_append_interrupted_between_chunks_can_be_resumed(spark):
    jdbc_options = get_embedded_jdbc_options(spark)
    allowed_moves = iter([True])

    class FailingTable(DatabaseTable):
        def _move(self, *args, **kwargs):
            if not next(allowed_moves, False):
                raise ConnectionError("a lost connection, made up for the test")
            super()._move(*args, **kwargs)

    target = DatabaseTable(make_unique_name("test"), jdbc_options)
    with pytest.raises(PartialAppendError) as exc_info:
        FailingTable(target.name, jdbc_options, chunk_rows=40).append(spark.range(100))
    target.finish_append(spark, exc_info.value.chunks)
    assert_same_rows(target.read(spark), zip(range(100)))


def test_staging_uses_shared_folder_and_retains_files_only_on_failure(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    with staged(spark.range(3)) as staged_df:
        success_paths = get_input_paths(staged_df)
    with pytest.raises(ZeroDivisionError), staged(spark.range(3)) as staged_df:
        failure_paths = get_input_paths(staged_df)
        raise ZeroDivisionError

    assert success_paths and not any(path.exists() for path in success_paths)
    assert failure_paths and all(path.exists() for path in failure_paths)
    assert all(
        path.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for path in failure_paths
    )
