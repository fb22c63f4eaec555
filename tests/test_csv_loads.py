"""Test CSV ingestion from real folders into the warehouse with late, changed, malformed or missing files."""

import time
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ShortType, StringType

from tablewash import CleaningSettings
from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.operators.csv_cleaning import clean_csv_files
from tablewash.sinks.tables import LOAD_NO
from tablewash.sinks.typed_files import write_typed_files
from tablewash.sinks.warehouse import SOURCE_FILE, Warehouse
from tablewash.sources.csv_files import CsvFiles
from tablewash.sources.decoding import TextDecoder
from tablewash.sources.folders import Folder, unpack_files
from tablewash.streaming.drop_folder import watch_folder
from tablewash.streaming.runs import StreamRun
from tablewash.workspace import make_unique_name
from tests.helpers import (
    assert_same_rows,
    make_folder_with_files,
    delete_last_commit,
    table,
)

SCHEMA = TargetSchema(
    (TargetColumn("x", ShortType(), (0, 255)), TargetColumn("s", StringType())), ("x",)
)
SETTINGS = CleaningSettings(as_of=date(2025, 1, 1))


def make_warehouse(tmp_path, schema=SCHEMA, **options):
    return Warehouse.named(
        make_unique_name("test"),
        schema,
        str(tmp_path / "warehouse"),
        lineage=[SOURCE_FILE],
        **options
    )


@pytest.mark.parametrize(
    "name", ["../outside.csv", "/etc/outside.csv", "a/../../outside.csv"]
)
def test_unpack_files_rejects_path_traversal(spark, tmp_path, name):
    folder = make_folder_with_files(spark, tmp_path / "inbox", {})
    with pytest.raises(Exception, match="Not a relative file path"):
        unpack_files(
            table(spark, "file_name string, content string", [(name, "x")]), folder
        )


def test_writes_each_file_with_its_own_schema(spark, tmp_path):
    inbox = make_folder_with_files(
        spark,
        tmp_path / "inbox",
        {
            "visits.csv": "ID,age,Age,seen\n7,30,1.5,2024-01-02 10:00:00\n8,115,NaN,2999-01-01\n9,41,2.5,\n",
            "notes.csv": 'note,serial\n" a ",3000000001\n" a ",3000000001,surplus\n',
            "broken.csv": b"\xff",
            "empty.csv": "",
        },
    )
    inbox = replace(inbox, decoding=TextDecoder(strict=True))
    cleaned = clean_csv_files(
        CsvFiles.in_folder(spark, inbox), replace(SETTINGS, name_match="substring")
    )
    assert (
        write_typed_files(
            cleaned.records(), Folder.at(spark, str(tmp_path / "out")), cells_per_part=8
        )
        == 3
    )

    visits, notes = (
        pq.read_table(tmp_path / "out" / name) for name in ("visits.csv", "notes.csv")
    )
    assert list(map(str, visits.schema.types)) == [
        "string",
        "int32",
        "double",
        "date32[day]",
    ]
    assert list(map(str, notes.schema.types)) == ["string", "int64"]
    assert visits.to_pydict() == {
        "ID": ["7", "8", "9"],
        "age": [30, 35, 41],
        "Age_2": [1.5, 2.0, 2.5],
        "seen": [date(2024, 1, 2), None, None],
    }
    assert notes.to_pydict() == {"note": ["a"], "serial": [3000000001]}
    assert_same_rows(
        cleaned.failures,
        [("broken.csv", "the file is not UTF-8"), ("empty.csv", "the file is empty")],
    )


def test_watch_folder_loads_each_file_exactly_once_after_crash(spark, tmp_path):
    warehouse = make_warehouse(tmp_path, partition_by=[LOAD_NO])
    run = StreamRun(str(tmp_path / "checkpoint"))

    def ingest_files(files):
        watch_folder(
            spark,
            make_folder_with_files(spark, tmp_path / "inbox", files),
            warehouse,
            SETTINGS,
            run,
        ).awaitTermination()

    nested_files = dict.fromkeys(["old/deep.csv", "year=1/deep.csv"], "x,s\n9,z\n")
    ingest_files({"a [1] 5% #.csv": "x,s\n1,a\n", "empty.csv": "", **nested_files})
    ingest_files({"10:30.csv": "x,s\n2,b\n,\n", "bad.csv": "y\n1\n"})
    delete_last_commit(tmp_path / "checkpoint")
    ingest_files({})
    ingest_files({"_hidden.csv": "x,s\n3,c\n"})
    ingest_files({"d.csv": "x,s\n4,d\n"})
    ingest_files({})

    assert_same_rows(
        warehouse.table.read(spark).select("x", "s"),
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
    )
    assert warehouse.rejects.read(spark).count() == 1
    assert_same_rows(
        warehouse.reports.read(spark).groupBy("status").count(),
        [("loaded", 4), ("failed", 2)],
    )


@pytest.mark.parametrize("crashes", [False, True])
def test_processes_hidden_and_empty_files_when_no_other_files_arrive(
    spark, tmp_path, monkeypatch, crashes
):
    warehouse = make_warehouse(tmp_path, partition_by=[LOAD_NO])
    run = StreamRun(str(tmp_path / "checkpoint"))
    listing_calls = []
    list_files = Folder.files
    expected_reports = []
    monkeypatch.setattr(
        Folder, "files", lambda *args: listing_calls.append(None) or list_files(*args)
    )

    for name, content in {
        "_x.csv": "x,s\n1,a\n",
        "empty.csv": "",
        ".x.csv": "x,s\n2,b\n",
    }.items():
        inbox = make_folder_with_files(spark, tmp_path / "inbox", {name: content})
        watch_folder(spark, inbox, warehouse, SETTINGS, run).awaitTermination()
        if crashes:
            delete_last_commit(tmp_path / "checkpoint")
            watch_folder(spark, inbox, warehouse, SETTINGS, run).awaitTermination()
        expected_reports.append((name, "loaded" if content else "failed"))
        assert_same_rows(
            warehouse.reports.read(spark).select("file_name", "status"),
            expected_reports,
        )
    assert_same_rows(warehouse.table.read(spark).select("x", "s"), [(1, "a"), (2, "b")])
    assert crashes or len(listing_calls) == 3


def test_running_stream_loads_file_arriving_after_idle_batches(spark, tmp_path):
    warehouse = make_warehouse(tmp_path, partition_by=[LOAD_NO])
    inbox = make_folder_with_files(spark, tmp_path / "inbox", {})
    query = watch_folder(
        spark,
        inbox,
        warehouse,
        SETTINGS,
        StreamRun(str(tmp_path / "checkpoint"), "1 second"),
    )

    def await_two_batches():
        target_batch_count = len(query.recentProgress) + 2
        while query.isActive and len(query.recentProgress) < target_batch_count:
            time.sleep(0.2)

    try:
        await_two_batches()
        with inbox.create("_late.csv") as stream:
            stream.write(b"x,s\n1,a\n")
        await_two_batches()
    finally:
        query.stop()
    assert_same_rows(warehouse.table.read(spark).select("x", "s"), [(1, "a")])


def test_writes_header_only_file_as_empty_table(spark, tmp_path):
    inbox = make_folder_with_files(
        spark, tmp_path / "inbox", {"a.csv": "name,visit date\n"}
    )
    cleaned = clean_csv_files(CsvFiles.in_folder(spark, inbox), SETTINGS)
    write_typed_files(cleaned.records(), Folder.at(spark, str(tmp_path / "out")))
    output_df = spark.read.parquet(str(tmp_path / "out" / "a.csv"))
    assert output_df.dtypes == [("name", "string"), ("visit_date", "date")]
    assert (
        output_df.isEmpty() and cleaned.cells().isEmpty() and cleaned.failures.isEmpty()
    )
