"""Tests that the code paths for large inputs match small-input results and keep task sizes bounded."""

import codecs
import re
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tablewash import clean
from tablewash.operators import csv_cleaning, duplicates, frequencies
from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.plans.quarantine import Quarantine
from tablewash.settings import CleaningSettings
from tablewash.sinks import tables
from tablewash.sinks.warehouse import Warehouse
from tablewash.sources import csv_files, folders
from tablewash.streaming import replay, runs
from tablewash.workspace import make_unique_name
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_folder_with_files,
    collect_rows,
    session_settings,
    table,
)
from tests.test_plans import get_final_plan

SMALL_TASK_SETTINGS = {"spark.tablewash.taskBytes": "4000"}
SCHEMA = TargetSchema(
    (TargetColumn("x", IntegerType()), TargetColumn("y", DoubleType())), order_by=("x",)
)


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    """Records from many small files and one large file, with duplicates, float edge cases and heavy skew on one row."""
    rows = [(f"f{n % 40}", n % 450, 20.0 + n % 3) for n in range(700)] + [
        ("large", n, 21.0) for n in range(400)
    ]
    rows += [(f"f{n % 3}", 7, 22.0) for n in range(600)]
    rows += [
        (file, x, y)
        for file in ("f1", "f2", None)
        for x in (1, None)
        for y in (-0.0, 0.0, NAN, NAN, None)
    ]
    path = str(tmp_path_factory.mktemp("records") / "rows")
    table(spark, "file string, x int, y double", rows).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def capture_write_plans(spark, action):
    """Run `action` and return the physical plan tree of each write it triggers."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    bus.waitUntilEmpty()
    baseline_id = store.executionsList().last().executionId()
    action()
    bus.waitUntilEmpty()
    executions = map(
        store.execution,
        range(baseline_id + 1, store.executionsList().last().executionId() + 1),
    )
    plans = [
        entry.get().physicalPlanDescription().partition("\n\n")[0]
        for entry in executions
        if entry.isDefined()
    ]
    return [
        plan.partition("== Initial Plan ==")[0]
        for plan in plans
        if "WriteFiles" in plan
    ]


def get_max_partition_rows(df):
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


def test_unpack_files_sends_contents_to_python_in_small_chunks(
    spark, tmp_path, monkeypatch
):
    files = [
        ("large.csv", "é😀,x\n" * 50_000),
        ("empty.csv", ""),
        ("a/twice.csv", "x"),
        ("a/twice.csv", "x"),
    ]
    contents_df = table(spark, "file_name string, content string", files).coalesce(1)
    inputs = []
    map_in_arrow = type(contents_df).mapInArrow
    monkeypatch.setattr(
        type(contents_df),
        "mapInArrow",
        lambda df, *args: inputs.append(df) or map_in_arrow(df, *args),
    )
    assert (
        folders.unpack_files(contents_df, folders.Folder.at(spark, str(tmp_path))) == 4
    )
    assert all(
        (tmp_path / name).read_bytes() == content.encode() for name, content in files
    )
    assert max(len(row[-1]) for row in collect_rows(inputs[0])) <= 1024


def test_transcodes_characters_split_across_chunks(spark, tmp_path):
    text = "x" + "😀é" * 2000
    contents_df = table(spark, "file_name string, content string", [("a.csv", text)])

    def transcode(chunks):
        return (
            chunk.encode("utf-16-le") for chunk in codecs.iterdecode(chunks, "utf-8")
        )

    written_df = folders.write_files_lazily(
        contents_df, folders.Folder.at(spark, str(tmp_path)), transcode
    )
    assert collect_rows(written_df) == [("a.csv", 12_002)]
    assert (tmp_path / "a.csv").read_bytes() == text.encode("utf-16-le")


def test_writes_complete_files_across_batches_and_returns_only_sizes(spark, tmp_path):
    files = {
        f"{n_bytes}.csv": ("abcdefg" * 1000)[:n_bytes]
        for n_bytes in (0, 1, 1023, 1024, 1025, 7000)
    }
    contents_df = table(
        spark, "file_name string, content string", files.items()
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        file_sizes = collect_rows(
            folders.write_files_lazily(
                contents_df, folders.Folder.at(spark, str(tmp_path))
            )
        )
    assert file_sizes == [(name, len(content)) for name, content in files.items()]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == files


def test_folder_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    files = {f"{n}.csv": "x" * (n % 5) for n in range(8000)}
    folder = make_folder_with_files(spark, tmp_path, files)
    calls = []
    (tmp_path / "linked.csv").symlink_to(tmp_path / "4.csv")
    (tmp_path / "dangling.csv").symlink_to(tmp_path / "absent.csv")
    sizes = {name: len(text) for name, text in files.items()} | {"linked.csv": 4}
    assert_same_rows(folder.files(spark), sizes.items())

    df_cls = type(spark.range(0))
    map_in_arrow = df_cls.mapInArrow
    monkeypatch.setattr(
        df_cls,
        "mapInArrow",
        lambda df, *args: calls.append((df, args[0])) or map_in_arrow(df, *args),
    )
    monkeypatch.setattr(folders, "_BATCH_ENTRIES", 100)
    folder.files(spark)
    ((roots_df, list_entries),) = calls
    batches = roots_df.toArrow().to_batches()
    tracemalloc.start()
    try:
        n_listed = sum(map(len, list_entries(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_listed == len(sizes) and peak_bytes < 250_000


def test_per_file_cleaning_splits_only_large_files_across_partitions(spark, records):
    expected = collect_rows(clean(records, by=["file"]))
    with session_settings(spark, SMALL_TASK_SETTINGS):
        actual = collect_rows(
            clean(records, by=["file"]).withColumn("task", F.spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    tasks_per_file = Counter(file for file, _ in {(row[0], row[-1]) for row in actual})
    assert tasks_per_file["large"] > 4 and all(
        tasks_per_file[f"f{n}"] == 1 for n in range(3, 40)
    )


def test_map_files_yields_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield type(batch).from_pydict({"n_bytes": [batch.nbytes]})

    df = spark.range(12, numPartitions=1)
    map_in_arrow = df.mapInArrow
    df.mapInArrow = lambda func, _: map_in_arrow(
        lambda batches: get_batch_sizes(func(batches)), "n_bytes bigint"
    )
    batch_sizes = collect_rows(
        folders.map_files(df, lambda _: ("x" * 2**20,), ["id"], "text string")
    )
    assert max(batch_sizes)[0] < 3 * 2**20


def test_least_frequent_values_of_small_files_use_bounded_partitions(spark, records):
    expected = collect_rows(
        frequencies.get_least_frequent_values(records, ["x", "y"], ["file"])
    )
    with session_settings(spark, SMALL_TASK_SETTINGS):
        least_frequent_df = frequencies.get_least_frequent_values(
            records, ["x", "y"], ["file"]
        )
        assert_same_rows(least_frequent_df, expected)
        assert get_max_partition_rows(least_frequent_df) < len(expected) / 2


def test_cells_of_small_files_are_exploded_after_shuffle(spark, tmp_path):
    texts = {
        f"{n}.csv": "age,flag\n" + "".join(f"{20 + k + n},{k % 2}\n" for k in range(10))
        for n in range(30)
    }
    files = csv_files.CsvFiles.in_folder(
        spark, make_folder_with_files(spark, tmp_path, texts)
    )
    cleaned = []
    with session_settings(spark, SMALL_TASK_SETTINGS):
        plans = capture_write_plans(
            spark,
            lambda: cleaned.append(
                csv_cleaning.clean_csv_files(files, CleaningSettings())
            ),
        )
    assert re.findall("Generate|Exchange", plans[-1]) == ["Generate", "Exchange"]
    assert_same_rows(
        cleaned[0].cells(),
        csv_cleaning.clean_csv_files(files, CleaningSettings()).cells(),
    )


def test_deduplication_uses_bounded_partitions(spark, records):
    df = records.drop("file")
    with session_settings(spark, SMALL_TASK_SETTINGS):
        deduplicated_df = duplicates.drop_duplicate_rows(df)
        assert sorted(map(repr, collect_rows(deduplicated_df))) == sorted(
            map(repr, collect_rows(df.distinct()))
        )
        assert get_max_partition_rows(deduplicated_df) < 200


def test_cross_file_deduplication_uses_bounded_partitions(spark, records):
    expected = collect_rows(duplicates.drop_cross_file_duplicates(records, "file"))
    with session_settings(spark, SMALL_TASK_SETTINGS):
        deduplicated_df = duplicates.drop_cross_file_duplicates(records, "file")
        assert_same_rows(deduplicated_df, expected)
        assert get_max_partition_rows(deduplicated_df) < 200


def test_append_quarantines_rejects_without_sorting_input(spark, records, tmp_path):
    warehouse = Warehouse.named(make_unique_name("screened"), SCHEMA, str(tmp_path))
    assert (
        "Sort" not in capture_write_plans(spark, lambda: warehouse.append(records))[0]
    )
    assert (
        warehouse.table.read(spark).count(),
        warehouse.rejects.read(spark).count(),
    ) == (1706, 24)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_ungrouped_cleaning_uses_bounded_partitions(spark, records):
    expected = collect_rows(clean(records))
    with session_settings(spark, SMALL_TASK_SETTINGS):
        cleaned_df = clean(records)
        assert_same_rows(cleaned_df, expected)
        assert get_max_partition_rows(cleaned_df) < 200


def test_counting_cross_file_duplicates_shuffles_rows_once(spark, records, capsys):
    expected = collect_rows(duplicates.count_cross_file_duplicates(records, "file"))
    with session_settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(
            duplicates.count_cross_file_duplicates(records, "file"), expected
        )
        plan = get_final_plan(
            duplicates.count_cross_file_duplicates(records.where("x != 7"), "file"),
            capsys,
        )
    assert len(re.findall(r"- Exchange hashpartitioning\([^\n]*\bx#", plan)) == 1


def test_sorted_write_scales_partitions_with_row_count(spark):
    df = spark.range(60_000, numPartitions=2).select(
        (F.col("id") * 7919 % 60_000).alias("x")
    )
    with session_settings(spark, SMALL_TASK_SETTINGS):
        sorted_df = tables.range_partition_and_sort(df, ["x"])
        assert get_max_partition_rows(sorted_df) < 3000
        assert collect_rows(sorted_df) == [(x,) for x in range(60_000)]


def test_numbered_load_quarantines_rejects_without_sorting_input(
    spark, records, tmp_path
):
    warehouse = Warehouse.named(
        make_unique_name("quarantined"),
        SCHEMA,
        str(tmp_path),
        partition_by=[tables.LOAD_NO],
    )
    assert (
        "Sort"
        not in capture_write_plans(spark, lambda: warehouse.put_load(records, 1))[0]
    )
    invalid_df = records.where("x IS NULL OR y IS NULL OR isnan(y)")
    assert_same_rows(
        warehouse.rejects.read(spark).select("x", "y"), invalid_df.select("x", "y")
    )


def test_quarantine_replay_rewrites_remaining_rejects_without_sorting(spark, tmp_path):
    warehouse = Warehouse.named(
        make_unique_name("held"),
        SCHEMA,
        str(tmp_path / "tables"),
        partition_by=[tables.LOAD_NO],
    )
    for load_no in (1, 2):
        warehouse.put_load(
            table(spark, "x int, y double", [(0, 4.0), (load_no, None), (None, 1.0)]),
            load_no,
        )
    quarantine = Quarantine(warehouse, str(tmp_path / "journal"), {"y": DoubleType()})
    plans = capture_write_plans(spark, lambda: quarantine.replay(spark))
    assert ["Sort" in plan for plan in plans] == [False, True, False, False]
    assert_same_rows(
        warehouse.rejects.read(spark).select("x", "y", tables.LOAD_NO),
        [(None, 1.0, 1), (None, 1.0, 2)],
    )
    assert_same_rows(
        warehouse.table.read(spark).select("x", "y"),
        [(0, 4.0), (0, 4.0), (1, 4.0), (2, 4.0)],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_stream_replay_splits_history_into_batches_without_sorting(
    spark, records, tmp_path
):
    target = tables.Table(make_unique_name("replayed"), str(tmp_path / "rows"))

    def start_query(stream_df, run: runs.StreamRun):
        return run.append_to(stream_df, target)

    assert (
        "Sort"
        not in capture_write_plans(
            spark, lambda: replay.replay(records, "file", start_query)
        )[0]
    )
    assert_same_rows(target.read(spark), records)
