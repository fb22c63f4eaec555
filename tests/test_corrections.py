"""Test reloading corrected files and replaying quarantined rows, including crash recovery."""

import pytest
from pyspark.sql.types import IntegerType, ShortType, StringType

from tablewash import CleaningSettings
from tablewash.operators.conform import TargetColumn, TargetSchema
from tablewash.plans.quarantine import Quarantine
from tablewash.plans.reloads import FolderSync
from tablewash.sinks.tables import LOAD_NO, Table
from tablewash.sinks.warehouse import SOURCE_FILE, Warehouse
from tablewash.workspace import make_unique_name
from tests.helpers import assert_same_rows, make_folder_with_files, table

SCHEMA = TargetSchema(
    (TargetColumn("x", ShortType(), (0, 255)), TargetColumn("s", StringType())), ("x",)
)


class SimulatedCrash(Exception):
    """A stop, made up for the test."""


def simulate_crash(*_):
    raise SimulatedCrash


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse.named(
        make_unique_name("test"), SCHEMA, str(tmp_path), [SOURCE_FILE], [LOAD_NO]
    )


@pytest.mark.parametrize("crashes", [False, True])
def test_sync_reloads_changed_files_and_skips_unchanged_files(
    spark, tmp_path, monkeypatch, warehouse, crashes
):
    ledger = Table(
        make_unique_name("test"), str(tmp_path / "ledger"), partition_by=(LOAD_NO,)
    )
    sync = FolderSync(
        warehouse, ledger, CleaningSettings(), load_bytes=1000 if crashes else 20
    )
    initial_files = {
        "same.csv": "x,s\n1,a\n1,\n",
        "fixed.csv": "x,s\n2,b\n2,\n",
        "broken.csv": "x,s\n3,c\n",
    }
    sync.run(spark, make_folder_with_files(spark, tmp_path / "inbox", initial_files))

    inbox = make_folder_with_files(
        spark,
        tmp_path / "inbox",
        {"fixed.csv": "x,s\n4,d\n", "broken.csv": "", "new.csv": "x,s\n5,e"},
    )
    if crashes:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "replace_loads", simulate_crash)
            sync.run(spark, inbox)
    loads = sync.run(spark, inbox)
    assert not sync.run(spark, inbox)

    assert_same_rows(
        warehouse.table.read(spark).select("x", "s"), [(1, "a"), (4, "d"), (5, "e")]
    )
    assert_same_rows(warehouse.rejects.read(spark).select(SOURCE_FILE), [("same.csv",)])
    reloaded = {
        file.file_name: file.change
        for file in sync.loaded_files(spark).collect()
        if file[LOAD_NO] in loads
    }
    assert reloaded == {
        "fixed.csv": "changed",
        "broken.csv": "changed",
        "new.csv": "new",
    }


@pytest.mark.parametrize("stop_at", [None, "put_load", "replace_loads", "drop_load"])
def test_replay_loads_repairable_rejects_exactly_once(
    spark, tmp_path, monkeypatch, warehouse, stop_at
):
    def load_batch(load_no, *rows):
        batch_df = table(
            spark,
            f"{SOURCE_FILE} string, x int, s string",
            [("f", *row) for row in rows],
        )
        warehouse.put_load(batch_df, load_no)

    load_batch(0, (10, "a"), (13, "b"), (None, "twice"), (None, "twice"), (300, None))
    load_batch(1, (256, "alone"))
    quarantine = Quarantine(warehouse, str(tmp_path / "journal"), {"x": IntegerType()})
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, stop_at, simulate_crash)
            quarantine.replay(spark)
    else:
        assert quarantine.replay(spark)[1:] == (3, 1)
    load_batch(2, (-1, "later"))
    assert quarantine.replay(spark)[1:] == (1, 1)

    repaired_rows = [(11, "twice"), (11, "twice"), (11, "alone"), (11, "later")]
    assert_same_rows(
        warehouse.table.read(spark).select("x", "s"),
        [(10, "a"), (13, "b"), *repaired_rows],
    )
    assert_same_rows(
        warehouse.rejects.read(spark).select("x", "s", "reason"), [(300, None, "range")]
    )
