"""Test the CLI commands end to end, from arguments to output files."""

from datetime import date
from pathlib import Path

import pytest

from tablewash import clinical
from tablewash.cli import main
from tablewash.sinks.database import (
    CONNECTION_PREFIX,
    DatabaseTable,
    get_embedded_jdbc_options,
)
from tablewash.workspace import make_unique_name
from tests.helpers import assert_same_rows, make_folder_with_files, session_settings

# Synthetic patient records.
CLINICAL_CSV = (
    ",".join(clinical.WAREHOUSE_SCHEMA.names)
    + "\n2020,Male,50,Here,0,0,1,0,0,0,0,never,25.5,5.5,100,0\n"
)
VISITS_CSV = (
    "Visit ID,visit date,location,age,weight (kg),insulin units\n"
    "1,2024-01-01, Here ,30,3.5,0\n"
    "2,2024-01-02,There,999,500,40\n"
    "3,2025-01-02,There,41,90.5,0\n"
)
EXAMPLE_SETTINGS = Path(__file__).parent.parent / "examples" / "visits.toml"


def run(command, **options):
    main(
        [
            command,
            *(
                f"--{name}" if value is True else f"--{name}={value}"
                for name, value in options.items()
            ),
        ]
    )


def test_loads_append_and_rebuild_overwrites(spark, tmp_path):
    make_folder_with_files(spark, tmp_path / "inbox", {"a.csv": CLINICAL_CSV})

    def run_and_count_rows(command, **options):
        run(
            command,
            table=make_unique_name("test"),
            location=tmp_path / "warehouse",
            bucket=tmp_path / "bucket",
            **options,
        )
        return spark.read.parquet(str(tmp_path / "warehouse" / "rows")).count()

    assert run_and_count_rows("load-folder", folder=tmp_path / "inbox") == 1
    assert run_and_count_rows("load-object", name="a.csv") == 2
    assert run_and_count_rows("rebuild") == 1


def test_load_object_writes_to_jdbc_table(spark, tmp_path):
    make_folder_with_files(spark, tmp_path / "bucket", {"a.csv": CLINICAL_CSV})
    table_name = make_unique_name("test")
    jdbc_options = get_embedded_jdbc_options(spark)
    options = {
        "bucket": tmp_path / "bucket",
        "name": "a.csv",
        "table": table_name,
        "location": tmp_path / "side",
    }
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("load-object", jdbc=True, **options)
    with session_settings(
        spark, {CONNECTION_PREFIX + key: value for key, value in jdbc_options.items()}
    ):
        run("load-object", jdbc=True, **options)
    assert DatabaseTable(table_name, jdbc_options).read(spark).count() == 1


def test_settings_file_configures_custom_dataset(spark, tmp_path):
    make_folder_with_files(spark, tmp_path / "inbox", {"visits.csv": VISITS_CSV})
    folders = {
        "folder": tmp_path / "inbox",
        "location": tmp_path / "warehouse",
        "checkpoint": tmp_path / "checkpoint",
    }
    for _ in range(2):
        run(
            "watch",
            table=make_unique_name("test"),
            settings=EXAMPLE_SETTINGS,
            **folders,
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "warehouse" / "rows")).drop("load_no"),
        [
            (1, date(2024, 1, 1), "Here", 30, 3.5, 0),
            (2, date(2024, 1, 2), "There", 35, 47.0, 40),
        ],
    )


def test_cleans_and_profiles_single_file(spark, tmp_path, capsys):
    make_folder_with_files(spark, tmp_path, {"visits.csv": VISITS_CSV})
    run("clean", input=tmp_path / "visits.csv", output=tmp_path / "cleaned")
    cleaned_df = spark.read.parquet(str(tmp_path / "cleaned"))
    assert_same_rows(cleaned_df.select("Visit_ID", "age"), [(1, 30), (2, 35), (3, 41)])
    run("profile", input=tmp_path / "cleaned", format="parquet")
    stdout = capsys.readouterr().out
    assert all(
        heading in stdout
        for heading in ("weight_kg", "dtype", "n_missing", "median", "column_value")
    )


def test_load_object_exits_on_load_failure(spark, tmp_path):
    make_folder_with_files(spark, tmp_path / "bucket", {"visits.csv": VISITS_CSV})
    options = {
        "bucket": tmp_path / "bucket",
        "table": make_unique_name("test"),
        "location": tmp_path / "warehouse",
    }
    with pytest.raises(SystemExit, match="visits.csv was not loaded"):
        run("load-object", name="visits.csv", **options)


def test_inspects_and_cleans_folder_with_mixed_schemas(spark, tmp_path):
    make_folder_with_files(
        spark,
        tmp_path / "inbox",
        {"a.csv": CLINICAL_CSV + "1,2\n", "b.csv": VISITS_CSV, "c.csv": ""},
    )

    def read_output(path, *columns):
        return spark.read.parquet(str(tmp_path / path)).select(*columns)

    run("inspect-folder", folder=tmp_path / "inbox", output=tmp_path / "reports")
    assert_same_rows(
        read_output("reports/files", "n_columns", "n_records"),
        [(16, 2), (6, 3), (0, 0)],
    )
    assert_same_rows(
        read_output("reports/headers", "verdict"),
        [("same",), ("mismatch",), ("empty",)],
    )
    assert_same_rows(
        read_output("reports/malformed_records", "file_name", "record"),
        [("a.csv", "1,2")],
    )

    run("clean-folder", folder=tmp_path / "inbox", output=tmp_path / "cleaned")
    assert_same_rows(
        read_output("cleaned/b.csv", "location", "age"),
        [("Here", 30), ("There", 35), ("There", 41)],
    )
    assert_same_rows(read_output("cleaned/failures", "file_name"), [("c.csv",)])


def test_inspect_single_file_reports_decoding_error_until_encoding_is_set(
    spark, tmp_path
):
    make_folder_with_files(
        spark, tmp_path, {"a.csv": "city,age\nMünster,1\nMünster,2\n".encode("latin-1")}
    )
    run(
        "inspect-folder",
        folder=tmp_path / "a.csv",
        output=tmp_path / "first",
        **{"strict-encoding": True},
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/first/problems"),
        [("a.csv", "the file is not UTF-8")],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/first/headers").first().verdict == "unreadable"
    )
    run(
        "inspect-folder",
        folder=tmp_path / "a.csv",
        output=tmp_path / "second",
        encoding="ISO-8859-1",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/second/value_counts"),
        [("a.csv", 1, "city", "Münster", 2)],
    )


def test_profile_shows_most_frequent_values(spark, tmp_path, capsys):
    make_folder_with_files(
        spark,
        tmp_path,
        {"a.csv": "city\n" + "Here\n" * 3 + "Münster\n" * 2 + "There\n"},
    )
    run("profile", input=tmp_path / "a.csv", values=2, **{"single-line": True})
    last_rows = capsys.readouterr().out.replace(" ", "").split()[-3:-1]
    assert last_rows == ["|city|Here|3|", "|city|Münster|2|"]
