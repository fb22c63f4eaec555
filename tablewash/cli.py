"""Command-line interface. See `python -m tablewash <command> --help` for usage."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewash import clinical
from tablewash.operators import csv_reports, frequencies, profiling
from tablewash.operators.csv_cleaning import clean_csv_files
from tablewash.operators.roles import assign_roles, get_categorical_columns
from tablewash.plans import csv_loads
from tablewash.plans.batch_loads import clean_into_table
from tablewash.plans.inspection import VALUE_COUNT_EXCLUDED_COLUMNS, write_profile
from tablewash.session import build_session
from tablewash.settings import CleaningSettings, Role
from tablewash.settings_file import parse_cleaning_settings, parse_target_schema
from tablewash.sinks.database import DatabaseTable, get_configured_jdbc_options
from tablewash.sinks.tables import LOAD_NO, Table
from tablewash.sinks.typed_files import write_typed_files
from tablewash.sinks.warehouse import Warehouse
from tablewash.sources.csv_files import CsvFiles, read_csv
from tablewash.sources.decoding import TextDecoder
from tablewash.sources.folders import Folder
from tablewash.streaming.drop_folder import watch_folder
from tablewash.streaming.runs import StreamRun
from tablewash.workspace import stage, make_unique_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewash").setLevel(logging.INFO)
    args.command(build_session(settings=dict(args.conf)), args)


def _load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the drop folder's CSV files in the bucket, clean each and append it to the warehouse."""
    drop_folder = _folder(spark, args, "folder")
    bucket = _folder(spark, args, "bucket")
    csv_loads.load_folder(
        spark, drop_folder, bucket, _build_warehouse(spark, args), _load_settings(args)
    )


def _load_object(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean one object of the bucket and append it to the warehouse."""
    bucket = _folder(spark, args, "bucket")
    warehouse = _build_warehouse(spark, args)
    if csv_loads.load_object(
        spark, bucket, args.name, warehouse, _load_settings(args)
    ).files_failed:
        raise SystemExit(
            f"{args.name} was not loaded. The reason is in the table {warehouse.reports.name}"
        )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse's rows with the bucket's cleaned CSV objects."""
    bucket = _folder(spark, args, "bucket")
    csv_loads.rebuild_from_bucket(
        spark, bucket, _build_warehouse(spark, args), _load_settings(args)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each CSV file of the drop folder exactly once, across runs or as it arrives."""
    schema = parse_target_schema(args.settings, clinical.WAREHOUSE_SCHEMA)
    warehouse = Warehouse.named(
        args.table, schema, args.location, partition_by=[LOAD_NO]
    )
    drop_folder = _folder(spark, args, "folder")
    stream_run = StreamRun(args.checkpoint, args.every)
    watch_folder(
        spark, drop_folder, warehouse, _load_settings(args), stream_run
    ).awaitTermination()


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean one CSV or Parquet table of any layout into a Parquet folder."""
    table = Table(make_unique_name("cleaned"), args.output)
    settings = parse_cleaning_settings(args.settings, CleaningSettings())
    clean_into_table(_read_input(spark, args), table, settings, args.by)


def _clean_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder's CSV files, whatever their layouts, into one Parquet table each."""
    files = CsvFiles.in_folder(spark, _folder(spark, args, "folder"))
    output = Folder.at(spark, args.output)
    cleaned = clean_csv_files(
        files, parse_cleaning_settings(args.settings, CleaningSettings())
    )
    # Write the failures first: this write raises an error if the output folder was already used.
    cleaned.failures.write.parquet(f"{output.uri}/failures")
    write_typed_files(cleaned.records(), output)


def _inspect_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on a folder's CSV files, or on one: sizes, headers, types, gaps, value counts and what is broken."""
    folder = _folder(spark, args, "folder")
    if folder.filesystem.get_file_info(folder.root).is_file:
        parent_uri, _, name = folder.uri.rpartition("/")
        folder = Folder.at(spark, parent_uri, folder.decoding)
        files = CsvFiles.listed(folder, folder.file(spark, name))
    else:
        files = CsvFiles.in_folder(spark, folder)
    write_profile(files, args.output)
    expected_columns = parse_target_schema(
        args.settings, clinical.WAREHOUSE_SCHEMA
    ).names
    reports = {
        "files": csv_reports.summarize_files(files),
        "headers": csv_reports.header_drift_report(files, expected_columns),
        "malformed_records": csv_reports.malformed_records(files),
    }
    for name, report in reports.items():
        report.write.parquet(f"{args.output}/{name}")


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a CSV or Parquet table's first rows, types, gaps, numeric profile, rare values and value counts."""
    df = _read_input(spark, args)
    settings = parse_cleaning_settings(args.settings, CleaningSettings())
    numeric_columns = assign_roles(df, settings)[Role.NUMERIC]
    reports = [
        profiling.preview_rows(df),
        profiling.build_schema_report(df),
        profiling.count_missing(df),
    ]
    if numeric_columns:
        reports.append(profiling.profile_table(df, numeric_columns))
    if categorical_columns := get_categorical_columns(df, numeric_columns, settings):
        reports.append(frequencies.find_rarest_below_threshold(df, categorical_columns))
    if value_count_columns := [
        name for name in df.columns if name not in VALUE_COUNT_EXCLUDED_COLUMNS
    ]:
        reports.append(
            frequencies.get_most_frequent_values(df, value_count_columns, args.values)
        )
    for report in reports:
        report.show(max(len(df.columns) * args.values, 3), truncate=False)


def _folder(spark: SparkSession, args: argparse.Namespace, option: str) -> Folder:
    return Folder.at(
        spark, getattr(args, option), TextDecoder(args.encoding, args.strict_encoding)
    )


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the input table. CSV is parsed once and staged as Parquet so later passes can read it in parallel."""
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    return stage(
        read_csv(
            spark, args.input, multiline=not args.single_line, encoding=args.encoding
        )
    )


def _load_settings(args: argparse.Namespace) -> CleaningSettings:
    """Return the cleaning settings for a load, using clinical defaults unless the settings file defines a target."""
    has_custom_target = "target" in args.settings
    return parse_cleaning_settings(
        args.settings, CleaningSettings() if has_custom_target else clinical.SETTINGS
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    schema = parse_target_schema(args.settings, clinical.WAREHOUSE_SCHEMA)
    warehouse = Warehouse.named(args.table, schema, args.location)
    if not args.jdbc:
        return warehouse
    jdbc_options = get_configured_jdbc_options(spark)
    if jdbc_options is None:
        raise SystemExit("--jdbc needs --conf spark.tablewash.jdbc.url=<url>")
    return replace(
        warehouse, table=DatabaseTable(args.table, jdbc_options, direct=args.direct)
    )


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "folder": {"required": True, "help": "path or URI of the drop folder"},
    "bucket": {
        "required": True,
        "help": "path or URI of the raw bucket, such as s3a://raw",
    },
    "name": {"required": True, "help": "the object's name within the bucket"},
    "table": {"required": True, "help": "name of the warehouse table"},
    "location": {
        "help": "folder for the tables' files; needed unless Spark has a lasting catalog"
    },
    "jdbc": {
        "action": "store_true",
        "help": "the table is in the database at spark.tablewash.jdbc.url",
    },
    "direct": {
        "action": "store_true",
        "help": "with --jdbc, use no scratch table; a lost task may repeat rows",
    },
    "checkpoint": {
        "required": True,
        "help": "shared folder for the watcher's progress",
    },
    "every": {"help": "keep running and look this often, such as '1 minute'"},
    "input": {"required": True, "help": "path or URI of the table"},
    "format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "format of the input",
    },
    "output": {"required": True, "help": "new or empty folder for the results"},
    "by": {
        "nargs": "+",
        "default": [],
        "help": "columns whose groups are each cleaned alone",
    },
    "single-line": {
        "action": "store_true",
        "help": "no field holds a line break, so large files can be split",
    },
    "values": {
        "type": int,
        "default": 20,
        "help": "how many of each column's commonest values to show",
    },
    "encoding": {
        "default": "UTF-8",
        "help": "encoding of the CSV files, such as ISO-8859-1 or UTF-16",
    },
    "strict-encoding": {
        "action": "store_true",
        "help": "ill-formed bytes fail their file and do not become U+FFFD",
    },
    "settings": {
        "type": _read_toml,
        "default": {},
        "help": "TOML file with cleaning rules and a target",
    },
    "conf": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "a Spark setting, as key=value",
    },
}

_COMMANDS = {
    "load-folder": (
        _load_folder,
        ["folder", "bucket", "table", "location", "jdbc", "direct"],
    ),
    "load-object": (
        _load_object,
        ["bucket", "name", "table", "location", "jdbc", "direct"],
    ),
    "rebuild": (_rebuild, ["bucket", "table", "location", "jdbc", "direct"]),
    "watch": (_watch, ["folder", "table", "location", "checkpoint", "every"]),
    "clean": (_clean, ["input", "format", "single-line", "output", "by"]),
    "clean-folder": (_clean_folder, ["folder", "output"]),
    "inspect-folder": (_inspect_folder, ["folder", "output"]),
    "profile": (_profile, ["input", "format", "single-line", "values"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewash", description="Profile, clean and load delivered tables."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        encoding_options = (
            ["encoding"] if "input" in options else ["encoding", "strict-encoding"]
        )
        for option in [*options, *encoding_options, "settings", "conf"]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
