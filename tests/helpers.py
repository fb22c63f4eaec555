"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.folders import Folder
from tablewash.workspace import create_local_df

NAN = float("nan")
INF = float("inf")


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, list(rows), ddl)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with NaN equal to NaN and a float tolerance for summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings for the duration of a block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_folder_with_files(
    spark: SparkSession, path: Path, files: Mapping[str, str | bytes]
) -> Folder:
    path.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return Folder.at(spark, str(path))


def fail_first_attempt_after_output(df):
    """Wrap `df` so that each task's first attempt fails after emitting all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task, made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete a checkpoint's latest commit to simulate a crash just after that batch's output was written."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple[str, ...]:
    return tuple(
        f"{value + 0.0:.11g}" if isinstance(value, int | float) else repr(value)
        for value in row
    )
