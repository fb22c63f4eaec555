"""JDBC sink for any database with a driver on Spark's classpath."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Any, ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.folders import Folder
from tablewash.workspace import (
    is_local_mode,
    get_shared_folder,
    staged,
    make_unique_name,
)

CONNECTION_PREFIX = "spark.tablewash.jdbc."
BATCH_ROWS = 5000

_MAX_WRITE_ATTEMPTS = 3


class PartialAppendError(RuntimeError):
    """Raised when an append is only partially committed.

    `chunks` lists the remaining staging tables. Pass it to `DatabaseTable.finish_append` to resume.
    """

    def __init__(self, staging_tables: Sequence[str]) -> None:
        super().__init__(
            f"The rows that were not appended are in the tables {', '.join(staging_tables)}"
        )
        self.chunks = list(staging_tables)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, created on first write if it does not exist.

    A task that fails just after committing writes duplicates when retried. To prevent this, each chunk
    is written to a staging table and retried until the row count matches. Once all chunks are staged,
    each is inserted into the target and its staging table dropped in one transaction. This bounds the
    transaction size of an append and writes every row exactly once. Appends are not idempotent:
    rerunning one inserts its rows again.

    Attributes:
        name: Table name in the database.
        connection: Spark JDBC options: `url` and, if required, `user` and `password`.
        batch_rows: Number of rows per insert batch.
        chunk_rows: Maximum number of rows per transaction.
        max_connections: Maximum number of concurrent JDBC tasks, unless overridden by `numPartitions`.
        split_by: Integer columns used to partition reads by their sum modulo the partition count.
        direct: Whether to bypass staging tables, losing the exactly-once guarantee. Intended for
            accounts without permission to create tables.
    """

    name: str
    connection: Mapping[str, str] = field(repr=False)
    batch_rows: int = BATCH_ROWS
    chunk_rows: int = 200 * BATCH_ROWS
    max_connections: int = 8
    split_by: tuple[str, ...] = ()
    direct: bool = False

    holds_infinity: ClassVar[bool] = False

    def prepare(self, df: DataFrame) -> None:
        """Create the table if it does not exist, and raise ValueError if it is missing any column of `df`."""
        self._create(df, "ignore")
        table_columns = self._reader(df.sparkSession).columns
        if not set(map(str.lower, df.columns)) <= set(map(str.lower, table_columns)):
            raise ValueError(
                f"Table {self.name} has the columns {table_columns}, not {df.columns}"
            )

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name.

        Unless `direct` is set, any failure other than `PartialAppendError` means no rows were added.
        """
        self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows in one transaction, preserving the table definition. `df` may read from this table.

        A `direct` overwrite recreates the table if Spark cannot truncate it.
        """
        self._write(df, "overwrite")

    def finish_append(self, spark: SparkSession, staging_tables: Sequence[str]) -> None:
        """Move rows from `staging_tables` into this table, using one transaction per staging table."""
        for n_committed, staging_table in enumerate(staging_tables):
            try:
                self._move(spark, [staging_table])
            except Exception as error:
                raise PartialAppendError(staging_tables[n_committed:]) from error

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the column types reported by the database."""
        if not self.split_by:
            return self._reader(spark)
        n_partitions = int(self._options()["numPartitions"])
        quote = self._dialect(spark).quoteIdentifier
        sum_expr = " + ".join(
            f"MOD(COALESCE({quote(name)}, 0), {n_partitions})" for name in self.split_by
        )
        return self._reader(
            spark,
            [
                f"MOD(ABS({sum_expr}), {n_partitions}) = {index}"
                for index in range(n_partitions)
            ],
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        self.prepare(df)
        with staged(df, maxRecordsPerFile=self.chunk_rows) as staged_df:
            chunks = _iter_chunks(staged_df, self.chunk_rows)
            if not self.direct:
                self._write_through_scratch(df.sparkSession, chunks, mode)
                return
            for index, (chunk, _) in enumerate(chunks):
                self._send(chunk, "append" if index else mode)

    def _write_through_scratch(
        self, spark: SparkSession, chunks: Iterator[tuple[DataFrame, int]], mode: str
    ) -> None:
        prefix = make_unique_name("tablewash")
        staging_tables = []
        try:
            for chunk, n_rows in chunks:
                staging_table = replace(self, name=f"{prefix}_{len(staging_tables)}")
                staging_table._create(chunk, "error")
                staging_tables.append(staging_table.name)
                staging_table._fill(chunk, n_rows)
            n_in_first_commit = len(staging_tables) if mode == "overwrite" else 1
            self._move(
                spark, staging_tables[:n_in_first_commit], clear=mode == "overwrite"
            )
        except BaseException:
            self._execute(spark, *(f"DROP TABLE {name}" for name in staging_tables))
            raise
        self.finish_append(spark, staging_tables[n_in_first_commit:])

    def _fill(self, df: DataFrame, n_expected: int) -> None:
        """Overwrite the table with `df`, retrying on a row count mismatch so each row is stored exactly once."""
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self._send(df, "overwrite")
            (n_written,) = self._aggregate(df.sparkSession, "COUNT(*) AS n")
            if n_written == n_expected:
                return
        raise RuntimeError(
            f"The database received {n_written} rows where {n_expected} were sent"
        )

    def _move(
        self, spark: SparkSession, staging_tables: Sequence[str], clear: bool = False
    ) -> None:
        dialect = self._dialect(spark)
        columns = replace(self, name=staging_tables[0])._reader(spark).columns
        target_name_map = {name.lower(): name for name in self._reader(spark).columns}
        source_cols = ", ".join(map(dialect.quoteIdentifier, columns))
        target_cols = ", ".join(
            dialect.quoteIdentifier(target_name_map[name.lower()]) for name in columns
        )
        statements = [dialect.getTruncateQuery(self.name)] if clear else []
        statements += [
            f"INSERT INTO {self.name} ({target_cols}) SELECT {source_cols} FROM {table}"
            for table in staging_tables
        ]
        self._execute(
            spark, *statements, *(f"DROP TABLE {table}" for table in staging_tables)
        )

    def _create(self, df: DataFrame, mode: str) -> None:
        df.limit(0).write.format("jdbc").options(**self._options()).mode(mode).save()

    def _send(self, df: DataFrame, mode: str) -> None:
        options = self._options()
        repartitioned_df = df.repartition(int(options["numPartitions"]))
        repartitioned_df.write.format("jdbc").options(**options).option(
            "truncate", True
        ).mode(mode).save()

    def _reader(
        self, spark: SparkSession, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.connection["url"],
            self.name,
            predicates=predicates,
            properties=self._options(),
        )

    def _aggregate(self, spark: SparkSession, aggregates: str) -> tuple:
        """Push a full-table aggregation down to the database and return the result row."""
        query = f"SELECT {aggregates} FROM {self.name}"
        return (
            spark.read.format("jdbc")
            .options(**self.connection, query=query)
            .load()
            .first()
        )

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements, in a single transaction if the database supports transactions."""
        jvm = spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options())
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as conn:
            is_transactional = conn.getMetaData().supportsTransactions()
            conn.setAutoCommit(not is_transactional)
            try:
                for statement in statements:
                    conn.createStatement().execute(statement)
                if is_transactional:
                    conn.commit()
            except BaseException:
                if is_transactional:
                    conn.rollback()
                raise

    def _dialect(self, spark: SparkSession) -> Any:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.connection["url"]
        )

    def _options(self) -> dict[str, str]:
        return {
            "dbtable": self.name,
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "numPartitions": str(self.max_connections),
            **self.connection,
        }


def _iter_chunks(
    staged_df: DataFrame, max_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """Group staged Parquet files into one or more (DataFrame, row count) chunks of at most `max_rows` rows.

    Assumes that no single file exceeds `max_rows`.
    """
    file_groups, row_counts = [[]], [0]
    for path, n_rows in sorted(
        staged_df.groupBy("_metadata.file_path").count().collect()
    ):
        if row_counts[-1] + n_rows > max_rows:
            file_groups.append([])
            row_counts.append(0)
        file_groups[-1].append(unquote(path))
        row_counts[-1] += n_rows
    reader = staged_df.sparkSession.read.schema(staged_df.schema)
    return (
        (reader.parquet(*paths) if paths else staged_df, n_rows)
        for paths, n_rows in zip(file_groups, row_counts)
    )


def get_configured_jdbc_options(spark: SparkSession) -> dict[str, str] | None:
    """Return the JDBC options configured as `spark.tablewash.jdbc.<option>`, or None if `url` is not set."""
    options = {
        key.removeprefix(CONNECTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(CONNECTION_PREFIX)
    }
    return options if "url" in options else None


def get_embedded_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for an embedded Derby database (local mode only). Derby ships with Spark."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CONNECTION_PREFIX}url to a database that all executors can reach"
        )
    folder = Folder.at(spark, get_shared_folder(spark))
    spark._jvm.System.setProperty("derby.stream.error.file", folder.path("derby.log"))
    # Skip disk syncs because the database only lasts as long as the session.
    spark._jvm.System.setProperty("derby.system.durability", "test")
    # Disable predicate pushdown because Derby stores strings as CLOBs, which it cannot compare.
    return {
        "url": f"jdbc:derby:{folder.path('derby')};create=true",
        "pushDownPredicate": "false",
    }
