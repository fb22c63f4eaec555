"""Read multiple CSV files into one DataFrame, parsing each with its own header.

Spark's CSV source applies one schema to all files by position, does not number records and reads a
file with multiline fields in a single task. It suits a single file or a shared schema, and
`read_csv` configures it for that case. Use `CsvFiles` for batches where headers may differ.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.functions.columns import alias_columns
from tablewash.functions.csv_text import (
    field_at,
    first_record,
    split_fields,
    split_records,
    strip_bom,
)
from tablewash.functions.headers import header_error, find_header_positions
from tablewash.operators.cell_rules import sanitize_column_names
from tablewash.sources.csv_pieces import CHUNK_BYTES, read_headers, read_chunks
from tablewash.sources.folders import Folder, FileListing, filter_csv_files

RECORDS_PER_CHUNK = 10_000


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files that share a schema and sanitize the column names. The schema is inferred unless given.

    Disable `multiline` if no field contains a line break, so that Spark can split large files.
    """
    options = {
        "header": True,
        "inferSchema": schema is None,
        "escape": '"',
        "multiLine": multiline,
    }
    df = spark.read.csv(
        location, schema, encoding=encoding, enforceSchema=schema is not None, **options
    )
    return sanitize_column_names(df)


def is_record() -> Column:
    """Return a predicate that matches data records in `CsvFiles.rows`, excluding per-file placeholder rows."""
    return F.col("record_no") > 0


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files.

    Attributes:
        headers: One row per file: `file_name`, `n_bytes`, the `header` array (empty for an
            empty file) and `problem`, the error message for an unreadable file.
        pieces: One row per chunk: the same columns, plus its `records` and their offset, `records_before`.
        is_spread: Whether each file's chunks are already distributed across partitions.
    """

    headers: DataFrame
    pieces: DataFrame
    is_spread: bool = True

    @classmethod
    def listed(
        cls,
        folder: Folder,
        files: DataFrame | FileListing,
        piece_bytes: int = CHUNK_BYTES,
    ) -> Self:
        """Read the listed files directly from `folder`."""
        listing = files if isinstance(files, FileListing) else FileListing.of(files)
        chunks_df = read_chunks(folder, listing, piece_bytes)
        # With strict decoding, any invalid byte fails the file, so reading only the header is not enough.
        headers_df = (
            chunks_df.where(F.col("records_before") == 0)
            if folder.decoding.strict
            else read_headers(folder, listing)
        )
        metadata_columns = [
            "file_name",
            "n_bytes",
            _parse_header(F.col("header_record")).alias("header"),
            "problem",
        ]
        return cls(
            headers_df.select(*metadata_columns),
            chunks_df.select(
                *metadata_columns,
                "records_before",
                split_records(F.col("text")).alias("records"),
            ),
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: Folder, recursive: bool = False
    ) -> Self:
        """Read the `*.csv` files in a folder or bucket."""
        return cls.listed(folder, filter_csv_files(folder.files(spark, recursive)))

    @classmethod
    def in_table(
        cls, contents_df: DataFrame, records_per_piece: int = RECORDS_PER_CHUNK
    ) -> Self:
        """Parse files stored as `file_name` and `content` rows, chunking their records for parallel processing."""
        text = strip_bom(F.col("content"))
        records = F.col("records")
        metadata_columns = alias_columns(
            file_name=F.col("file_name"),
            n_bytes=F.octet_length("content").cast("bigint"),
            header=_parse_header(first_record(text)),
            problem=F.lit(None).cast("string"),
        )

        def build_chunk(start: Column) -> Column:
            chunk_records = F.slice(records, start + 1, records_per_piece)
            return F.struct(
                *alias_columns(
                    records_before=start.cast("bigint"), records=chunk_records
                )
            )

        offsets = F.sequence(
            F.lit(0),
            F.greatest(F.size(records) - 1, F.lit(0)),
            F.lit(records_per_piece),
        )
        files_df = contents_df.select(
            *metadata_columns, split_records(text).alias("records")
        )
        chunks_df = files_df.select(
            *files_df.columns[:-1], F.inline_outer(F.transform(offsets, build_chunk))
        )
        return cls(files_df.drop("records"), chunks_df, is_spread=False)

    def where(self, condition: Column) -> Self:
        """Filter the files by a condition on the columns of `headers`."""
        return replace(
            self,
            headers=self.headers.where(condition),
            pieces=self.pieces.where(condition),
        )

    def expecting(self, expected_columns: Sequence[str]) -> Self:
        """Validate headers. Files without exactly `expected_columns` get a `problem` and no records."""
        error = F.coalesce("problem", header_error(F.col("header"), expected_columns))
        is_valid = F.isnull("problem")
        chunks_df = self.pieces.withColumn("problem", error).where(
            is_valid | (F.col("records_before") == 0)
        )
        chunks_df = chunks_df.withColumn("records", F.when(is_valid, F.col("records")))
        return replace(
            self, headers=self.headers.withColumn("problem", error), pieces=chunks_df
        )

    def rows(self, **file_columns: Column) -> DataFrame:
        """Return one row per record: the columns of `headers`, a 1-based `record_no`, `record` and its `fields`.

        Every file, even an empty or unreadable one, also has a placeholder row with `record_no` 0 and
        null fields, so a single scan covers all files. Filter on `is_record` to exclude these rows.

        Args:
            file_columns: Extra columns derived from the header, evaluated once per chunk rather than per record.
        """
        chunks_df = (
            self.pieces
            if self.is_spread
            else self.pieces.repartition("file_name", "records_before")
        )
        chunks_df = chunks_df.withColumns(file_columns)
        metadata_columns = chunks_df.drop("records", "records_before").columns
        records_df = chunks_df.select(
            "*", F.posexplode_outer("records").alias("_index", "record")
        ).select(
            *metadata_columns,
            (F.col("records_before") + F.zeroifnull("_index")).alias("record_no"),
            "record",
        )
        return records_df.withColumn(
            "fields", F.when(is_record(), split_fields(F.col("record")))
        )

    def aligned(self, names: Sequence[str]) -> DataFrame:
        """Project `rows` to `file_name`, `problem`, `record_no` and one string column for each of `names`.

        Each value comes from the file's first column whose sanitized name matches, ignoring case. It is
        null if no column matches, or if the field is empty or missing.
        """
        chunks_df = self.pieces.withColumn(
            "positions", find_header_positions(F.col("header"), names)
        )
        positions = {
            f"_position_{index}": F.col("positions")[index]
            for index in range(len(names))
        }
        values = [
            field_at(F.col("fields"), F.col(pos)).alias(name)
            for pos, name in zip(positions, names, strict=True)
        ]
        return (
            replace(self, pieces=chunks_df)
            .rows(**positions)
            .select("file_name", "problem", "record_no", *values)
        )


def _parse_header(record: Column) -> Column:
    return F.coalesce(split_fields(record), F.array().cast("array<string>"))
