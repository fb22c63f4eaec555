"""Split CSV files into record-aligned chunks so that a large file can be read in parallel.

A line break ends a record only outside quotes, and whether a block starts inside quotes depends on
all preceding content. Each block is therefore summarized for both quote states. A window over the
summaries, one small row per block, then resolves each block's actual state and record offset.
Files that fit in one chunk skip this step and are read once.

Reading a file is all-or-nothing. The chunks of a large file are checkpointed before any is passed
downstream, so that an error in one chunk can invalidate the whole file.
"""

import io
from collections.abc import Callable
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns
from tablewash.functions.csv_text import (
    has_unclosed_quote,
    first_record,
    has_complete_record,
    split_records,
)
from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup
from tablewash.sources.folders import (
    Folder,
    FileListing,
    map_files,
    repartition_by_size,
)
from tablewash.workspace import checkpoint

CHUNK_BYTES = 4 * 1024 * 1024

_HEADER_BYTES = 1024
_CHUNK_COLUMNS = (
    "file_name",
    "n_bytes",
    "header_record",
    "records_before",
    "text",
    "problem",
)


def read_chunks(
    folder: Folder, listing: FileListing, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed files as record-aligned text chunks of about `chunk_bytes`.

    Returns:
        `file_name`, `n_bytes`, `header_record`, `records_before` (including the header), `text` and
        `problem`. An unreadable file yields a single empty chunk with the error in `problem`.
    """
    zero = F.lit(0).cast("bigint")
    is_large = F.col("n_bytes") > chunk_bytes
    files_df = listing.files.select(
        "file_name", "n_bytes", *alias_columns(n_skipped=zero, n_added=zero)
    )
    small_files_df = files_df.where(~is_large).withColumns(
        {"start": zero, "end": F.col("n_bytes"), "records_before": zero}
    )
    chunks_df = _with_text(
        small_files_df, folder, listing.total_bytes
    ).withColumnRenamed("error", "problem")
    chunks_df = chunks_df.withColumn(
        "header_record", first_record(F.col("text"))
    ).select(*_CHUNK_COLUMNS)
    if listing.largest_bytes <= chunk_bytes:
        return chunks_df

    offsets = F.sequence(zero, F.col("n_bytes") - 1, F.lit(chunk_bytes))
    blocks_df = files_df.where(is_large).withColumn("start", F.explode(offsets))
    blocks_df = _with_text(
        blocks_df.withColumn("end", F.col("start") + chunk_bytes),
        folder,
        listing.total_bytes,
    )
    large_file_chunks_df = _with_text(
        _get_record_aligned_ranges(_summarize_blocks(blocks_df)),
        folder,
        listing.total_bytes,
    )
    return chunks_df.union(
        _propagate_headers_and_errors(large_file_chunks_df).select(*_CHUNK_COLUMNS)
    )


def read_headers(folder: Folder, listing: FileListing) -> DataFrame:
    """Return `file_name`, `n_bytes`, `header_record` and `problem`, reading only the start of each file."""

    def read_leading_lines(
        stream: BinaryIO, n_bytes: int, end: int = _HEADER_BYTES
    ) -> str:
        text = folder.decoding.read_lines(stream, 0, end)
        return (
            text
            if end >= n_bytes or has_complete_record(text)
            else read_leading_lines(stream, n_bytes, 4 * end)
        )

    files_df = repartition_by_size(
        listing.files.select("file_name", "n_bytes"), "file_name"
    )
    arg_columns = ["file_name", "n_bytes", "n_bytes"]
    text_df = map_files(
        files_df,
        partial(_try_read_text, folder, read_leading_lines),
        arg_columns,
        "text string, problem string",
    )
    return text_df.select(
        "file_name",
        "n_bytes",
        first_record(F.col("text")).alias("header_record"),
        "problem",
    )


def _with_text(ranges_df: DataFrame, folder: Folder, total_bytes: int) -> DataFrame:
    return map_files(
        repartition_by_size(ranges_df, "file_name", "start", n_bytes=total_bytes),
        partial(_try_read_text, folder, folder.decoding.read_lines),
        ["file_name", "n_bytes", "start", "end", "n_skipped", "n_added"],
        "text string, error string",
    )


def _try_read_text(
    folder: Folder, read_fn: Callable[..., str], name: str, n_bytes: int, *where: int
) -> tuple[str, str | None]:
    """Open the file, call `read_fn(stream, *where)` and return a `(text, error)` tuple.

    Transient errors such as timeouts propagate so that Spark retries the task.
    """
    try:
        with folder.open(name) as file:
            if file.size() != n_bytes:
                return "", "the file changed after it was listed"
            return read_fn(io.BufferedReader(file), *where), None
    except FileNotFoundError:
        return "", "the file does not exist"
    except PermissionError:
        return "", "the file may not be read"
    except UnicodeDecodeError:
        return "", f"the file is not {folder.decoding.encoding}"


def _summarize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Summarize each block for both initial quote states: continuation lines, new records and final state."""

    def build_summary(records: Column, n_lines: Column, n_continued: int) -> Column:
        ends_in_quotes = F.coalesce(
            has_unclosed_quote(F.try_element_at(records, F.lit(-1))), F.lit(False)
        )
        return F.struct(
            *alias_columns(
                n_skipped=n_lines,
                n_records=F.size(records) - n_continued,
                ends_inside=ends_in_quotes,
            )
        )

    text = F.col("text")
    outside_records = F.col("outside")
    inside_records = F.col("inside")
    parsed_df = blocks_df.withColumns(
        {
            "outside": split_records(text),
            "inside": split_records(F.concat(F.lit('"'), text)),
        }
    )
    return parsed_df.select(
        "file_name",
        "n_bytes",
        "error",
        *alias_columns(
            start=F.col("start"),
            outside=build_summary(outside_records, F.lit(0), n_continued=0),
            inside=build_summary(
                inside_records,
                F.regexp_count(inside_records[0], F.lit("\n")) + 1,
                n_continued=1,
            ),
        ),
    )


def _get_record_aligned_ranges(summaries_df: DataFrame) -> DataFrame:
    """Return the line ranges from each block's first new record up to the next block's first new record."""
    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves the quote state, flips it, or resets it to a fixed value. The state after a
    # sequence of blocks is therefore the last reset value, flipped once per subsequent flipping block.
    end_if_outside = F.col("outside.ends_inside")
    end_if_inside = F.col("inside.ends_inside")
    n_flips = F.zeroifnull(
        F.sum((end_if_outside & ~end_if_inside).cast("int")).over(preceding_window)
    )
    reset_state = F.when(
        end_if_outside == end_if_inside, end_if_outside.cast("int") + F.col("flips")
    )
    starts_in_quotes = (
        F.zeroifnull(F.last(reset_state, ignorenulls=True).over(preceding_window))
        + F.col("flips")
    ) % 2 == 1
    resolved_df = summaries_df.withColumn("flips", n_flips).withColumns(
        {
            "reading": F.when(starts_in_quotes, F.col("inside")).otherwise(
                F.col("outside")
            ),
            "problem": F.first("error", ignorenulls=True).over(unbounded_window),
        }
    )

    is_readable = F.isnull("problem")
    is_chunk_start = (
        (F.col("reading.n_records") > 0) & (F.col("records_before") > 0) & is_readable
    )
    range_columns = alias_columns(
        end=F.when(
            is_readable, F.coalesce(F.lead("start").over(file_window), "n_bytes")
        ).otherwise(0),
        n_skipped=F.col("reading.n_skipped"),
        n_added=F.zeroifnull(F.lead("reading.n_skipped").over(file_window)),
    )
    return (
        resolved_df.withColumn(
            "records_before",
            F.zeroifnull(F.sum("reading.n_records").over(preceding_window)),
        )
        .where((F.col("start") == 0) | is_chunk_start)
        .select(
            "file_name", "n_bytes", "start", *range_columns, "records_before", "problem"
        )
    )


def _propagate_headers_and_errors(chunks_df: DataFrame) -> DataFrame:
    """Copy each file's `header_record` and `problem` to all its chunks. A failed file keeps one empty chunk."""
    is_first = F.col("records_before") == 0
    is_readable = F.isnull("problem")
    checkpointed_df = checkpoint(
        chunks_df.withColumn(
            "header_record", F.when(is_first, first_record(F.col("text")))
        )
    )
    file_error = F.min(F.coalesce("problem", "error"))
    file_aggs = alias_columns(
        problem=file_error,
        header_record=F.when(file_error.isNull(), F.max("header_record")),
    )
    metadata_df = checkpointed_df.groupBy("file_name").agg(
        F.count("*").alias(GROUP_ROWS), *file_aggs
    )
    joined_df = GroupLookup.measure(metadata_df, ["file_name"]).join(
        checkpointed_df.drop("problem", "header_record")
    )
    return joined_df.where(is_readable | is_first).withColumn(
        "text", F.when(is_readable, F.col("text")).otherwise("")
    )
