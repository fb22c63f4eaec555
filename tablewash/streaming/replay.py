"""Replay a stored table through a streaming job in arrival order, for example as a backfill."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.functions.columns import TEMPORAL_TYPES, column, get_column_type
from tablewash.sources.folders import Folder, unpack_files
from tablewash.streaming.runs import StreamRun
from tablewash.workspace import (
    make_folder,
    make_temp_folder_uri,
    rename_if_present,
    write_unsorted,
)

DEFAULT_N_BATCHES = 3


def replay(
    history: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame, StreamRun], StreamingQuery],
    n_batches: int = DEFAULT_N_BATCHES,
) -> None:
    """Replay all rows of `history` through a streaming job in `n_batches` batches of roughly equal size.

    The job stops after each batch and resumes from its checkpoint for the next, as it would
    under a scheduler.

    Args:
        history: The rows to replay.
        arrival_col: The column holding each row's arrival time or source file name.
        start_query: Starts the job on a streaming DataFrame.
        n_batches: The number of batches.
    """
    spark = history.sparkSession
    folder = make_temp_folder_uri(spark, "replay")
    batched_df = history.withColumn(
        "delivery_no", _assign_batch_no(history, arrival_col, n_batches)
    )
    write_unsorted(batched_df, f"{folder}/waiting", ["delivery_no"])

    make_folder(spark, f"{folder}/arrived")
    stream = spark.readStream.schema(history.schema).parquet(
        f"{folder}/arrived", recursiveFileLookup=True
    )
    run = StreamRun(f"{folder}/checkpoint")
    for batch_no in range(n_batches):
        rename_if_present(
            spark,
            f"{folder}/waiting/delivery_no={batch_no}",
            f"{folder}/arrived/{batch_no}",
        )
        start_query(stream, run).awaitTermination()


def replay_files(
    contents: DataFrame,
    arrival_col: str,
    start_query: Callable[[Folder, StreamRun], StreamingQuery],
    n_batches: int = DEFAULT_N_BATCHES,
) -> None:
    """Like `replay`, but write each row of `file_name` and `content` as a file in a folder that the job watches."""
    spark = contents.sparkSession
    folder = make_temp_folder_uri(spark, "replay")
    inbox = Folder.at(spark, f"{folder}/arrived")
    run = StreamRun(f"{folder}/checkpoint")
    assigned_batch = _assign_batch_no(contents, arrival_col, n_batches)
    for batch_no in range(n_batches):
        unpack_files(contents.where(assigned_batch == batch_no), inbox)
        start_query(inbox, run).awaitTermination()


def _assign_batch_no(history: DataFrame, arrival_col: str, n_batches: int) -> Column:
    """Return each row's zero-based batch number. Null timestamps come first, and file names are ordered by hash."""
    is_temporal = isinstance(get_column_type(history, arrival_col), TEMPORAL_TYPES)
    sort_key = (
        F.unix_micros(column(arrival_col).cast("timestamp"))
        if is_temporal
        else F.hash(column(arrival_col))
    )
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = (
        history.agg(F.percentile_approx(sort_key, quantiles, accuracy=100)).first()[0]
        or []
    )
    return sum(
        (F.when(sort_key > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        F.lit(0),
    )
