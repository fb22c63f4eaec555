"""File-level access to folders and buckets, with reads and writes performed directly by Spark tasks.

Spark's file sources skip empty files and names that begin with `_` or `.`, and its sinks choose
their own file names. Every input file must be tracked and stored under its original name,
so this module accesses storage through Arrow's file systems.
"""

import hashlib
import os
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewash.functions.columns import let
from tablewash.sources.decoding import TextDecoder
from tablewash.workspace import (
    checkpoint_with_metrics,
    hadoop_setting,
    create_local_df,
    qualify_uri,
)

_LISTING_SCHEMA = "file_name string, n_bytes bigint"
_IN_PROGRESS_SUFFIX = ".tablewash-unfinished"
_BATCH_ENTRIES = 10_000
_SLICE_BYTES = 1024
_BUFFER_BYTES = 1024 * 1024
_BATCH_BYTES = 2 * 1024 * 1024
_TASK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted disk, HDFS, S3, GCS or Azure. File names are relative to it."""

    uri: str
    filesystem: fs.FileSystem
    root: str
    decoding: TextDecoder = TextDecoder()

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, decoding: TextDecoder = TextDecoder()
    ) -> Self:
        """Resolve a path or URI to a folder. `s3a://` uses the session's `fs.s3a.*` endpoint and credentials."""
        uri = qualify_uri(spark, location).rstrip("/")
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return cls(uri, fs.LocalFileSystem(), "/" + rest.lstrip("/"), decoding)
        if scheme in ("s3", "s3a"):
            return cls(uri, _create_s3_filesystem(spark), rest.lstrip("/"), decoding)
        return cls(uri, *fs.FileSystem.from_uri(uri), decoding)

    def path(self, name: str) -> str:
        """Return a file's full path, rejecting names that would allow path traversal."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"Not a relative file path: {name!r}")
        return posixpath.join(self.root, name)

    def size(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        entry = self.filesystem.get_file_info(self.path(name))
        return entry.size if entry.is_file else None

    def files(self, spark: SparkSession, recursive: bool = False) -> DataFrame:
        """List the `file_name` and `n_bytes` of every file, including those in subfolders if `recursive`.

        Each folder is listed by a single task. An action on the result may rerun the listing, so checkpoint
        it for a stable snapshot. Spark cannot estimate its size, so use `with_shuffle_hint` when joining it.
        """
        if self.filesystem.get_file_info(self.root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder at {self.uri}")
        is_folder = F.isnull("n_bytes")
        levels = [self._entries(create_local_df(spark, [("",)], "file_name string"))]
        while recursive:
            levels[-1], metrics = checkpoint_with_metrics(
                levels[-1], n_folders=F.count_if(is_folder)
            )
            if not metrics["n_folders"]:
                break
            levels.append(
                self._entries(
                    repartition_by_size(levels[-1].where(is_folder), "file_name")
                )
            )
        return reduce(DataFrame.union, levels).where(~is_folder)

    def file(self, spark: SparkSession, name: str) -> DataFrame:
        """Like `files`, for a single file. A missing file is listed with size 0 and fails on read."""
        return create_local_df(spark, [(name, self.size(name) or 0)], _LISTING_SCHEMA)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.filesystem.open_input_file(self.path(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing, and rename it to `name` once the write completes."""
        target = self.path(name)
        parent = posixpath.dirname(target)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}")
        self.filesystem.create_dir(parent)
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.filesystem.move(temp_path, target)

    def _entries(self, folders: DataFrame) -> DataFrame:
        """List the direct children of the given folders. Subfolders have null `n_bytes`."""
        filesystem, root = self.filesystem, self.root

        def list_folder_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                children = filter(
                    _should_list,
                    _scan_directory(
                        filesystem, posixpath.join(root, name) if name else root
                    ),
                )
                for entries in batched(children, _BATCH_ENTRIES):
                    names = [
                        entry.path.removeprefix(root).lstrip("/") for entry in entries
                    ]
                    sizes = pa.array(
                        [entry.size if entry.is_file else None for entry in entries],
                        pa.int64(),
                    )
                    yield pa.record_batch({"file_name": names, "n_bytes": sizes})

        return folders.mapInArrow(list_folder_entries, _LISTING_SCHEMA)


class FileListing(NamedTuple):
    """A snapshot of `files` (`file_name` and `n_bytes`), with count and size metrics."""

    files: DataFrame
    n_files: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        """Checkpoint `files` and collect their metrics in the same job."""
        total = F.zeroifnull(F.sum("n_bytes"))
        largest = F.zeroifnull(F.max("n_bytes"))
        snapshot, metrics = checkpoint_with_metrics(
            files, n_files=F.count("*"), total_bytes=total, largest_bytes=largest
        )
        return cls(snapshot, **metrics)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name ends in `.csv` (case-sensitive)."""
    return files.where(F.col("file_name").endswith(".csv"))


def with_shuffle_hint(listing: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast: `listing` grows with the file count and Spark underestimates it."""
    return listing.hint("merge")


def repartition_by_size(df: DataFrame, *keys: str, n_bytes: int = 0) -> DataFrame:
    """Repartition rows that are expensive to process, scaling the partition count with the `n_bytes` they represent."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES
    )
    return df.repartition(n_partitions, *keys)


def map_files(
    df: DataFrame, func: Callable[..., tuple], input_cols: list[str], result_ddl: str
) -> DataFrame:
    """Call `func` on each row's `input_cols` on the executors, and append the columns defined by `result_ddl`.

    Intended for rows that represent a file or a file split. Results are flushed every few
    megabytes to bound task memory.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    schema = StructType([*df.schema, *result_schema])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_bytes = [], 0
            for n_done, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols)), start=1
            ):
                pending.append(func(*values))
                n_bytes += sum(
                    len(value) for value in pending[-1] if isinstance(value, str)
                )
                if n_bytes >= _BATCH_BYTES or n_done == len(batch):
                    arrays = [
                        pa.array(result, dtype)
                        for result, dtype in zip(zip(*pending), arrow_types)
                    ]
                    yield pa.record_batch(
                        [*batch[n_done - len(pending) : n_done].columns, *arrays], names
                    )
                    pending, n_bytes = [], 0

    return df.mapInArrow(process_batches, schema)


def unpack_files(contents: DataFrame, folder: Folder) -> int:
    """Write each row of `file_name` and `content` as a UTF-8 file, and return the number of files written."""
    folder.filesystem.create_dir(folder.root)
    return write_files_lazily(contents, folder).count()


def write_files_lazily(
    contents: DataFrame,
    folder: Folder,
    transcode: Callable[[Iterator[bytes]], Iterator[bytes]] = iter,
) -> DataFrame:
    """Return a listing that, when evaluated, writes each row of `file_name` and `content` as a file.

    Spark sizes batches by row count, so contents are sent to Python in small slices and are not sent
    back. This keeps worker memory independent of both the number of files and their size.

    Args:
        transcode: Converts one file's UTF-8 slices, which may end mid-character, into the bytes to write.
    """

    def split_into_slices(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_SLICE_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substr(data, start, F.lit(_SLICE_BYTES))
        )

    def key_slices_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, str], bytes]]:
        file_no = 0
        for batch in batches:
            for name, slice_no, data in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                file_no += slice_no == 0
                yield (file_no, name), data.as_py()

    def write_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, str | int]]:
        for (_, name), slices in groupby(
            key_slices_by_file(batches), key=itemgetter(0)
        ):
            with folder.create(name) as stream:
                buffers = batched(
                    transcode(map(itemgetter(1), slices)), _BUFFER_BYTES // _SLICE_BYTES
                )
                n_bytes = sum(stream.write(b"".join(buffer)) for buffer in buffers)
            yield {"file_name": name, "n_bytes": n_bytes}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(write_files(batches), _BATCH_ENTRIES):
            yield pa.RecordBatch.from_pylist(list(entries))

    slices = F.posexplode_outer(let(F.col("content").cast("binary"), split_into_slices))
    return contents.select("file_name", slices).mapInArrow(
        write_partition, _LISTING_SCHEMA
    )


def copy_missing_files(files: DataFrame, source: Folder, target: Folder) -> int:
    """Copy the listed files byte for byte, skipping names that exist in `target`, and return the number copied."""

    def copy_if_missing(name: str) -> tuple[bool]:
        if target.size(name) is not None:
            return (False,)
        with source.open(name) as source_stream, target.create(name) as target_stream:
            shutil.copyfileobj(source_stream, target_stream, _BUFFER_BYTES)
        return (True,)

    return (
        map_files(files, copy_if_missing, ["file_name"], "copied boolean")
        .where("copied")
        .count()
    )


def with_stored_bytes(files: DataFrame, folder: Folder) -> DataFrame:
    """Add `stored_bytes`, the size of each listed file in `folder`, or null if it does not exist there."""

    def get_size(name: str) -> tuple[int | None]:
        return (folder.size(name),)

    return map_files(
        repartition_by_size(files, "file_name"),
        get_size,
        ["file_name"],
        "stored_bytes bigint",
    )


def with_sha256(files: DataFrame, folder: Folder) -> DataFrame:
    """Add `sha256`, the hex digest of each listed file of any size. It is null if the file cannot be opened."""

    def hash_file(name: str) -> tuple[str | None]:
        try:
            with folder.open(name) as stream:
                return (hashlib.file_digest(stream, "sha256").hexdigest(),)
        except (FileNotFoundError, PermissionError):
            return (None,)

    return map_files(
        repartition_by_size(files, "file_name"),
        hash_file,
        ["file_name"],
        "sha256 string",
    )


def _scan_directory(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Arrow loads a whole listing at once, so local folders are scanned in batches."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as dir_entries:
        for entries in batched(dir_entries, _BATCH_ENTRIES):
            yield from filesystem.get_file_info([entry.path for entry in entries])


def _should_list(entry: fs.FileInfo) -> bool:
    return entry.type in (
        fs.FileType.File,
        fs.FileType.Directory,
    ) and not entry.path.endswith(_IN_PROGRESS_SUFFIX)


def _create_s3_filesystem(spark: SparkSession) -> fs.FileSystem:
    ssl_disabled = hadoop_setting(spark, "fs.s3a.connection.ssl.enabled") == "false"
    return fs.S3FileSystem(
        endpoint_override=hadoop_setting(spark, "fs.s3a.endpoint"),
        region=hadoop_setting(spark, "fs.s3a.endpoint.region"),
        access_key=hadoop_setting(spark, "fs.s3a.access.key"),
        secret_key=hadoop_setting(spark, "fs.s3a.secret.key"),
        session_token=hadoop_setting(spark, "fs.s3a.session.token"),
        scheme="http" if ssl_disabled else "https",
    )
