"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_WRITERS = 8


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if root is None and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="tablewash-"))
    return context.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a table or folder name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_temp_folder_uri(spark: SparkSession, prefix: str) -> str:
    """Generate a unique folder URI under the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation to `df` that evaluates the aggregate `metrics` during its next action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), observation


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate the aggregate `metrics` in the same job."""
    observed_df, observation = observe_metrics(df, **metrics)
    return checkpoint(observed_df), observation.get


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as temporary Parquet files that are deleted when the program exits.

    Prefer this to a checkpoint for wide rows that are read repeatedly and benefit from column pruning.
    Iterative self-joins need it too: a checkpoint retains Spark's size estimate, whose digit count
    then multiplies with every iteration until planning takes minutes.
    """
    folder = make_temp_folder_uri(df.sparkSession, "stage")
    atexit.register(_remove_at_exit, *_resolve_hadoop_path(df.sparkSession, folder))
    return _write_and_read(df, folder)


@contextmanager
def staged(
    df: DataFrame, partition_by: Sequence[str] = (), **options: int | str
) -> Iterator[DataFrame]:
    """Like `stage`, but accept writer `options` and delete the files once the block succeeds.

    The files are kept on failure: in the middle of an overwrite they may be the only complete copy.
    """
    spark = df.sparkSession
    folder = make_temp_folder_uri(spark, "stage")
    yield _write_and_read(df, folder, partition_by, **options)
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)


def write_unsorted(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str
) -> None:
    """Write Parquet to a small number of partitions, using `concurrent_output_writers` to avoid a sort."""
    with concurrent_output_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.options(**options).parquet(
            folder, partitionBy=list(partition_by) or None
        )


@contextmanager
def concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let writes to a few partitions keep one file open per partition, avoiding Spark's per-task sort.

    Sets the concurrent writer limit for the duration of the block, unless the session already defines one.
    """
    was_unset = spark.conf.get(_OPEN_WRITERS_SETTING, None) is None
    if was_unset:
        spark.conf.set(_OPEN_WRITERS_SETTING, _OPEN_WRITERS)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_OPEN_WRITERS_SETTING)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute URI, using the cluster's default file system if it has no scheme."""
    if "://" in location:
        return spark._jvm.org.apache.hadoop.fs.Path(location).toString()
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents unless they exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def rename_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within the same file system, if it exists."""
    filesystem, path = _resolve_hadoop_path(spark, source)
    if filesystem.exists(path) and not filesystem.rename(
        path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """A storage setting such as `fs.s3a.endpoint`, wherever the cluster defines it."""
    return spark._jsc.hadoopConfiguration().get(key) or None


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _remove_at_exit(filesystem: Any, path: Any) -> None:
    """Delete `path` on a best-effort basis. The files remain if the JVM has already shut down."""
    with suppress(Py4JError, OSError):
        filesystem.delete(path, True)


def _write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    write_unsorted(df, folder, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
