"""Write cleaned files as Parquet, each with its own schema.

Spark's writer supports one schema per job, but every file in a batch may have a different schema.
Records are therefore shuffled into parts of bounded size, and each task writes its parts directly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.sources.folders import Folder

CELLS_PER_PART = 500_000

# Maps each column type to the cell struct field that stores its values and to its Arrow type.
_STORAGE_TYPES = {
    "int": ("numeric_value", pa.int32()),
    "bigint": ("bigint_value", pa.int64()),
    "double": ("numeric_value", pa.float64()),
    "date": ("date_value", pa.date32()),
    "string": ("text_value", pa.string()),
}


def write_typed_files(
    records_df: DataFrame, folder: Folder, cells_per_part: int = CELLS_PER_PART
) -> int:
    """Write `CleanedFiles.records` as one Parquet table per source file, at `<folder>/<file_name>/`.

    Part file names are derived from record numbers, so task retries are idempotent.

    Returns:
        The number of part files written.
    """

    def write_part(group_key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        file_name, part_no = (value.as_py() for value in group_key)
        with folder.create(f"{file_name}/part-{part_no:09d}.parquet") as stream:
            pq.write_table(_to_typed_table(records), stream)
        return pa.table({"part_no": [part_no]})

    records_per_part = f"greatest(1, {cells_per_part:d} div greatest(1, size(cells)))"
    parts_df = records_df.withColumn(
        "part_no", F.expr(f"record_no div {records_per_part}")
    )
    return (
        parts_df.groupBy("file_name", "part_no")
        .applyInArrow(write_part, "part_no bigint")
        .count()
    )


def _to_typed_table(records: pa.Table) -> pa.Table:
    cells = records.sort_by("record_no")["cells"].combine_chunks().flatten()
    column_specs = [spec.split() for spec in records["layout"][0].as_py().split(",")]
    arrays = {}
    for index, (name, dtype) in enumerate(column_specs):
        value_field, arrow_type = _STORAGE_TYPES[dtype]
        arrays[name] = (
            cells.field(value_field)
            .take(np.arange(index, len(cells), len(column_specs)))
            .cast(arrow_type)
        )
    return pa.table(arrays)
