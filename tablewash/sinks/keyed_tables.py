"""Merge-on-read tables that expose the latest record for each key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewash.operators.duplicates import get_latest_records
from tablewash.sinks.tables import LOAD_NO, Table, with_load_no

# Load number of the partition that upserts append to. Each compaction writes a higher-numbered partition.
_CHANGES = 0


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table that keeps the latest record for each key, regardless of arrival order.

    Upserts are append-only, and `read` deduplicates to the latest record per key. Appended files are
    periodically compacted into a single snapshot. Duplicate records do not affect the result, so any
    step can safely be interrupted or retried, and behavior is independent of cluster size.

    Attributes:
        name: SQL table identifier. Direct SQL queries see all versions that have not been compacted yet.
        location: Directory for the data files. If None, the catalog default is used.
        keys: Key columns that identify a row. Null is a valid key value.
        newest_by: Ordering columns. The row with the highest values is the latest; other columns break ties.
        min_files_to_fold: An upsert triggers compaction once the appended file count exceeds both this
            threshold and the compacted file count, so larger tables are rewritten less often.
    """

    name: str
    location: str | None
    keys: tuple[str, ...]
    newest_by: tuple[str, ...]
    min_files_to_fold: int = 256

    def create_if_absent(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table if it does not exist."""
        self._table.create_if_absent(
            spark, StructType([*schema, StructField(LOAD_NO, LongType())])
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest record for each key."""
        return get_latest_records(
            self._table.read(spark).drop(LOAD_NO), self.keys, self.newest_by
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert new keys and update those that have a newer version. This operation is idempotent."""
        spark = updates_df.sparkSession
        self._table.append(
            with_load_no(
                get_latest_records(updates_df, self.keys, self.newest_by), _CHANGES
            )
        )
        table_df = self._table.read(spark)
        is_change = F.col(LOAD_NO) == _CHANGES
        n_change_files = len(table_df.where(is_change).inputFiles())
        if n_change_files > self.min_files_to_fold and n_change_files > len(
            table_df.where(~is_change).inputFiles()
        ):
            self.fold(spark)

    def fold(self, spark: SparkSession) -> None:
        """Compact the table, writing the latest records to a new partition before dropping the old ones."""
        old_load_nos = [
            load_no
            for (load_no,) in self._table.read(spark)
            .select(LOAD_NO)
            .distinct()
            .collect()
        ]
        self._table.append(
            with_load_no(self.read(spark), max(old_load_nos, default=_CHANGES) + 1)
        )
        for load_no in old_load_nos:
            self._table.drop_load(spark, load_no)

    @property
    def _table(self) -> Table:
        return Table(self.name, self.location, partition_by=(LOAD_NO,))
