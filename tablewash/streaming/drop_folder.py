"""Watch the drop folder and load each CSV file once as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewash.plans.csv_loads import REPORT_COLUMNS, load_files
from tablewash.settings import CleaningSettings
from tablewash.sinks.tables import LOAD_NO
from tablewash.sinks.warehouse import Warehouse
from tablewash.sources.csv_files import CsvFiles
from tablewash.sources.folders import Folder, FileListing, filter_csv_files
from tablewash.streaming.runs import StreamRun


def watch_folder(
    spark: SparkSession,
    inbox: Folder,
    warehouse: Warehouse,
    settings: CleaningSettings,
    run: StreamRun,
) -> StreamingQuery:
    """Start loading the `*.csv` files that appear in `inbox`. Files must be complete when they appear.

    Each micro-batch lists the folder and excludes files reported by earlier batches. Spark's
    file source would skip empty and hidden files, so the stream supplies only the trigger
    and the batch IDs. Files are cleaned as in a batch load and stored under the batch ID,
    so a retried batch overwrites its own output. The warehouse must be partitioned by LOAD_NO and
    must not receive any other loads.
    """
    warehouse.create_for_loads(spark)
    warehouse.reports.create_if_absent(
        spark, StructType.fromDDL(f"{REPORT_COLUMNS}, {LOAD_NO} bigint")
    )

    def load_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        session = trigger_df.sparkSession
        reported_df = warehouse.reports.read(session).where(F.col(LOAD_NO) < batch_id)
        new_files = FileListing.of(
            filter_csv_files(inbox.files(session)).join(
                reported_df, "file_name", "left_anti"
            )
        )
        if new_files.n_files:
            files = CsvFiles.listed(inbox, new_files)
            load_files(
                files,
                warehouse.schema,
                settings,
                lambda df, report: warehouse.put_load(df, batch_id, report),
            )

    return run.for_each_batch(
        spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1), load_new_files
    )
