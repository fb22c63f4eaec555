"""Streaming jobs that replay historical data in batches, restarting the query for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash import clinical
from tablewash.functions.columns import get_column_type
from tablewash.operators.frequencies import add_rare_flag
from tablewash.queries import inputs
from tablewash.sinks.tables import LOAD_NO
from tablewash.sinks.warehouse import SOURCE_FILE
from tablewash.sources.tables import read_table
from tablewash.streaming import feeds
from tablewash.streaming.drop_folder import watch_folder
from tablewash.streaming.replay import replay, replay_files
from tablewash.streaming.runs import StreamRun

VISIT_VERSION_COLUMNS = ("changed_at", "received_at", "location", "visit_type", "fee")


def stream_folder_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the drop folder, and clean and load each CSV file once as it arrives."""
    files = read_table(spark, data_dir, "inbox_files")
    warehouse = inputs.new_warehouse(
        spark, lineage=[SOURCE_FILE], partition_by=[LOAD_NO]
    )
    replay_files(
        files,
        "modified_at",
        lambda inbox, run: watch_folder(
            spark, inbox, warehouse, clinical.SETTINGS, run
        ),
    )
    return warehouse.table.read(spark).drop(LOAD_NO)


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the visit stream, even if they arrive weeks later."""
    visits = read_table(spark, data_dir, "visit_exports")
    table = inputs.new_table(spark, "distinct_visits")
    replay(
        visits,
        "received_at",
        lambda stream_df, run: run.append_to(
            feeds.deduplicate_stream(stream_df), table
        ),
    )
    return table.read(spark)


def stream_clean_saved_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records on arrival using bounds and means precomputed from the warehouse."""
    records = read_table(spark, data_dir, "clinical_raw")
    measures = clinical.MEASURES
    cast_columns = [
        F.col(name).cast(get_column_type(records, name)) for name in measures
    ]
    history = read_table(spark, data_dir, "health_data").select(*cast_columns)
    stats_table = inputs.new_table(spark, "statistics")
    table = inputs.new_table(spark, "cleaned")
    feeds.save_statistics(history, measures, clinical.SETTINGS, stats_table)

    def start_query(stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.append_to(
            feeds.clean_with_saved_statistics(
                stream_df, measures, clinical.CATEGORIES, stats_table
            ),
            table,
        )

    replay(records, SOURCE_FILE, start_query)
    return table.read(spark)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of late rows, invalid ages and invalid dates in the visit stream.

    Late-arriving rows update the counts for earlier days.
    """
    visits = read_table(spark, data_dir, "visit_exports").select(
        "changed_at", "received_at", "age", "visit_date"
    )
    table = inputs.new_keyed_table(
        spark, "daily_quality", keys=["change_day"], newest_by=["n_rows"]
    )

    def start_query(stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.upsert_into(
            feeds.compute_daily_quality(stream_df, inputs.SNAPSHOT_DAY), table
        )

    replay(visits, "received_at", start_query)
    return table.read(spark)


def stream_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running value counts for the categorical clinical columns and flag currently rare values."""
    records = read_table(spark, data_dir, "clinical_raw").select(
        SOURCE_FILE, *clinical.CATEGORIES
    )
    table = inputs.new_keyed_table(
        spark, "category_counts", keys=["column_name", "column_value"], newest_by=["n"]
    )

    def start_query(stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.upsert_into(
            feeds.running_value_counts(stream_df, clinical.CATEGORIES), table
        )

    replay(records, SOURCE_FILE, start_query)
    return add_rare_flag(table.read(spark))


def stream_upsert_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each visit from a stream of out-of-order updates."""
    visits = read_table(spark, data_dir, "visit_exports").select(
        "visit_id", *VISIT_VERSION_COLUMNS
    )
    table = inputs.new_keyed_table(
        spark, "current_visits", keys=["visit_id"], newest_by=["n_received"]
    )

    def start_query(stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.upsert_into(
            feeds.get_latest_versions(stream_df, ["visit_id"], VISIT_VERSION_COLUMNS),
            table,
        )

    replay(visits, "received_at", start_query)
    return table.read(spark)
