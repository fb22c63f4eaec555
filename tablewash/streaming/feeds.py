"""Cleaning and data quality monitoring for record streams.

None of these functions uses a watermark: duplicates and corrections arrive weeks late and timestamps
can be off by decades, so no row may be dropped based on event time. State therefore grows with the
number of distinct keys, and `StreamRun` keeps it on disk.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.bounds import Bounds
from tablewash.functions.columns import alias_columns, columns, row_digest
from tablewash.functions.dates import column_as_date, null_if_future
from tablewash.operators.cell_rules import parse_numbers, trim_text
from tablewash.operators.outliers import OutlierRules
from tablewash.operators.reshape import VALUE, cells, column_name_at_position
from tablewash.settings import AGE_LIMITS, CleaningSettings
from tablewash.sinks.tables import Table

LATENESS_THRESHOLD = timedelta(hours=24)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, however late they arrive, keeping the first. State is 32 bytes per distinct row."""
    return (
        stream.withColumn("_digest", row_digest(stream, stream.columns))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def running_value_counts(stream: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the running count `n` per `column_name` and `column_value`, including nulls."""
    values = cells(
        stream, F.array(*(value.cast("string") for value in columns(column_names)))
    )
    return values.groupBy(
        column_name_at_position(column_names), F.col(VALUE).alias("column_value")
    ).agg(F.count("*").alias("n"))


def get_latest_versions(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest `order_by` tuple seen so far for each key, and the key's row count as `n_received`."""
    latest = F.max(F.struct(*columns(order_by))).alias("_latest")
    per_key = stream.groupBy(*columns(keys)).agg(
        latest, F.count("*").alias("n_received")
    )
    return per_key.select(*columns(keys), "_latest.*", "n_received")


def compute_daily_quality(
    visits: DataFrame,
    as_of: date | None = None,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """Count visits, late arrivals, missing or out-of-range ages and invalid dates per day of `changed_at`."""
    age = F.col("age")
    valid_date = null_if_future(column_as_date(visits, "visit_date"), as_of)
    return visits.groupBy(F.col("changed_at").cast("date").alias("change_day")).agg(
        *alias_columns(
            n_rows=F.count("*"),
            n_late=F.count_if(
                F.col("received_at") - F.col("changed_at") > F.lit(late_after)
            ),
            n_missing_age=F.count_if(age.isNull()),
            n_bad_age=F.count_if(~Bounds.fixed(AGE_LIMITS).include(age)),
            n_bad_date=F.count("visit_date") - F.count(valid_date),
        )
    )


def save_statistics(
    history: DataFrame,
    measures: Sequence[str],
    settings: CleaningSettings,
    table: Table,
) -> None:
    """Save outlier bounds and fill values fitted on `history`, only if `table` is empty so that restarts reuse them.

    The fill values use the column types of `history`, which should match those of the stream.
    """
    spark = history.sparkSession
    parsed_df = parse_numbers(history, measures)
    statistics = (
        OutlierRules.fit(history, measures, settings).with_fills(parsed_df).to_frame()
    )
    table.create_if_absent(spark, statistics.schema)
    if table.read(spark).isEmpty():
        table.append(statistics)


def clean_with_saved_statistics(
    stream: DataFrame, measures: Sequence[str], text_cols: Sequence[str], table: Table
) -> DataFrame:
    """Impute outliers and missing values from the statistics in `table`, and trim `text_cols`. This is stateless."""
    rules = OutlierRules.from_frame(table.read(stream.sparkSession), measures)
    return trim_text(rules.apply(parse_numbers(stream, measures)), text_cols)
