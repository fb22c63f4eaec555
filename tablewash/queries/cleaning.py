"""Cleaning jobs for the typed tables, covering the full pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import clinical
from tablewash.functions.columns import TEMPORAL_TYPES, get_columns_of_type
from tablewash.operators import (
    cell_rules,
    duplicates,
    frequencies,
    imputation,
    outliers,
)
from tablewash.operators.cleaning import clean
from tablewash.operators.roles import (
    select_columns_by_role,
    get_numeric_measure_columns,
)
from tablewash.plans.batch_loads import clean_into_table, counts_to_dataframe
from tablewash.queries import inputs
from tablewash.settings import CleaningSettings, Role
from tablewash.sinks.warehouse import SOURCE_FILE
from tablewash.sources.tables import read_limits, read_table

# Pin the roles of the string columns so that the output schema does not depend on a batch's contents.
VISIT_SETTINGS = CleaningSettings(
    roles={
        **dict.fromkeys(inputs.VISIT_MEASURES, Role.NUMERIC),
        **dict.fromkeys(inputs.VISIT_DATES, Role.DATE),
        **dict.fromkeys(inputs.VISIT_TEXTS, Role.TEXT),
    },
    as_of=inputs.SNAPSHOT_DAY,
)


def clean_clinical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw clinical records as a single table."""
    return _clean_and_store(
        read_table(spark, data_dir, "clinical_raw").drop(SOURCE_FILE), clinical.SETTINGS
    )


def clean_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate each source file independently, using per-file medians and means."""
    return clean(
        read_table(spark, data_dir, "clinical_raw"), clinical.SETTINGS, by=[SOURCE_FILE]
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the visit feed, which mixes IDs, numeric strings, decimals, dates and free text."""
    return _clean_and_store(
        read_table(spark, data_dir, "visit_exports"), VISIT_SETTINGS
    )


def clean_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every lab measure, using the `range_rules` limits where defined and the median rule otherwise."""
    panels = read_table(spark, data_dir, "lab_panels")
    measure_cols = get_numeric_measure_columns(panels)
    limits = read_limits(read_table(spark, data_dir, "range_rules"), measure_cols)
    settings = CleaningSettings(fixed_ranges={}, column_ranges=limits)
    # Panel IDs are unique, so skip deduplication and avoid shuffling the rows.
    cleaned_df = outliers.replace_outliers_with_mean(panels, measure_cols, settings)
    return inputs.write_and_read_back(
        cell_rules.trim_text(cleaned_df, ["lab"]), "cleaned"
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clinical records across all files."""
    return duplicates.drop_duplicate_rows(
        read_table(spark, data_dir, "clinical_raw").drop(SOURCE_FILE)
    )


def drop_cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clinical records, keeping the first source file by name, so that re-sent records load once."""
    return duplicates.drop_cross_file_duplicates(
        read_table(spark, data_dir, "clinical_raw"), SOURCE_FILE
    )


def correct_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rare clinical category values with a common variant that differs only in case or surrounding spaces."""
    return frequencies.correct_rare_values(
        read_table(spark, data_dir, "clinical_raw"), clinical.CATEGORIES
    )


def replace_outliers_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outliers and missing values in all clinical measures, including BMI, with the mean of the inliers."""
    measure_cols = ["year", "age", "bmi", "hba1c_level", "blood_glucose_level"]
    records = read_table(spark, data_dir, "clinical_raw").select(
        SOURCE_FILE, "location", *measure_cols
    )
    return outliers.replace_outliers_with_mean(records, measure_cols, clinical.SETTINGS)


def null_median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out lab results that are not strictly between one third of and three times the column median."""
    panels = read_table(spark, data_dir, "lab_panels")
    measure_cols = get_numeric_measure_columns(panels)
    return outliers.null_median_outliers(
        panels.select("panel_id", *measure_cols), measure_cols
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out lab results that violate the limits in `range_rules`."""
    panels = read_table(spark, data_dir, "lab_panels")
    measure_cols = get_numeric_measure_columns(panels)
    limits = read_limits(read_table(spark, data_dir, "range_rules"), measure_cols)
    return cell_rules.null_out_of_range(
        panels.select("panel_id", *measure_cols), limits
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric visit columns with the column mean, preserving data types."""
    visits = read_table(spark, data_dir, "visit_exports")
    measure_cols = get_numeric_measure_columns(visits)
    return imputation.impute_mean(
        visits.select("visit_id", *measure_cols), measure_cols
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lab results with the per-lab mean, falling back to the global mean."""
    panels = read_table(spark, data_dir, "lab_panels")
    measure_cols = get_numeric_measure_columns(panels)
    return imputation.impute_mean(
        panels.select("panel_id", "lab", *measure_cols), measure_cols, by=["lab"]
    )


def parse_date_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw date string and its parsed date, which is null for malformed input."""
    visits = read_table(spark, data_dir, "visit_exports")
    date_strings = visits.select(
        "visit_id", "visit_date", F.col("visit_date").alias("parsed_date")
    )
    return cell_rules.parse_date_strings(date_strings, ["parsed_date"])


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate visit timestamps to dates."""
    timestamp_cols = ["changed_at", "received_at"]
    return cell_rules.truncate_to_date(
        read_table(spark, data_dir, "visit_exports").select(
            "visit_id", *timestamp_cols
        ),
        timestamp_cols,
    )


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the temporal visit columns to dates and null out values after the snapshot date."""
    visits = read_table(spark, data_dir, "visit_exports")
    temporal_cols = get_columns_of_type(visits, *TEMPORAL_TYPES)
    return cell_rules.null_future_dates(
        visits.select("visit_id", *temporal_cols), temporal_cols, inputs.SNAPSHOT_DAY
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the visit text columns."""
    visits = read_table(spark, data_dir, "visit_exports").select(
        "visit_id", *inputs.VISIT_TEXTS
    )
    return cell_rules.trim_text(visits, inputs.VISIT_TEXTS)


def select_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-ID visit columns identified as numeric by data type or content."""
    return select_columns_by_role(
        read_table(spark, data_dir, "visit_exports"), Role.NUMERIC, CleaningSettings()
    )


def select_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the visit columns identified as dates by data type or name."""
    return select_columns_by_role(
        read_table(spark, data_dir, "visit_exports"),
        Role.DATE,
        CleaningSettings(numeric_hints=()),
    )


def _clean_and_store(df: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Write and return the cleaned rows, recording before and after row counts in a sibling table."""
    spark = df.sparkSession
    table = inputs.new_table(df.sparkSession, "cleaned")
    row_counts = clean_into_table(df, table, settings)
    table.beside("counts").append(counts_to_dataframe(spark, row_counts))
    return table.read(spark)
