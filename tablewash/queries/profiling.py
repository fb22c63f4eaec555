"""Profiling jobs for the typed tables: value frequencies, missing values, summary statistics and anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tablewash import clinical
from tablewash.functions.columns import get_columns_of_type
from tablewash.operators import frequencies, medians, profiling, roles, sketches
from tablewash.operators.roles import get_numeric_measure_columns
from tablewash.queries import inputs
from tablewash.sinks.warehouse import SOURCE_FILE
from tablewash.sources.tables import read_table


def numeric_string_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of plain numbers in each visit string column, and whether it qualifies as numeric."""
    visits = read_table(spark, data_dir, "visit_exports")
    return roles.compute_numeric_string_ratio(
        visits, get_columns_of_type(visits, StringType)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every clinical column except age."""
    records = read_table(spark, data_dir, "clinical_raw").drop(SOURCE_FILE, "age")
    return frequencies.count_values(records, records.columns)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and empty values in every visit column."""
    return profiling.count_missing(read_table(spark, data_dir, "visit_exports"))


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every lab measure."""
    panels = read_table(spark, data_dir, "lab_panels")
    return medians.compute_column_medians(panels, get_numeric_measure_columns(panels))


def median_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each source file's outlier thresholds from its medians."""
    return medians.compute_median_bounds(
        read_table(spark, data_dir, "clinical_raw"), clinical.MEASURES, by=[SOURCE_FILE]
    )


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every visit measure, whether it is stored as a number or as a string."""
    return profiling.compute_column_means(
        read_table(spark, data_dir, "visit_exports"), inputs.VISIT_MEASURES
    )


def rarest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least frequent value in each visit column, excluding measures and IDs."""
    non_measure_df = read_table(spark, data_dir, "visit_exports").drop(
        "visit_id", "user_id", *inputs.VISIT_MEASURES
    )
    return frequencies.get_least_frequent_values(
        non_measure_df, non_measure_df.columns
    ).drop("n_rows")


def rare_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the least frequent value per file and non-measure column if it occurs in under 1% of the rows."""
    non_measure_cols = [
        name
        for name in clinical.WAREHOUSE_SCHEMA.names
        if name not in clinical.MEASURES
    ]
    return frequencies.find_rarest_below_threshold(
        read_table(spark, data_dir, "clinical_raw"), non_measure_cols, by=[SOURCE_FILE]
    )


def rare_value_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a common value as the likely correction for each rare spelling of a clinical category."""
    return frequencies.suggest_rare_value_corrections(
        read_table(spark, data_dir, "clinical_raw"), clinical.CATEGORIES
    )


def date_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, malformed and future dates in every visit date column."""
    visits = read_table(spark, data_dir, "visit_exports")
    return profiling.build_date_anomaly_report(
        visits, inputs.VISIT_DATES, inputs.SNAPSHOT_DAY
    )


def flag_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per file with missing or invalid binary flags, or race flags that are not one-hot."""
    records = read_table(spark, data_dir, "clinical_raw")
    violation_counts = profiling.validate_flags(
        records, clinical.FLAGS, one_hot=clinical.RACE_FLAGS, by=[SOURCE_FILE]
    )
    return violation_counts.withColumnRenamed("n_bad_one_hot", "n_bad_race")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all lab measures at once: missing and distinct counts, range, central tendency and dispersion."""
    panels = read_table(spark, data_dir, "lab_panels")
    return profiling.profile_table(panels, get_numeric_measure_columns(panels))


def approx_median_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier thresholds of all lab measures in a single scan."""
    panels = read_table(spark, data_dir, "lab_panels")
    return sketches.approx_median_bounds(panels, get_numeric_measure_columns(panels))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each visit column's cardinality to distinguish categorical columns from IDs and free text."""
    return sketches.approx_distinct_counts(read_table(spark, data_dir, "visit_exports"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs and string values that occur in at least 1% of visits, such as placeholders."""
    visits = read_table(spark, data_dir, "visit_exports")
    frequent_values = sketches.find_frequent_values(
        visits, ["user_id", *get_columns_of_type(visits, StringType)]
    )
    return frequent_values.withColumnRenamed("n", "approx_n")
