"""Audit jobs that report the effects of cleaning and detect issues that per-file cleaning misses."""

from pyspark.sql import DataFrame, SparkSession

from tablewash import clinical
from tablewash.operators import duplicates, outlier_reports, overlap, profiling
from tablewash.operators.cleaning import clean
from tablewash.operators.medians import detect_median_drift
from tablewash.operators.roles import get_numeric_measure_columns
from tablewash.queries.inputs import write_and_read_back
from tablewash.sinks.warehouse import SOURCE_FILE
from tablewash.sources.tables import read_table

SWEEP_FACTORS = (2, 3, 4, 5, 10)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row count before and after cleaning."""
    return profiling.audit_row_counts(
        read_table(spark, data_dir, "clinical_raw"), clinical.SETTINGS, by=[SOURCE_FILE]
    )


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each clinical column before and after per-file cleaning."""
    raw_df = read_table(spark, data_dir, "clinical_raw")
    cleaned_df = clean(raw_df, clinical.SETTINGS, by=[SOURCE_FILE])
    return profiling.compare_missing_counts(
        raw_df.drop(SOURCE_FILE), cleaned_df.drop(SOURCE_FILE)
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replacement counts by reason and the fill value for each file and measure."""
    raw_df = read_table(spark, data_dir, "clinical_raw")
    return outlier_reports.build_outlier_report(
        raw_df, clinical.SETTINGS, by=[SOURCE_FILE]
    )


def cell_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit trail of every lab result that cleaning changes."""
    panels_df = read_table(spark, data_dir, "lab_panels")
    return write_and_read_back(
        outlier_reports.build_cell_change_log(
            panels_df, get_numeric_measure_columns(panels_df), row_key=["panel_id"]
        ),
        "change_log",
    )


def outlier_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outlier factors by the number of lab results replaced and the effect on the mean and standard deviation."""
    panels_df = read_table(spark, data_dir, "lab_panels")
    return outlier_reports.sweep_outlier_factors(
        panels_df, get_numeric_measure_columns(panels_df), SWEEP_FACTORS
    )


def median_bounds_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat median-based outlier removal on each lab measure until convergence, since each pass can shift the median."""
    panels_df = read_table(spark, data_dir, "lab_panels")
    return outlier_reports.iterate_median_bounds(
        panels_df, get_numeric_measure_columns(panels_df)
    )


def file_median_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect file-wide scale shifts, such as unit mismatches, that a file's own median cannot reveal."""
    measure_cols = [name for name in clinical.MEASURES if name != "age"]
    drift_df = detect_median_drift(
        read_table(spark, data_dir, "clinical_raw"), measure_cols, by=[SOURCE_FILE]
    )
    return drift_df.withColumnRenamed("group_median", "file_median")


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cross-file duplicates that per-file deduplication lets into the warehouse."""
    return duplicates.count_cross_file_duplicates(
        read_table(spark, data_dir, "clinical_raw"), SOURCE_FILE
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that are connected by shared records, directly or transitively."""
    return overlap.group_overlapping_files(
        read_table(spark, data_dir, "clinical_raw"), SOURCE_FILE
    )
