"""Jobs that build the aggregate tables for the diabetes dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import clinical
from tablewash.operators import prevalence
from tablewash.sources.tables import read_table

AGE_BAND_YEARS = 10
RISK_FACTORS = ("smoking_history", *clinical.COMORBIDITIES, *clinical.RACE_FLAGS)
BIN_WIDTHS = {"bmi": 1, "hba1c_level": 0.5, "blood_glucose_level": 10}


def prevalence_by_year_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence and mean readings per year and location, with yearly and overall totals."""
    mean_cols = {
        "mean_bmi": "bmi",
        "mean_hba1c": "hba1c_level",
        "mean_glucose": "blood_glucose_level",
    }
    health_df = read_table(spark, data_dir, "health_data")
    return prevalence.compute_prevalence_rollup(
        health_df, _is_case(), ["year", "location"], mean_cols
    )


def prevalence_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence and median readings per ten-year age band and gender."""
    age = F.col("age").cast("int")
    banded_df = read_table(spark, data_dir, "health_data").withColumn(
        "age_band", age - F.pmod(age, F.lit(AGE_BAND_YEARS))
    )
    median_cols = {
        "median_hba1c": "hba1c_level",
        "median_glucose": "blood_glucose_level",
    }
    return prevalence.compute_prevalence_with_medians(
        banded_df, _is_case(), ["age_band", "gender"], median_cols
    )


def prevalence_by_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence and relative risk by smoking history, comorbidity and race."""
    return prevalence.compute_relative_risks(
        read_table(spark, data_dir, "health_data"), _is_case(), RISK_FACTORS
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BMI, HbA1c and glucose histograms, with the number of diagnosed cases per bin."""
    return prevalence.compute_histograms(
        read_table(spark, data_dir, "health_data"), _is_case(), BIN_WIDTHS
    )


def _is_case() -> Column:
    return F.col("diabetes") == 1
