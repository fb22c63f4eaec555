"""Model-based jobs: regression imputation, multivariate outlier detection and diabetes risk scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import clinical
from tablewash.functions.columns import columns
from tablewash.operators import models
from tablewash.operators.conform import filter_finite_rows
from tablewash.operators.risk import compute_roc_auc, fit_risk_model
from tablewash.queries.inputs import new_table
from tablewash.sources.tables import read_table
from tablewash.workspace import create_local_df

HBA1C_PREDICTORS = ("glucose", "triglycerides")
LIPIDS = ("cholesterol", "hdl", "ldl", "triglycerides")
# The 99.9th percentile of the chi-squared distribution with one degree of freedom per lipid.
LIPID_SCORE_CUTOFF = 18.47
FIRST_SCORED_YEAR = 2020


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and outlier HbA1c results by regression on glucose and triglycerides instead of a global mean."""
    panels = read_table(spark, data_dir, "lab_panels")
    return models.impute_by_regression(
        panels, "hba1c", HBA1C_PREDICTORS, keep=["panel_id"]
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag panels whose lipid results individually pass the median rule but together form a multivariate outlier."""
    panels = read_table(spark, data_dir, "lab_panels")
    return models.detect_multivariate_outliers(
        panels, LIPIDS, keep=["panel_id"], cutoff=LIPID_SCORE_CUTOFF
    )


def diabetes_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a diabetes risk model on the warehouse's earlier years, score the later years and store the ROC AUC."""
    labelled_df = (
        filter_finite_rows(read_table(spark, data_dir, "health_data"))
        .where(F.col("diabetes").isin(0, 1))
        .distinct()
    )
    is_holdout = F.col("year") >= FIRST_SCORED_YEAR
    numeric_features = columns(["age", "bmi", "hba1c_level", "blood_glucose_level"])
    comorbidity_features = [flag == 1 for flag in columns(clinical.COMORBIDITIES)]
    risk_score = fit_risk_model(
        labelled_df.where(~is_holdout),
        [*numeric_features, *comorbidity_features],
        label="diabetes",
    )
    table = new_table(spark, "risk_scores")
    table.append(labelled_df.where(is_holdout).withColumn("risk", risk_score))
    metrics = [
        (FIRST_SCORED_YEAR, compute_roc_auc(table.read(spark), "risk", "diabetes"))
    ]
    table.beside("quality").append(
        create_local_df(spark, metrics, "first_scored_year int, area_under_roc double")
    )
    return table.read(spark)
