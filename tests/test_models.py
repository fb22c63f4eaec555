"""Tests for the statistical models, compared against NumPy on the same data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewash.operators import models
from tablewash.operators.risk import compute_roc_auc, fit_risk_model
from tablewash.queries import models as jobs
from tests.helpers import INF, NAN, assert_same_rows, table


def read_panels_without_outliers(data_dir, columns):
    panels = (
        pd.read_parquet(data_dir / "lab_panels.parquet")
        .set_index("panel_id")
        .sort_index()[list(columns)]
    )
    return panels.where((panels > panels.median() / 3) & (panels < panels.median() * 3))


def to_pandas_by_panel(df):
    return df.toArrow().to_pandas().set_index("panel_id").sort_index()


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features.astype(float)])


def roc_area(scores, labels):
    n_positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    ) / (n_positives * (~labels).sum())


def test_regression_imputation_matches_numpy(spark, data_root):
    panels = read_panels_without_outliers(
        data_root / "sf0.01", ["hba1c", "glucose", "triglycerides"]
    )
    predictors = panels.drop(columns="hba1c")
    is_complete = panels.notna().all(axis=1)
    weights = np.linalg.lstsq(
        with_intercept(predictors[is_complete]), panels.hba1c[is_complete]
    )[0]
    predicted = pd.Series(with_intercept(predictors) @ weights, panels.index)

    actual = to_pandas_by_panel(
        jobs.impute_by_regression(spark, str(data_root / "sf0.01"))
    )
    np.testing.assert_allclose(
        actual.hba1c,
        panels.hba1c.fillna(predicted).fillna(panels.hba1c.mean()),
        rtol=1e-10,
    )
    methods = np.select(
        [panels.hba1c.notna(), predicted.notna()], ["observed", "model"], "mean"
    )
    assert list(actual.method) == list(methods) and len(set(methods)) == 3


def test_collinear_predictors_fall_back_to_the_mean(spark):
    rows = [
        (1, 4.0, 1.1, 3.3),
        (2, 5.0, 1.2, 3.6),
        (3, 6.0, 1.7, 5.1),
        (4, INF, 1.3, 3.9),
        (5, NAN, 1.3, 3.9),
    ]
    panels_df = table(spark, "id int, y double, a double, b double", rows)
    imputed_df = models.impute_by_regression(panels_df, "y", ["a", "b"], ["id"])
    assert_same_rows(imputed_df.where("id > 3"), [(4, 5.0, "mean"), (5, 5.0, "mean")])


def test_mahalanobis_scores_match_numpy(spark, data_root):
    panels = read_panels_without_outliers(data_root / "sf0.01", jobs.LIPIDS)
    centred = (panels - panels.dropna().mean()).to_numpy()
    expected = ((centred @ np.linalg.inv(panels.dropna().cov())) * centred).sum(axis=1)

    actual = to_pandas_by_panel(
        jobs.multivariate_outliers(spark, str(data_root / "sf0.01"))
    )
    np.testing.assert_allclose(actual.score, expected, rtol=1e-9)
    assert list(actual.is_outlier) == list(expected > 18.47) and actual.is_outlier.any()


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0)],
        [(1.0, 0.1), (2.0, 0.1), (1.5, 0.1)],
        [(1.1, 3.3), (1.2, 3.6), (1.7, 5.1)],
    ],
    ids=["one row", "a constant", "collinear"],
)
def test_scores_are_null_when_covariance_is_not_invertible(spark, rows):
    scored_df = models.detect_multivariate_outliers(
        table(spark, "a double, b double", rows), ["a", "b"], [], cutoff=1
    )
    assert_same_rows(scored_df, [(None, False)] * len(rows))


def test_risk_model_meets_logistic_regression_baseline_on_holdout_years(
    spark, data_root
):
    history = pd.read_parquet(
        data_root / "sf0.01" / "health_data.parquet"
    ).drop_duplicates()
    history = history[history.diabetes.isin([0, 1])]

    def build_features(pdf):
        numeric_features = pdf[["age", "bmi", "hba1c_level", "blood_glucose_level"]]
        return with_intercept(
            numeric_features.join(pdf[["hypertension", "heart_disease"]] == 1)
        )

    def predict_risk(pdf, weights):
        return 1 / (1 + np.exp(-build_features(pdf) @ weights))

    training, weights = history[history.year < 2020], np.zeros(7)
    for _ in range(25):
        x = build_features(training)
        p = predict_risk(training, weights)
        weights += np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]), x.T @ (training.diabetes - p)
        )

    scored_df = jobs.diabetes_risk_model(spark, str(data_root / "sf0.01"))
    actual = scored_df.toArrow().to_pandas()
    labels = (actual.diabetes == 1).to_numpy()
    baseline = predict_risk(actual, weights)
    assert_same_rows(
        scored_df.drop("risk"), history[history.year >= 2020].itertuples(index=False)
    )
    assert roc_area(actual.risk, labels) >= roc_area(baseline, labels) - 0.001
    assert ((actual.risk - labels) ** 2).mean() <= 1.01 * (
        (baseline - labels) ** 2
    ).mean()
    assert compute_roc_auc(scored_df, "risk", "diabetes") == pytest.approx(
        roc_area(actual.risk, labels)
    )


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_risk_is_null_unless_training_data_has_both_classes(spark, labels):
    risk = fit_risk_model(
        table(spark, "x int, label int", enumerate(labels)), [F.col("x")], "label"
    )
    assert_same_rows(table(spark, "x int", [(1,)]).select(risk), [(None,)])


def test_risk_model_handles_separable_classes_constant_feature_and_extreme_values(
    spark,
):
    rows = [(1.0, 1.0, 0), (2.0, 1.0, 0), (8.0, 1.0, 1), (9.0, 1.0, 1)]
    training_df = table(spark, "x double, c double, label int", rows)
    risk = fit_risk_model(training_df, [F.col("x"), F.col("c")], "label")
    test_df = table(
        spark, "x double, c double", [(-1e30, 1.0), (1.0, 1.0), (9.0, 1.0), (1e30, 1.0)]
    )
    assert_same_rows(test_df.select(F.round(risk, 2)), [(0.0,), (0.0,), (1.0,), (1.0,)])


def test_roc_auc_counts_tied_scores_as_half(spark):
    scored_df = table(
        spark, "score double, label int", [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    )
    assert compute_roc_auc(scored_df, "score", "label") == 0.875
    assert compute_roc_auc(scored_df.where("label = 1"), "score", "label") is None
