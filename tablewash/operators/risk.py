"""Train and evaluate risk models for binary outcomes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.columns import alias_columns, column
from tablewash.operators.running_total import with_exclusive_running_total
from tablewash.workspace import checkpoint_with_metrics


def fit_risk_model(
    training_df: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over `features`.

    Features must be finite and the label must be 0 or 1. The result is null unless both classes are present.
    """
    numeric_features = [feature.cast("double") for feature in features]
    examples_df, metrics = checkpoint_with_metrics(
        training_df.select(
            F.array(*numeric_features).alias("features"),
            column(label).cast("double").alias("label"),
        ),
        has_both_labels=F.min("label") < F.max("label"),
    )
    if not metrics["has_both_labels"]:
        return F.lit(None).cast("double")
    model = LogisticRegression().fit(
        examples_df.withColumn("features", array_to_vector("features"))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(
            feature * weight
            for feature, weight in zip(numeric_features, weights, strict=True)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def compute_roc_auc(scored_df: DataFrame, score: str, label: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None if either class is absent."""
    class_counts_df = (
        scored_df.where(column(score).isNotNull())
        .groupBy(column(score).alias("score"))
        .agg(
            *alias_columns(
                cases=F.count_if(column(label) == 1),
                others=F.count_if(column(label) == 0),
            )
        )
    )
    u_statistic = F.sum(F.col("cases") * (F.col("others_below") + F.col("others") / 2))
    n_pairs = F.sum("cases").cast("double") * F.sum("others")
    ranked_df = with_exclusive_running_total(
        class_counts_df, ["score"], "others", "others_below"
    )
    return ranked_df.agg(F.try_divide(u_statistic, n_pairs)).first()[0]
