"""Fit small linear models on the cluster and return them as plain column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import quote_identifier

log = logging.getLogger(__name__)

# Just enough ridge penalty to keep a fit solvable when features are constant or collinear.
_L2_PENALTY = 1e-4


def days_before_latest_week(df: DataFrame) -> Column:
    """Return the number of days from each row's `week` to the latest week in `df`."""
    latest_epoch_day = df.agg(F.max(F.unix_date("week"))).first()[0]
    return F.lit(latest_epoch_day).cast("int") - F.unix_date("week")


def _fit_linear_score(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> Column | None:
    """Fit `estimator` and return its linear predictor, or None if there are fewer than two distinct labels."""
    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    train_df = examples_df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    num_examples, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        log.warning(
            "The %s example(s) have no two different labels, so a fixed rule stands in for the model.",
            num_examples,
        )
        return None
    model = estimator.fit(train_df)
    terms = [
        f"{float(weight)!r}D * {quote_identifier(name)}"
        for weight, name in zip(model.coefficients, feature_cols)
    ]
    return F.expr(" + ".join([f"{float(model.intercept)!r}D", *terms]))


def fit_linear_regression(
    examples_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a linear regression in one pass and return its prediction, or `fallback` without two distinct labels."""
    score = _fit_linear_score(
        GeneralizedLinearRegression(family="gaussian", regParam=_L2_PENALTY),
        examples_df,
        feature_cols,
        label,
    )
    return fallback if score is None else score


def fit_logistic_regression(
    examples_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Return the predicted probability that the boolean `label` is true, or `fallback` without two distinct labels."""
    score = _fit_linear_score(
        LogisticRegression(regParam=_L2_PENALTY, tol=1e-3),
        examples_df,
        feature_cols,
        label,
    )
    return fallback if score is None else 1 / (1 + F.exp(-score))


def count_from_log(log_count: Column) -> Column:
    """Invert log1p, clamping the result to the valid range of a count."""
    return F.expm1(F.least(F.greatest(log_count, F.lit(0.0)), F.log(F.lit(2.0**63))))


def valid_percentage(col_name: str) -> Column:
    """Return the column's value if it is between 0 and 100, otherwise null."""
    return F.expr(
        f"IF({quote_identifier(col_name)} BETWEEN 0 AND 100, {quote_identifier(col_name)}, NULL)"
    )
