"""Logistic regression on named feature expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize


def fit_probability_model(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit logistic regression on all examples and return the probability as a column expression.

    The label is boolean, and features must not be null. Falls back to the Laplace-smoothed
    positive rate if either class is missing.
    """
    feature_array = F.array(*features).cast("array<double>").alias("features")
    labelled = materialize(
        examples.select(feature_array, F.col(label_col).cast("double").alias("label"))
    )
    n_examples, n_positive = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    training = labelled.withColumn("features", array_to_vector("features"))
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4).fit(training)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
