"""Linear models that are applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, least, lit


def fit_linear(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    ridge: float = 1e-4,
) -> Column:
    """Fit a ridge regression in one pass over `training_df` and return its prediction as a column expression.

    An all-zero row is appended so that the fit is defined for any input; with empty input, the model
    predicts 0. Labels should therefore be residuals from a baseline estimate that is usable on its own.
    """

    def build_training_columns(
        values: Sequence[Column], target: Column
    ) -> list[Column]:
        vector = array_to_vector(array(*(value.cast("double") for value in values)))
        return [vector.alias("features"), target.cast("double").alias("label")]

    zero_row = training_df.sparkSession.range(0, 1, 1, 1).select(
        build_training_columns([lit(0)] * len(features), lit(0))
    )
    model = GeneralizedLinearRegression(regParam=ridge).fit(
        training_df.select(build_training_columns(features, label)).union(zero_row)
    )
    return sum(
        (float(weight) * value for weight, value in zip(model.coefficients, features)),
        lit(model.intercept),
    )


def clip(value: Column, limit: float) -> Column:
    """Clip a value to [-`limit`, `limit`], so that a faulty reading cannot dominate a fit."""
    return greatest(least(value, lit(limit)), lit(-limit))
