"""Fit MLlib linear models and apply them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from linemill.runtime.scratch import materialize


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit ``estimator`` on ``examples``, which must have ``label`` and ``weight`` columns.

    Returns the intercept plus the weighted features: the prediction for a regression, or the log
    odds for a classifier. Unlike ``transform``, the expression runs entirely in generated code.
    """
    vector = array_to_vector(array(*features).cast("array<double>"))
    training_df = materialize(
        examples.select("label", "weight", vector.alias("features"))
    )
    model = estimator.setWeightCol("weight").fit(training_df)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (coefficient * feature for coefficient, feature in terms), lit(model.intercept)
    )
