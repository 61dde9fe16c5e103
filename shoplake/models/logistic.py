"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero, sum_if
from shoplake.sources.scratch import materialize_with_metrics

RIDGE_PENALTY = 0.001
TOLERANCE = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit the boolean `label` on numeric `features` and return the predicted probability as a column expression.

    Identical examples are aggregated into one weighted row. If the training data doesn't contain both classes,
    no classifier can be fitted, so the Laplace-smoothed base rate is returned instead.
    """
    weight = F.col("count")
    examples, counts = materialize_with_metrics(
        train_df.groupBy(
            F.array(*features).cast("array<double>").alias("features"), label
        ).count(),
        total=coalesce_zero(F.sum(weight)),
        positive=sum_if(F.col(label), weight),
    )
    if counts["positive"] in (0, counts["total"]):
        return F.lit((counts["positive"] + 1) / (counts["total"] + 2))

    encoded_columns = {
        "features": array_to_vector(F.col("features")),
        "label": F.col(label).cast("double"),
    }
    estimator = LogisticRegression(
        weightCol="count", regParam=RIDGE_PENALTY, tol=TOLERANCE
    )
    model = estimator.fit(examples.withColumns(encoded_columns))
    terms = (
        feature * coef
        for feature, coef in zip(
            features, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
