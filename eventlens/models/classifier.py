"""Train and apply a logistic regression model with Spark ML."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from eventlens.session import checkpoint


def train_and_score(
    labeled_data: DataFrame,
    scoring_data: DataFrame,
    features: Sequence[Column],
    label: str,
) -> DataFrame:
    """Train on ``labeled_data`` and add ``score``, the probability that ``label`` is true, to ``scoring_data``.

    If the labeled data does not contain both classes, every row is scored with its smoothed base rate.
    """
    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    training_data = checkpoint(
        labeled_data.select(
            feature_vector.alias("features"), col(label).cast("double").alias("label")
        )
    )
    n_total, n_positive = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_total):
        return scoring_data.withColumn("score", lit((n_positive + 1) / (n_total + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training_data)
    # Score with a column expression: it benefits from codegen and, unlike the model, can be serialized to
    # executors from a session that has used an Observation.
    log_odds = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return scoring_data.withColumn("score", 1 / (1 + exp(-log_odds)))
