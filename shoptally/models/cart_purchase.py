"""Predict the probability that a cart addition converts to a purchase within a day."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.times import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    datetime_to_epoch_seconds,
)
from shoptally.operators.journeys import (
    get_cart_additions,
    mark_purchased,
    get_purchases,
)
from shoptally.sources.storage import materialize

_FEATURES = {
    "log_price": "if(price > 0, rint(ln(price) * 4) / 4, 0D)",
    "unpriced": "if(price > 0, 0D, 1D)",
    "category": "lower(trim(category))",
    "country": "upper(trim(country))",
}
_HASH_BUCKETS = 1_024


def score_carts(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return cart additions from ``cutoff`` onwards, with a ``purchased`` flag and a ``score``.

    The score comes from a logistic regression on the cart's own price, category and country,
    trained on carts whose one-day conversion window ends before the cutoff. Training rows are
    pre-aggregated by feature combination, so the solver iterates over a small table instead of the
    event log. Feature hashing needs no vocabulary, so unseen values are scored like any other.
    """
    cutoff_seconds = datetime_to_epoch_seconds(cutoff)
    labelled = mark_purchased(
        get_cart_additions(events, ["price", "category", "country"]),
        get_purchases(events),
    )
    features = {name: F.expr(expression) for name, expression in _FEATURES.items()}
    featurized = materialize(labelled.withColumns(features))
    training_carts = featurized.where(
        F.col("second") + SECONDS_PER_DAY < cutoff_seconds
    )
    scored = _fit_and_score(
        featurized.where(F.col("second") >= cutoff_seconds), training_carts
    )
    cart_time = from_epoch_seconds(F.col("second")).alias("cart_time")
    return scored.select("user_id", "product_id", cart_time, "purchased", "score")


def _fit_and_score(scoring_carts: DataFrame, training_carts: DataFrame) -> DataFrame:
    """Add ``score`` to ``scoring_carts``, defaulting to 0.5 if there is no training data."""
    label = F.col("purchased").cast("double").alias("label")
    weighted_examples = materialize(training_carts.groupBy(*_FEATURES, label).count())
    if weighted_examples.isEmpty():
        return scoring_carts.withColumn("score", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=[*_FEATURES], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=50, tol=1e-4
    )
    model = Pipeline(stages=[hasher, classifier]).fit(weighted_examples)
    return model.transform(scoring_carts).withColumn(
        "score", vector_to_array("probability")[1]
    )
