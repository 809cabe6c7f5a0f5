"""Predict whether a session ends in a purchase from its landing page view."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from beaconlake.functions.web import query_parameter
from beaconlake.operators.sessions import SESSION_KEY, event_order

FEATURES = ("medium", "section", "device")

# Feature hashing needs no vocabulary, so it handles high-cardinality campaign names.
_HASHED_FEATURES = 1 << 12
# The L2 penalty equals a standard normal prior on each weight, so it weakens as the data grows.
_PRIOR_PRECISION = 1.0
_PROBABILITY_DIGITS = 5


def session_landing_features(log: DataFrame) -> DataFrame:
    """Return each session's first page view features, ingest time and ``purchased`` label."""
    is_view = col("event_type") == "pageview"
    landing = struct(
        "created_at",
        query_parameter(col("url"), "utm_medium").alias("medium"),
        regexp_extract("path", "^/[^/]*", 0).alias("section"),
        regexp_extract(lower("user_agent"), "bot|tablet|ipad|mobile", 0).alias(
            "device"
        ),
    )
    return (
        log.filter(
            isnotnull("session_id") & col("event_type").isin("pageview", "purchase")
        )
        .groupBy(*SESSION_KEY)
        .agg(
            min_by(landing, when(is_view, event_order())).alias("landing"),
            bool_or(~is_view).alias("purchased"),
        )
        .select(*SESSION_KEY, "purchased", "landing.*")
        .filter(isnotnull("created_at"))
        .fillna("", list(FEATURES))
    )


def train(sessions: DataFrame) -> PipelineModel:
    """Fit a logistic regression weighted by the session count per feature combination and label."""
    counts = sessions.groupBy(
        *FEATURES, col("purchased").cast("double").alias("label")
    ).count()
    # Add one featureless session per label so the fit is defined even if a class is missing.
    smoothing = sessions.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    training_data = counts.unionByName(smoothing, allowMissingColumns=True).hint(
        "rebalance"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / (sessions.count() + 2),
        standardization=False,
        probabilityCol="probabilities",
        maxIter=30,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return each session's label and predicted purchase ``probability``."""
    probability = F.round(vector_to_array(col("probabilities"))[1], _PROBABILITY_DIGITS)
    predictions = model.transform(sessions)
    return predictions.select(
        *SESSION_KEY, "purchased", probability.alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error from the output of :func:`score`.

    Probabilities are rounded to five decimals, so the global window has at most 100,001 rows.
    """
    probability = col("probability")
    positives = col("buyers")
    negatives = col("others")
    negatives_below = F.sum(negatives).over(Window.orderBy(probability)) - negatives / 2
    squared_error = positives * (1 - probability) ** 2 + negatives * probability**2
    total = F.sum(positives + negatives)
    pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        predictions.groupBy(probability)
        .agg(
            count_if("purchased").alias("buyers"),
            count_if(~col("purchased")).alias("others"),
        )
        .withColumn("outranked", negatives_below)
        .agg(
            zeroifnull(total).alias("sessions"),
            zeroifnull(F.sum(positives)).alias("purchases"),
            try_divide(F.sum(positives * col("outranked")), pairs).alias(
                "area_under_roc"
            ),
            try_divide(F.sum(squared_error), total).alias("mean_squared_error"),
        )
    )
