"""Logistic regression model for the probability that an order completes.

All features are binned or categorical, so orders with identical features are aggregated into one
weighted row before training. The optimizer then iterates over that small table instead of the
orders. The fitted model is a short list of coefficients, applied as a plain column expression.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    lit,
    log2,
    map_from_arrays,
    pmod,
    rint,
    signum,
    sort_array,
    transform,
    try_element_at,
    when,
)

from lakemart.sources.scratch import Scratch

LABEL_COL = "is_completed"

_CATEGORICAL_COLUMNS = ("client_segment", "client_region", "product_category")

# Categorical values are hashed into this many buckets, which bounds the size of the model.
_NUM_HASH_BUCKETS = 4096

# Processing times outside this range are sentinel values such as -1 or 99999, not measurements.
_VALID_MINUTES_RANGE = (0, 43_200)
_BINS_PER_DOUBLING = 2

_REGULARIZATION = 0.003


def _processing_time_features() -> list[Column]:
    """Return a validity indicator and a log-scale bin (0 if invalid) for the processing time."""
    minutes = col("processing_time")
    is_valid = minutes.between(*_VALID_MINUTES_RANGE).eqNullSafe(True)
    time_bin = rint(log2(minutes + 1.0) * _BINS_PER_DOUBLING)
    return [is_valid.cast("double"), when(is_valid, time_bin).otherwise(0.0)]


def _hash_categories() -> list[Column]:
    """Return the hash bucket of each categorical feature. Null is treated as a category."""
    values = {
        **{name: col(name) for name in _CATEGORICAL_COLUMNS},
        "revenue_sign": signum("revenue"),
    }
    return [
        pmod(F.hash(lit(name), value), _NUM_HASH_BUCKETS)
        for name, value in values.items()
    ]


@dataclass(frozen=True)
class Weights:
    """The coefficients of a fitted regression."""

    intercept: float
    of_measures: list[float]
    of_slots: dict[int, float]

    @classmethod
    def fit(cls, training_df: DataFrame, buckets: list[int]) -> "Weights":
        """Fit on aggregated orders, using the numeric features and an indicator per used bucket."""
        indicators = transform(
            lit(buckets), lambda bucket: array_contains("slots", bucket)
        )
        features = array_to_vector(concat("measures", indicators.cast("array<double>")))
        regression = LogisticRegression(
            labelCol=LABEL_COL, weightCol="count", regParam=_REGULARIZATION, tol=1e-4
        )
        model = regression.fit(training_df.withColumn("features", features))
        weights = model.coefficients.toArray().tolist()
        bucket_weights = dict(zip(buckets, weights[-len(buckets) :], strict=True))
        return cls(model.intercept, weights[: -len(buckets)], bucket_weights)

    def probability(self) -> Column:
        """Return the predicted probability. Hash buckets unseen in training have zero weight."""
        weight_map = map_from_arrays(
            lit(list(self.of_slots)), lit(list(self.of_slots.values()))
        )
        terms = [
            coalesce(try_element_at(weight_map, bucket), lit(0.0))
            for bucket in _hash_categories()
        ]
        terms += [
            feature * weight
            for feature, weight in zip(
                _processing_time_features(), self.of_measures, strict=True
            )
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class CompletionModel:
    """The baseline completion rate of the training orders and the fitted regression weights.

    ``weights`` is None unless the training data contains both classes.
    """

    COLUMNS = (*_CATEGORICAL_COLUMNS, "processing_time", "revenue", LABEL_COL)

    completed_share: float
    weights: Weights | None

    @classmethod
    def fit(cls, mart: DataFrame) -> "CompletionModel":
        """Fit the model on rows of the order mart."""
        features = [
            array(*_processing_time_features()).alias("measures"),
            array(*_hash_categories()).alias("slots"),
        ]
        with Scratch(mart.sparkSession) as scratch:
            training_df = scratch.store(mart.groupBy(*features, LABEL_COL).count())
            # Every row has the same number of buckets, so exploding preserves the completion rate.
            exploded = training_df.withColumn("slot", explode("slots"))
            rate_expr = F.sum(col(LABEL_COL) * col("count")) / F.sum("count")
            rate, buckets = exploded.agg(
                rate_expr, sort_array(collect_set("slot"))
            ).first()
            if rate in (None, 0, 1):
                return cls(0.5 if rate is None else rate, None)
            return cls(rate, Weights.fit(training_df, buckets))

    def score(self, mart: DataFrame) -> DataFrame:
        """Add ``completion_probability``, which is never null."""
        probability = (
            self.weights.probability() if self.weights else lit(self.completed_share)
        )
        return mart.withColumn("completion_probability", probability)

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean squared error of the model and of the baseline rate."""
        label = col(LABEL_COL)
        return predictions.agg(
            count("*").alias("orders"),
            avg((label - col("completion_probability")) ** 2).alias("model_error"),
            avg((label - self.completed_share) ** 2).alias("baseline_error"),
        )
