"""Fit a linear MLlib model on purchases before a split date and score all later ones."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit

from starmart.functions.dates import timestamp_ntz_literal
from starmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# The first two are multiples of the median label; the cap only prevents overflow when squaring.
_HUBER_TOLERANCE = 0.25
_WILDEST_LABEL = 1e6
_REWEIGHTINGS = 3

# A learner takes training and scoring DataFrames and returns the latter with a `prediction` column.
Learner = Callable[[DataFrame, DataFrame], DataFrame]


def logistic(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Fit a logistic regression and predict the probability of the positive class."""
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
    log.info(
        "logistic model: intercept %.4g, weights %s",
        model.intercept,
        model.coefficients,
    )
    return model.transform(scoring).withColumn(
        "prediction", vector_to_array("probability")[1]
    )


def robust_linear(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Predict a non-negative label with Huber regression, which is robust to mistyped labels.

    Uses iteratively reweighted least squares: each iteration solves the normal equations in one
    pass, downweighting rows whose previous residual exceeds a fraction of the median label.
    """
    label = col("label")
    (median_label,) = training.where(label > 0).approxQuantile("label", [0.5], 1e-3)
    training = training.withColumn(
        "label", least(label, lit(_WILDEST_LABEL * median_label))
    )
    tolerance = _HUBER_TOLERANCE * median_label
    weight = tolerance / greatest(F.abs(label - col("prediction")), lit(tolerance))
    regression = LinearRegression(regParam=1e-3, solver="normal", weightCol="weight")
    fitted = training.withColumn("prediction", lit(median_label))
    for _ in range(_REWEIGHTINGS):
        model = regression.fit(fitted.withColumn("weight", weight).drop("prediction"))
        fitted = model.transform(training)
    log.info(
        "linear model: intercept %.4g, weights %s", model.intercept, model.coefficients
    )
    return model.transform(scoring)


def train_and_score(
    dataset: DataFrame,
    split: str,
    learner: Learner,
    label_col: str,
    features: Mapping[str, Column],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Train on rows with `purchased_at` before `split` and return a `prediction` for later rows.

    Only finite labels are used for training, and missing features are imputed with the training
    mean. If the labels are constant, the prediction is that value; if there are none, it is 0.
    """
    examples = materialize(
        dataset.select(
            *keep_cols,
            (col("purchased_at") < timestamp_ntz_literal(split)).alias("is_training"),
            col(label_col).cast("double").alias("label"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ),
        "examples",
    )
    training = examples.where(col("is_training") & (F.abs("label") < math.inf))
    scoring = examples.where("NOT is_training")
    min_label, max_label, *means = training.agg(
        F.min("label"), F.max("label"), *map(avg, features)
    ).first()
    if min_label == max_label:
        return scoring.select(*keep_cols, lit(min_label or 0.0).alias("prediction"))

    fill_values = {name: mean or 0.0 for name, mean in zip(features, means)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    log.info("learning %s from %s", label_col, ", ".join(features))
    scored = learner(
        *(assembler.transform(df.fillna(fill_values)) for df in (training, scoring))
    )
    return scored.select(*keep_cols, "prediction")
