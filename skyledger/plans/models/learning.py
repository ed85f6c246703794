"""Train and score linear models using a time-based train/test split."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from skyledger.functions.base import named_columns
from skyledger.operators.columns import other_columns
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.scratch import checkpointed, checkpointed_with

# Feature hashing needs no vocabulary, so an airport or carrier unseen in training adds nothing to the prediction.
NUM_HASHED_FEATURES = 2**15
ROWS_PER_PARTITION = 50_000
# Predictions are rounded to remove floating-point noise caused by summation order.
DECIMALS = 6

_ESTIMATOR_PARAMS = {
    "weightCol": "weight",
    "regParam": 0.01,
    "maxIter": 40,
    "tol": 1e-5,
}


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Repartition and sort by `keys` so that training is reproducible. Return the DataFrame and its row count."""
    df, row_count = checkpointed_with(df, "count(*)")
    return (
        df.repartition(
            max(1, math.ceil(row_count / ROWS_PER_PARTITION)), *keys
        ).sortWithinPartitions(*keys),
        row_count,
    )


def _fit_and_predict(
    examples: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    prediction_col: Column,
    prior: float,
    model_path: str,
) -> DataFrame:
    """Fit, save and reload a model, then return the test (`later`) examples with a `prediction` column.

    Predicts `prior` if the training set is empty. Identical training examples are aggregated first, so the optimizer
    iterates over weighted distinct rows rather than every flight.
    """
    test_df = examples.filter("later")
    passthrough_cols = other_columns(examples, "later", *features)
    weighted_df = (
        examples.filter("NOT later")
        .groupBy(*features, "label")
        .agg(*named_columns(weight="double(count(*))"))
    )
    train_df, train_count = repartition_deterministically(
        weighted_df, [*features, "label"]
    )
    if not train_count:
        return test_df.select(*passthrough_cols, lit(prior).alias("prediction"))
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    PipelineModel([hasher, estimator.fit(hasher.transform(train_df))]).save(model_path)
    predictions = PipelineModel.load(model_path).transform(test_df)
    return checkpointed(
        predictions.select(
            *passthrough_cols, F.round(prediction_col, DECIMALS).alias("prediction")
        )
    )


def learn_probability(
    examples: DataFrame, features: Sequence[str], model_path: str
) -> JobResult:
    """Train and evaluate a logistic regression on a 0/1 `label`. String features are treated as categorical."""
    estimator = LogisticRegression(family="binomial", **_ESTIMATOR_PARAMS)
    predictions = _fit_and_predict(
        checkpointed(examples),
        features,
        estimator,
        vector_to_array("probability")[1],
        0.5,
        model_path,
    )
    metrics = predictions.agg(
        *named_columns(
            scored="count(*)", mean_probability="avg(prediction)", share="avg(label)"
        )
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
            predictions
        )
        if metrics["scored"]
        else None
    )
    return finished(
        "Classifier on the later period",
        predictions,
        **metrics.asDict(),
        area_under_roc=auc,
    )


def learn_duration(
    examples: DataFrame, features: Sequence[str], model_path: str
) -> JobResult:
    """Train a linear regression on a non-negative `label` and evaluate it against a training-mean baseline."""
    examples, train_mean = checkpointed_with(
        examples, "coalesce(avg(IF(later, NULL, label)), 0)"
    )
    estimator = LinearRegression(**_ESTIMATOR_PARAMS)
    predictions = _fit_and_predict(
        examples, features, estimator, greatest("prediction", lit(0.0)), 0.0, model_path
    )
    error_cols = named_columns(
        mean_abs_error="avg(abs(label - prediction))",
        error_of_mean=avg(F.abs(col("label") - train_mean)),
    )
    metrics = predictions.agg(*named_columns(scored="count(*)"), *error_cols).first()
    return finished("Regression on the later period", predictions, **metrics.asDict())
