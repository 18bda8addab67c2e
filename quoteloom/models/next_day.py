"""Predict the next day's close and direction from the latest daily return, with one model for all assets.

Both jobs fit on the training split only, predict from the saved model, and write their error
on the test week alongside that of a simple baseline.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.models.cases import (
    FEATURES,
    LinearModel,
    baseline_prediction,
    build_next_day_dataset,
    select_split,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

# Just enough regularization to keep the fit well-defined when features are collinear, as in a short history.
REGULARIZATION = 1e-4
CONVERGENCE_TOLERANCE = 1e-4
MAX_IRLS_ITERATIONS = 500


def forecast_closes(
    history: DataFrame, target: str, huber_delta: float = 0.02
) -> DataFrame:
    """Regress the next log return and return the test forecasts. Writes `model`, `errors` and `upcoming`.

    All training rows are used. The Huber loss is quadratic up to `huber_delta` and linear beyond it,
    which limits the influence of outliers such as a doubled or halved price.
    """
    dataset = build_next_day_dataset(history).withColumn(
        "label", F.log(F.col("actual_close") / F.col("previous_close"))
    )
    train_df = select_split(dataset, "train")
    model = LinearModel(history.sparkSession, f"{target}/model")
    model.save(_fit_huber_weights(train_df, huber_delta))

    predicted_return = model.score()
    predictions = dataset.withColumn(
        "predicted_close", F.col("previous_close") * F.exp(predicted_return)
    )
    baseline = baseline_prediction(
        train_df, lambda label: F.percentile_approx(label, 0.5), default=0.0
    )
    test_df = select_split(predictions, "test")
    label = F.col("label")
    save_table(
        _summarize_errors(
            test_df, F.abs(predicted_return - label), F.abs(baseline - label)
        ),
        f"{target}/errors",
    )
    upcoming_df = select_split(predictions, "upcoming").select(
        "id", "target_day", "previous_close", "predicted_close"
    )
    save_table(upcoming_df, f"{target}/upcoming")
    return test_df.select(
        "id", "target_day", "previous_close", "actual_close", "predicted_close"
    )


def predict_directions(history: DataFrame, target: str) -> DataFrame:
    """Model the probability of a higher close and return the test predictions. Writes `model` and `errors`."""
    dataset = build_next_day_dataset(history).withColumn(
        "went_up", F.col("actual_close") > F.col("previous_close")
    )
    dataset = dataset.withColumn("label", F.col("went_up").cast("double"))
    train_df = select_split(dataset, "train")
    model = LinearModel(history.sparkSession, f"{target}/model")
    model.fit(LogisticRegression(family="binomial", regParam=REGULARIZATION), train_df)

    test_df = select_split(dataset, "test").withColumn(
        "up_probability", 1 / (1 + F.exp(-model.score()))
    )
    baseline = baseline_prediction(train_df, F.avg, default=0.5)
    label = F.col("label")
    save_table(
        _summarize_errors(
            test_df, (F.col("up_probability") - label) ** 2, (baseline - label) ** 2
        ),
        f"{target}/errors",
    )
    return test_df.select("id", "target_day", "went_up", "up_probability")


def _fit_huber_weights(train_df: DataFrame, huber_delta: float) -> list[float]:
    """Fit by iteratively reweighted least squares, building the normal equations in one aggregation per step."""
    inputs, weights = [F.lit(1.0), *map(F.col, FEATURES)], np.zeros(1 + len(FEATURES))
    for _ in range(MAX_IRLS_ITERATIONS):
        residual = F.col("label") - sum(
            value * weight for value, weight in zip(inputs, weights.tolist())
        )
        weighted_df = train_df.withColumn(
            "trust", huber_delta / F.greatest(F.abs(residual), F.lit(huber_delta))
        )
        moments = [
            F.avg(F.col("trust") * left * right)
            for left in inputs
            for right in (*inputs, F.col("label"))
        ]
        equations = np.nan_to_num(
            np.array(weighted_df.agg(F.array(*moments)).first()[0], float)
        ).reshape(len(inputs), -1)
        regularized_gram = equations[:, :-1] + np.diag(
            REGULARIZATION * equations.diagonal() + 1e-12
        )
        previous, weights = weights, np.linalg.solve(regularized_gram, equations[:, -1])
        if np.abs(weights - previous).max() <= CONVERGENCE_TOLERANCE:
            return weights.tolist()
    raise RuntimeError(
        f"the forecast's weights did not settle in {MAX_IRLS_ITERATIONS} steps"
    )


def _summarize_errors(
    test_df: DataFrame, model_loss: Column, baseline_loss: Column
) -> DataFrame:
    return test_df.agg(
        F.count("*").alias("tests"),
        F.avg(model_loss).alias("model_error"),
        F.avg(baseline_loss).alias("baseline_error"),
    )


def forecast_next_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each asset's predicted and actual daily closes for the last week of the history."""
    return forecast_closes(
        read_table(spark, data_dir, "quote_history"),
        target or new_work_dir(spark, "forecast"),
    )


def predict_price_direction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the predicted probability of a rise and the actual outcome per asset and day of the last week."""
    return predict_directions(
        read_table(spark, data_dir, "quote_history"),
        target or new_work_dir(spark, "direction"),
    )
