"""Features, time-based splits and linear models for next-day prediction."""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.closes import asset_day_window, daily_returns
from quoteloom.schemas import DOUBLE, single_row_df, struct_schema
from quoteloom.session import materialize
from quoteloom.sinks.tables import PublishedTable

TEST_DAYS = 7
# The daily log return at which momentum peaks. Much larger returns are more often bad quotes than trends.
MAX_ABS_RETURN = 0.15

FEATURES = ("rose", "fell", "momentum")
WEIGHTS_SCHEMA = struct_schema(intercept=DOUBLE, **dict.fromkeys(FEATURES, DOUBLE))


def build_next_day_dataset(
    history: DataFrame, peak_return: float = MAX_ABS_RETURN
) -> DataFrame:
    """Build one row per asset and `target_day`, with features from the previous two days' closes (both required).

    `part` is `test` for the seven days up to the latest close, `train` for earlier days and
    `upcoming` for the day after it, whose `actual_close` is not known yet. `momentum` tracks the last
    return and decays smoothly beyond `peak_return`, which bounds forecasts without dropping outliers.
    """
    target_day = F.date_add("report_day", 1)
    next_close = F.when(
        F.lead("report_day").over(asset_day_window()) == target_day,
        F.lead("close_price").over(asset_day_window()),
    )
    returns = materialize(
        daily_returns(history).select(
            "id",
            target_day.alias("target_day"),
            F.col("close_price").alias("previous_close"),
            next_close.alias("actual_close"),
            F.col("log_return").alias("move"),
        )
    )
    days_back = F.datediff(returns.select(F.max("target_day")).scalar(), "target_day")
    log_return = F.col("move")
    dataset = returns.withColumns(
        {
            "part": F.when(days_back == 0, "upcoming")
            .when(days_back <= TEST_DAYS, "test")
            .otherwise("train"),
            "rose": (log_return > 0).cast("double"),
            "fell": (log_return < 0).cast("double"),
            "momentum": log_return / (1 + (log_return / peak_return) ** 4 / 3),
        }
    )
    return materialize(
        dataset.where(
            log_return.isNotNull()
            & (F.isnotnull("actual_close") | (F.col("part") == "upcoming"))
        )
    )


def select_split(dataset: DataFrame, split: str) -> DataFrame:
    """Return the `train`, `test` or `upcoming` split."""
    return dataset.where(F.col("part") == split)


def baseline_prediction(
    train_df: DataFrame, agg_fn: Callable[[str], Column], default: float
) -> Column:
    """Predict `agg_fn` of `label` over the training rows whose last return has the same sign: up, down or flat."""
    prediction = F.lit(default)
    for direction, estimate in (
        train_df.groupBy(F.signum("move")).agg(agg_fn("label")).collect()
    ):
        prediction = F.when(F.signum("move") == direction, estimate).otherwise(
            prediction
        )
    return prediction


class LinearModel:
    """The weights of a linear model over `FEATURES`, stored as a one-row table that any tool can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, WEIGHTS_SCHEMA)

    def fit(self, estimator: Estimator, train_df: DataFrame) -> None:
        """Fit to the `label` column and save. With fewer than two distinct labels, all weights are 0."""
        weights = [0.0] * len(WEIGHTS_SCHEMA)
        if train_df.select(F.min("label") < F.max("label")).first()[0]:
            model = estimator.fit(
                VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
                    train_df
                )
            )
            weights = [model.intercept, *model.coefficients]
        self.save(weights)

    def save(self, weights: list[float]) -> None:
        """Save the intercept and feature weights."""
        # Round for reproducibility: the last digits depend on task completion order.
        rounded_weights = {
            name: round(float(weight), 8)
            for name, weight in zip(WEIGHTS_SCHEMA.names, weights)
        }
        self.table.replace(
            single_row_df(self.table.spark, WEIGHTS_SCHEMA, **rounded_weights)
        )

    def score(self) -> Column:
        """Return the saved model's linear predictor as a column expression."""
        weights = self.table.read().first()
        return sum(
            (F.col(name) * weights[name] for name in FEATURES), F.lit(weights.intercept)
        )
