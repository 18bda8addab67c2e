"""Daily anomaly detection based on the joint movement of an asset's price, market cap and volume.

Each observation holds the three day-over-day log changes and is scored by its Mahalanobis distance
from the mean. Even a small price change scores high if the market cap does not change with it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import all_positive
from quoteloom.functions.times import utc_day
from quoteloom.operators.closes import previous_day_value
from quoteloom.operators.keyed import latest_by_key
from quoteloom.schemas import AMOUNT_FIELDS, QUOTE_ORDER
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

CHANGES = dict(zip(("price_change", "cap_change", "volume_change"), AMOUNT_FIELDS))
# Exceeded by 0.1% of normally distributed observations (chi-squared with 3 degrees of freedom).
ANOMALY_THRESHOLD = 16.27**0.5
# Outliers inflate the initial covariance and mask each other, so the model is refitted without them.
REFITS = 2
# Added to every variance, so that a mismatch well below 0.1% is treated as rounding noise in the source.
NOISE_VARIANCE = 1e-6


@dataclass(frozen=True)
class UsualDay:
    """The mean vector and precision (inverse covariance) matrix of daily changes."""

    mean: list[float]
    precision: list[list[float]]

    @classmethod
    def from_moments(cls, moments: DataFrame) -> "UsualDay":
        mean, covariance = (
            np.nan_to_num(np.array(moment, dtype=float)) for moment in moments.first()
        )
        return cls(
            mean.tolist(),
            np.linalg.inv(covariance + NOISE_VARIANCE * np.eye(len(mean))).tolist(),
        )

    def score(self) -> Column:
        squared_distance = sum(
            offset * weighted_offset
            for offset, weighted_offset in zip(self._offsets(), self._pulls())
        )
        return F.sqrt(F.greatest(squared_distance, F.lit(0.0)))

    def least_expected(self) -> Column:
        """Return the name of the change with the largest absolute standardized residual, given the other two."""
        residuals = [
            F.struct(
                (F.abs(weighted_offset) / self.precision[axis][axis] ** 0.5).alias(
                    "size"
                ),
                F.lit(name).alias("name"),
            )
            for axis, (name, weighted_offset) in enumerate(zip(CHANGES, self._pulls()))
        ]
        return F.greatest(*residuals)["name"]

    def _offsets(self) -> list[Column]:
        return [F.col(name) - mean for name, mean in zip(CHANGES, self.mean)]

    def _pulls(self) -> list[Column]:
        return [
            sum(offset * weight for offset, weight in zip(self._offsets(), row))
            for row in self.precision
        ]


def daily_changes(history: DataFrame) -> DataFrame:
    """Compute the log change of each amount between an asset's last complete quotes on consecutive days."""
    complete_quotes = history.where(all_positive(*AMOUNT_FIELDS))
    quotes = complete_quotes.select(
        "id", utc_day("quoted_at").alias("report_day"), *QUOTE_ORDER, *AMOUNT_FIELDS
    )
    changes = [
        F.log(F.col(amount) / previous_day_value(amount)).alias(name)
        for name, amount in CHANGES.items()
    ]
    return (
        latest_by_key(quotes, ["id", "report_day"])
        .select("id", "report_day", *changes)
        .dropna()
    )


def score_daily_anomalies(history: DataFrame, target: str) -> DataFrame:
    """Return each asset's daily changes with `score`, `unusual` and `least_expected`. Writes the `model` table."""
    changes = materialize(daily_changes(history))
    inliers = changes
    for _ in range(REFITS):
        inliers = changes.where(
            UsualDay.from_moments(_compute_moments(inliers)).score()
            <= ANOMALY_THRESHOLD
        )
    model = UsualDay.from_moments(
        save_table(_compute_moments(inliers), f"{target}/model")
    )
    return (
        changes.withColumn("score", model.score())
        .withColumn("unusual", F.col("score") > ANOMALY_THRESHOLD)
        .withColumn("least_expected", model.least_expected())
    )


def _compute_moments(changes: DataFrame) -> DataFrame:
    covariance = F.array(
        *[F.array(*[F.covar_pop(row, column) for column in CHANGES]) for row in CHANGES]
    )
    return changes.agg(
        F.array(*map(F.avg, CHANGES)).alias("mean"), covariance.alias("covariance")
    )


def score_unusual_market_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score each asset's daily changes by their deviation from the market's typical joint movement."""
    return score_daily_anomalies(
        read_table(spark, data_dir, "quote_history"),
        target or new_work_dir(spark, "unusual-days"),
    )
