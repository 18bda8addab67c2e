"""Tests for the ML models: holdout accuracy, absence of look-ahead leakage, and saved artifacts."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteloom.models.anomalies import score_daily_anomalies, score_unusual_market_days
from quoteloom.models.backtest import forecast_errors, trend_forecasts
from quoteloom.models.next_day import (
    forecast_closes,
    forecast_next_close,
    predict_directions,
    predict_price_direction,
)
from quoteloom.models.segments import (
    SEGMENT_FEATURES,
    cluster_assets_by_behaviour,
    segment_assets,
)
from quoteloom.sql import load_statement
from tests.builders import at, history, quote
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples


@pytest.fixture(scope="module")
def cases(sample_dir) -> pd.DataFrame:
    query = f"""
        WITH days AS ({load_statement("daily_returns")})
        SELECT today.id, today.report_day AS target_day, today.log_return AS outcome,
               sign(yesterday.log_return) AS direction,
               today.report_day > (SELECT max(report_day) FROM days) - 7 AS is_test
        FROM days today JOIN days yesterday ON yesterday.id = today.id AND yesterday.report_day = today.report_day - 1
        WHERE yesterday.log_return IS NOT NULL"""
    return connect_duckdb(sample_dir).sql(query).to_arrow_table().to_pandas()


def join_with_test_cases(predictions_df, cases: pd.DataFrame) -> pd.DataFrame:
    joined_pdf = cases[cases.is_test].merge(
        predictions_df.toPandas(), "outer", ["id", "target_day"], validate="one_to_one"
    )
    assert len(joined_pdf) >= 500 and not joined_pdf.isna().any(axis=None)
    return joined_pdf


def test_forecasts_beat_the_baseline_on_the_held_out_week(
    spark, sample_dir, target, cases
):
    test_pdf = join_with_test_cases(
        forecast_next_close(spark, sample_dir, target), cases
    )
    median_return_by_direction = (
        cases[~cases.is_test].groupby("direction").outcome.median()
    )
    model_error = np.log(test_pdf.predicted_close / test_pdf.actual_close).abs().mean()
    baseline_error = (
        (test_pdf.direction.map(median_return_by_direction) - test_pdf.outcome)
        .abs()
        .mean()
    )
    assert model_error < baseline_error
    saved_metrics = spark.read.parquet(f"{target}/errors").first()
    assert (saved_metrics.model_error, saved_metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error), rel=1e-3
    )
    upcoming_days_df = (
        spark.read.parquet(f"{target}/upcoming").select("target_day").distinct()
    )
    assert to_tuples(upcoming_days_df) == [
        (test_pdf.target_day.max() + timedelta(days=1),)
    ]


def test_direction_predictions_beat_the_baseline_on_the_held_out_week(
    spark, sample_dir, target, cases
):
    test_pdf = join_with_test_cases(
        predict_price_direction(spark, sample_dir, target), cases
    )
    train_pdf = cases[~cases.is_test]
    up_rate_by_direction = (train_pdf.outcome > 0).groupby(train_pdf.direction).mean()
    assert (test_pdf.went_up == (test_pdf.outcome > 0)).all()
    model_error = ((test_pdf.up_probability - test_pdf.went_up) ** 2).mean()
    baseline_error = (
        (test_pdf.direction.map(up_rate_by_direction) - test_pdf.went_up) ** 2
    ).mean()
    assert model_error < baseline_error
    saved_metrics = spark.read.parquet(f"{target}/errors").first()
    assert (saved_metrics.model_error, saved_metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def generate_random_walk_quotes(assets: int, days: int) -> list[dict]:
    rng, quotes = Random(0), []
    for asset in range(assets):
        price = 10.0
        for day in range(days):
            price *= math.exp(rng.gauss(0, 0.05))
            market_fields = {
                "market_cap": price * 1e6,
                "total_volume": rng.lognormvariate(10, 0.2),
            }
            quotes.append(quote(f"coin-{asset}", price, at(days=day), **market_fields))
    return quotes


@pytest.mark.parametrize(
    ("job", "column"),
    [(forecast_closes, "predicted_close"), (predict_directions, "up_probability")],
)
def test_held_out_prices_do_not_leak_into_first_day_predictions(
    spark, target, job, column
):
    quotes_df = history(spark, generate_random_walk_quotes(assets=10, days=20))
    holdout_start = at(days=13)
    price = F.col("current_price")
    perturbed_df = quotes_df.withColumn(
        "current_price",
        F.when(F.col("quoted_at") >= holdout_start, price**1.1).otherwise(price),
    )
    before, after = (
        sorted(
            to_tuples(
                job(df, target)
                .where(F.col("target_day") == holdout_start.date())
                .select("id", column)
            )
        )
        for df in (quotes_df, perturbed_df.repartition(3))
    )
    assert len(before) == 10 and before == after


def test_predicts_no_change_without_training_data(spark, target):
    quotes_df = history(
        spark,
        [quote("a", price, at(days=day)) for day, price in enumerate([1.0, 2.0, 3.0])],
    )
    assert forecast_closes(quotes_df, f"{target}/close").first().predicted_close == 2.0
    assert (
        predict_directions(quotes_df, f"{target}/direction").first().up_probability
        == 0.5
    )


def test_constant_growth_is_forecast_exactly_across_gaps(spark):
    forecasts_df = trend_forecasts(
        history(
            spark,
            [quote("a", 1.1**day, at(days=day)) for day in (0, 1, 2, 5, 9, 14, 30)],
        )
    )
    assert_same_rows(
        forecasts_df.select("training_days", "predicted_close", "daily_growth"),
        [(5, 1.1**14, 1.1)],
    )
    errors = forecast_errors(forecasts_df).first()
    assert (errors.trend_error, errors.unchanged_error) == pytest.approx(
        (0, 5 * math.log(1.1)), abs=1e-9
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_segments_have_low_inertia_and_are_deterministic(
    spark, strained, sample_dir, target
):
    segments_df = cluster_assets_by_behaviour(spark, sample_dir, target)
    expected_features = connect_duckdb(sample_dir).sql(
        """SELECT id, avg(market_cap), avg(total_volume / market_cap), max(current_price) / min(current_price)
           FROM (SELECT DISTINCT * FROM quote_history)
           WHERE isfinite(current_price + market_cap + total_volume)
             AND least(current_price, market_cap, total_volume) > 0
           GROUP BY id HAVING count(*) >= 5"""
    )
    assert_same_rows(segments_df.drop("cluster_no"), expected_features.fetchall())
    segments_pdf = segments_df.toPandas()
    log_features = np.log(segments_pdf[list(SEGMENT_FEATURES)].to_numpy())
    labels = segments_pdf.cluster_no.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    for feature in points.T:
        assert compute_inertia(points, labels) <= compute_inertia(
            points, feature.argsort().argsort() * 5 // len(points)
        )
    saved_centroids = [
        row.centre
        for row in spark.read.parquet(f"{target}/centres")
        .orderBy("cluster_no")
        .collect()
    ]
    assert np.allclose(saved_centroids, centroids, atol=0.02)
    assert_same_rows(
        cluster_assets_by_behaviour(strained, sample_dir), to_tuples(segments_df)
    )


@pytest.mark.parametrize(
    ("caps", "segments"), [([1, 1, 1, 1.001, 1.002, 1.003, 1e9], 5), ([3, 3], 1)]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, target, caps, segments
):
    quotes = [
        quote(f"coin-{n}", 1.0, market_cap=float(cap), total_volume=cap / 8)
        for n, cap in enumerate(caps)
    ]
    assets = segment_assets(history(spark, quotes * 5), target).collect()
    assert {row.cluster_no for row in assets} == set(range(segments))


def test_evenly_spaced_assets_form_equal_sized_segments(spark, target):
    quotes = [
        quote(f"coin-{n:02}", 1.0, market_cap=2.0**n, total_volume=2.0**n)
        for n in range(40)
    ]
    assets = segment_assets(history(spark, quotes * 5), target).orderBy("id").collect()
    assert [row.cluster_no for row in assets] == [n // 8 for n in range(40)]


def test_small_price_only_move_scores_higher_than_large_correlated_move(spark, target):
    quotes = generate_random_walk_quotes(assets=30, days=20)
    quotes[19]["current_price"] *= 1.03
    quotes[39] |= {
        column: quotes[38][column] * 1.1
        for column in ("current_price", "market_cap", "total_volume")
    }
    quotes[59]["total_volume"] *= 30
    scores_df = score_daily_anomalies(history(spark, quotes), target)
    last_day_scores = {
        row.id: row
        for row in scores_df.where(F.col("report_day") == at(days=19).date()).collect()
    }
    assert [row.id for row in scores_df.orderBy(F.desc("score")).take(2)] == [
        "coin-0",
        "coin-2",
    ]
    assert [last_day_scores[f"coin-{n}"].unusual for n in range(3)] == [
        True,
        False,
        True,
    ]
    assert last_day_scores["coin-2"].least_expected == "volume_change"


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    scores_pdf = score_unusual_market_days(spark, sample_dir).toPandas()
    assert (
        np.isfinite(scores_pdf.score).all()
        and not scores_pdf.duplicated(["id", "report_day"]).any()
    )
    assert 0 < scores_pdf.unusual.mean() < 0.05


def test_training_outlier_affects_the_fit_by_sign_but_not_magnitude(spark, tmp_path):
    predicted_returns = []
    for i, factor in enumerate([1e-3, 1e3, 1e6]):
        outlier_quotes = [
            quote("wild", price, at(days=day))
            for day, price in enumerate([1.0, 1.1, 1.1 * factor])
        ]
        forecast_closes(
            history(spark, [*generate_random_walk_quotes(3, 16), *outlier_quotes]),
            str(tmp_path / str(i)),
        )
        model = spark.read.parquet(str(tmp_path / str(i) / "model")).first()
        predicted_returns.append(model.intercept + model.rose + 0.09 * model.momentum)
    assert (
        predicted_returns[0]
        < predicted_returns[1]
        == pytest.approx(predicted_returns[2], abs=1e-3)
    )
    assert predicted_returns[2] < 0.1
