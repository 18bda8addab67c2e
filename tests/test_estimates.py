"""Tests comparing approximate quantiles and distinct counts with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from quoteloom.plans.estimates.distinct import (
    approx_distinct_assets,
    daily_sketches,
    period_estimates,
)
from quoteloom.plans.estimates.quantiles import (
    DELAY_QUANTILES,
    PRICE_QUANTILES,
    approx_price_quantiles,
    approx_processing_delay,
    price_quantiles,
)
from quoteloom.schemas import STORED_QUOTE, conform_to_schema
from tests.builders import at
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles_within_tolerance(
    row, quantiles: dict[str, float], values: list[float], tolerance: float
) -> None:
    for name, probability in quantiles.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        rank_tolerance = tolerance * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT id, list_sort(list(current_price)) FROM quote_history WHERE isfinite(current_price)"
    prices_by_id = dict(connect_duckdb(data_dir).sql(f"{query} GROUP BY id").fetchall())
    rows = approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(prices_by_id)
    for row in rows:
        values = prices_by_id[row.id]
        assert (row.prices, row.min_price, row.max_price) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quantiles_within_tolerance(row, PRICE_QUANTILES, values, 0.01)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays_expr = (
        "list_sort(list((epoch_us(processed_at) - epoch_us(quoted_at)) / 1e6))"
    )
    delays_by_day = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT processed_at::DATE, {delays_expr} FROM quote_history GROUP BY 1")
        .fetchall()
    )
    rows = approx_processing_delay(spark, data_dir).collect()
    assert len(rows) == len(delays_by_day)
    for row in rows:
        values = delays_by_day[row.processed_day]
        assert (row.quote_rows, row.negative_delays, row.max_delay) == (
            len(values),
            bisect_left(values, 0),
            values[-1],
        )
        assert_quantiles_within_tolerance(row, DELAY_QUANTILES, values, 0.002)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT grain, date_trunc(grain, quoted_at)::DATE, count(*), count(DISTINCT id),
                  count(DISTINCT (id, symbol, name, current_price, market_cap, total_volume))
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM quote_history) GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(to_tuples(approx_distinct_assets(spark, data_dir)))
    for estimated, exact in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    prices_df = spark.range(200_000).select(
        F.col("id").alias("current_price"), F.lit(at()).alias("quoted_at")
    )
    quotes = conform_to_schema(prices_df.withColumn("id", F.lit("")), STORED_QUOTE)
    estimates = to_tuples(
        period_estimates(daily_sketches(quotes)).select("assets", "distinct_quotes")
    )
    assert estimates == [(1, pytest.approx(200_000, rel=0.03))] * 3
    estimates_with_duplicates = period_estimates(
        daily_sketches(quotes.union(quotes.limit(5000)).repartition(3))
    )
    assert_same_rows(
        estimates_with_duplicates.select("assets", "distinct_quotes"), estimates
    )
    assert_quantiles_within_tolerance(
        price_quantiles(quotes).first(), PRICE_QUANTILES, list(range(200_000)), 0.01
    )
