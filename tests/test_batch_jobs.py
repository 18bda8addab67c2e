"""Tests for batch job side outputs, idempotency and parameters."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quoteloom.plans.history.backfill import backfill, open_history
from quoteloom.plans.history.repair import repair_escaped_names
from quoteloom.plans.history.report_model import ReportModel, export_report_model
from quoteloom.plans.history.sampling import (
    sample_history_for_analysis,
    stratified_sample,
)
from quoteloom.plans.prices.correlations import comoving_groups, return_correlations
from quoteloom.plans.prices.statistics import price_statistics, detect_spikes
from quoteloom.plans.state.from_history import freshness
from quoteloom.plans.state.merging import merge_quotes_into_state
from quoteloom.schemas import QUOTE_FIELDS
from quoteloom.sources.datasets import read_table
from quoteloom.sql import load_statement
from tests.builders import at, history, prices, quote, state
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples


def test_backfill_preserves_existing_files_and_is_idempotent(spark, target):
    table = open_history(
        target, history(spark, [quote("a", 1.0), quote("a", 2.0, at(days=1))])
    )
    existing_files = set(Path(target).rglob("*.parquet"))
    incoming = history(
        spark,
        [quote("a", 9.0, at(days=5)), quote(None, 9.0, quote_id=7), quote("b", 3.0)],
    )
    first_day = at().date()
    second_day = at(days=1).date()
    assert_same_rows(
        backfill(table, incoming), [(first_day, 1, 1, 2, 2), (second_day, 1, 0, 1, 1)]
    )
    assert_same_rows(
        backfill(table, incoming), [(first_day, 2, 0, 2, 2), (second_day, 1, 0, 1, 1)]
    )
    assert {
        path.parts[-3] for path in existing_files ^ set(Path(target).rglob("*.parquet"))
    } == {f"quote_day={first_day}"}


def test_merge_quotes_into_state_is_idempotent(spark, awkward_dir, target):
    first_run = merge_quotes_into_state(spark, awkward_dir, target)
    second_run = merge_quotes_into_state(spark, awkward_dir, target)
    assert_same_rows(
        second_run.select(*QUOTE_FIELDS), to_tuples(first_run.select(*QUOTE_FIELDS))
    )
    assert {row.outcome for row in second_run.collect()} == {"kept", "unchanged"}


def test_repair_changes_only_reported_names(spark, awkward_dir, target):
    repairs = {
        row.quote_id: row.new_name
        for row in repair_escaped_names(spark, awkward_dir, target).collect()
    }
    original = read_table(spark, awkward_dir, "quote_history")
    expected = [
        row | {"name": repairs.get(row["quote_id"], row["name"])}
        for row in original.toArrow().to_pylist()
    ]
    assert_same_rows(
        spark.read.parquet(target).select(original.columns),
        [tuple(row.values()) for row in expected],
    )


def test_time_range_spike_factor_and_as_of_time_are_configurable(spark):
    hourly_prices = [0.5, 0.1, 0.1, 0.1, 0.13]
    quotes = history(
        spark,
        [quote("a", price, at(hours=hour)) for hour, price in enumerate(hourly_prices)],
    )
    assert_same_rows(
        price_statistics(quotes, at(hours=1), at(hours=4)),
        [("a", 3, 3, 0.1, 0.0, 0.1, 0.1, 0.1)],
    )
    assert prices(detect_spikes(quotes, factor=1.2)) == [("a", 0.13), ("a", 0.5)]
    freshness_df = freshness(quotes, as_of=at(hours=4, seconds=120.9))
    assert to_tuples(freshness_df.select("age_seconds", "stale")) == [(120, False)]


def test_groups_only_positively_correlated_assets(spark):
    closes = [1.0, 2.0, 1.5, 3.0, 2.0, 2.5, 1.0, 4.0, 3.0, 3.5, 2.0]
    series_by_id = {
        "a": closes,
        "b": [c**2 for c in closes],
        "inverse": [1 / c for c in closes],
        "flat": [1.0] * len(closes),
    }
    quotes = history(
        spark,
        [
            quote(id_, p, at(days=day))
            for id_, series in series_by_id.items()
            for day, p in enumerate(series)
        ],
    )
    market = state(spark, **dict.fromkeys(series_by_id, 1.0))
    correlations_with_a = (
        return_correlations(quotes, market)
        .where("id_a = 'a'")
        .select("id_b", "correlation")
    )
    assert_same_rows(
        correlations_with_a, [("b", 1.0), ("inverse", -1.0), ("flat", None)]
    )
    groups = comoving_groups(quotes, market)
    assert_same_rows(
        groups,
        [("a", "a", 2), ("b", "a", 2), ("flat", "flat", 1), ("inverse", "inverse", 1)],
    )


def test_sample_sizes_and_weights_are_correct_regardless_of_partitioning(
    spark, awkward_dir
):
    sample = sample_history_for_analysis(spark, awkward_dir)
    group_sizes_query = "SELECT id, quoted_at::DATE, count(DISTINCT quote_id) FROM quote_history GROUP BY ALL"
    groups = connect_duckdb(awkward_dir).sql(group_sizes_query).fetchall()
    expected = [
        (asset, day, draw + 1, n, n / min(n, 5))
        for asset, day, n in groups
        for draw in range(min(n, 5))
    ]
    assert_same_rows(
        sample.select("id", "quote_day", "draw_no", "group_rows", "weight"), expected
    )
    repartitioned = (
        read_table(spark, awkward_dir, "quote_history").distinct().repartition(5)
    )
    assert_same_rows(
        stratified_sample(repartitioned, size=5, seed=0), to_tuples(sample)
    )
    assert (
        not stratified_sample(repartitioned, size=5, seed=1).exceptAll(sample).isEmpty()
    )


def test_sampling_is_uniform_within_groups_despite_duplicates(spark):
    quotes = history(
        spark,
        [
            quote(f"coin-{asset}", float(price))
            for asset in range(2000)
            for price in range(10)
        ],
    )
    with_duplicates = quotes.union(quotes.where("current_price = 0"))
    draws = Counter(
        row.current_price
        for row in stratified_sample(with_duplicates, size=3, seed=0).collect()
    )
    assert len(draws) == 10 and all(520 < count < 680 for count in draws.values())


def test_daily_facts_match_daily_candles(spark, awkward_dir):
    columns = ["id", "open_price", "low_price", "high_price", "close_price"]
    candles = (
        connect_duckdb(awkward_dir)
        .sql(load_statement("price_trend_candles"))
        .filter("grain = 'day'")
    )
    expected = candles.project(f"bucket_start::DATE, {', '.join(columns)}").fetchall()
    facts = export_report_model(spark, awkward_dir).dropna(subset="close_price")
    assert_same_rows(facts.select("report_day", *columns), expected)


def test_report_model_rebuilds_only_changed_days(spark, target):
    quotes = [
        quote("a", 1.0, name="Old"),
        quote("a", 2.0, at(days=2)),
        quote("b", 3.0, at(days=3)),
    ]
    market = state(spark, a=1.0, unquoted=1.0)
    model = ReportModel(spark, target)
    assert model.refresh(history(spark, quotes), market) == [
        at(days=day).date() for day in (0, 2, 3)
    ]
    assert model.refresh(history(spark, quotes), market) == []
    with_late_quote = history(
        spark, [*quotes[:2], quote("a", 5.0, at(hours=1), quote_id=9)]
    )
    assert model.refresh(with_late_quote, market) == [at().date(), at(days=3).date()]
    assert_same_rows(
        model.joined().select("id", "weekday", "close_price"),
        [("a", 1, 5.0), ("a", 3, 2.0)],
    )
    assets = model.assets.read().select("id", "name", "first_day")
    assert_same_rows(assets, [("a", "Old", at().date()), ("unquoted", None, None)])
    assert model.calendar.read().agg(F.count("*"), F.count("source_rows")).first() == (
        3,
        2,
    )
