"""Tests comparing the skew-handling operators with simple single-node reference implementations."""

import math
import statistics
from itertools import groupby
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.operators.anchors import find_anchor_moves, final_anchors
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from quoteloom.operators.keyed import first_by_key, latest_by_key
from quoteloom.operators.medians import exact_medians
from quoteloom.operators.ranking import GROUP_LIMIT_SETTING, top_n_per_group
from quoteloom.operators.series import (
    MAX_BOUNDARIES,
    SLICE,
    SLICE_ROWS_SETTING,
    SlicedSeries,
    agg_preceding,
    agg_following,
    agg_overall,
)
from quoteloom.operators.smoothing import add_exponential_smoothing
from quoteloom.operators.stretches import consecutive_runs
from quoteloom.schemas import BIGINT, DOUBLE, STRING, struct_schema
from tests.builders import at, frame, history, prices, quote
from tests.comparison import assert_same_rows, to_tuples
from tests.sessions import create_session

POINT_SCHEMA = struct_schema(key=STRING, step=BIGINT, value=DOUBLE)


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_skewed_points(values: list) -> list[dict]:
    rng = Random(0)
    keys = ["hot"] * 20 + [None, "", *"abcdefghijklmnopqr"]
    return [
        {"key": rng.choice(keys), "step": step, "value": rng.choice(values)}
        for step in range(400)
    ]


def group_by_key(points: list[dict]) -> dict[str, list[dict]]:
    return {
        key: [point for point in points if point["key"] == key]
        for key in {point["key"] for point in points}
    }


@pytest.mark.parametrize(
    ("group_limit", "sign_of_first_cut"), [(1000, "WindowGroupLimit"), (5, "xxhash64")]
)
def test_top_n_prunes_rows_before_the_final_shuffle_for_any_n(
    spark, group_limit, sign_of_first_cut
):
    points = generate_skewed_points([1.0, 2.0, -7.0])
    df = frame(
        create_session(spark, {GROUP_LIMIT_SETTING: str(group_limit)}),
        POINT_SCHEMA,
        points,
    ).repartition(3)
    top_n_df = top_n_per_group(
        df, ["key"], ["value", "step"], 12, place="place", spread_by="step"
    )
    expected = [
        (*point.values(), rank)
        for series in group_by_key(points).values()
        for rank, point in enumerate(
            sorted(series, key=lambda point: (point["value"], point["step"]))[:12], 1
        )
    ]
    assert_same_rows(top_n_df, expected)
    assert (
        sign_of_first_cut in top_n_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_wide_keys_use_fewer_slice_boundaries_with_the_same_result(
    strained, monkeypatch
):
    monkeypatch.setattr("quoteloom.operators.series.MOST_CUT_BYTES", 10_000)
    df = frame(
        strained,
        POINT_SCHEMA,
        [{"key": "k" * 1000, "step": step, "value": 1.0} for step in range(400)],
    )
    series = SlicedSeries(["key"], ["step"], like=df)
    assert 1 < series.slices(df).select(SLICE).distinct().count() <= 10
    running_sum_df = series.scan(df, ahead=agg_preceding("sum", "value"))
    assert_same_rows(
        running_sum_df.select("step", "ahead"),
        [(step, float(step)) for step in range(400)],
    )


def test_scan_matches_an_unsliced_window(session):
    points = generate_skewed_points([None] * 8 + [1.0, 2.0, -7.0, 40.0])
    df = frame(session, POINT_SCHEMA, points)
    result_df = SlicedSeries(["key"], ["step"], like=df).scan(
        df,
        lag=agg_preceding("last", "value"),
        peak=agg_preceding("max", "value"),
        rest=agg_following("sum", "value"),
        dip=agg_following("min", "value"),
        total=agg_overall("sum", "value"),
    )
    expected = []
    for series in group_by_key(points).values():
        for index, point in enumerate(series):
            preceding = [
                other["value"] for other in series[:index] if other["value"] is not None
            ]
            following = [
                other["value"]
                for other in series[index + 1 :]
                if other["value"] is not None
            ]
            total = float(sum(other["value"] or 0 for other in series))
            lag = preceding[-1] if preceding else None
            aggregates = (
                lag,
                max(preceding, default=None),
                float(sum(following)),
                min(following, default=None),
                total,
            )
            expected.append((*point.values(), *aggregates))
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_even_when_all_timestamps_are_equal(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(90_000).select(key.alias("key"), F.lit(at()).alias("time"), "id")
    slice_counts_df = (
        SlicedSeries(["key"], ["time", "id"], like=df)
        .slices(df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 90_000 / 16


def test_slice_boundaries_are_computed_in_one_job_on_large_input(spark):
    df = spark.range(2_000_000).select(
        F.lit("hot").alias("key"), F.col("id").alias("step")
    )
    spark.sparkContext.setJobGroup("placing cuts", "")
    series = SlicedSeries(["key"], ["step"], like=df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert series.slices(df).agg(F.max(SLICE)).first()[0] == 128
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("placing cuts")) == 1
    )


def test_query_planning_succeeds_with_max_slice_boundaries(spark):
    df = (
        create_session(spark, {SLICE_ROWS_SETTING: "2"})
        .range(MAX_BOUNDARIES)
        .withColumn("key", F.col("id") % 2)
    )
    result_df = SlicedSeries(["key"], ["id"], like=df).scan(
        df, previous=agg_preceding("max", "id")
    )
    assert (
        result_df.where(F.col("previous") == F.col("id") - 2).count()
        == MAX_BOUNDARIES - 2
    )


@pytest.mark.parametrize(
    "values", [[1.0] * 30 + [2.0], [1.0, None, math.nan]], ids=["long", "short"]
)
def test_consecutive_runs_continue_across_slices(session, values):
    points = generate_skewed_points(values)
    df = frame(session, POINT_SCHEMA, points).withColumn("weight", F.col("step"))
    runs_df = consecutive_runs(
        df, SlicedSeries(["key"], ["step"], like=df), same=["value"], sums=["weight"]
    )
    expected = []
    for key, series in group_by_key(points).items():
        runs = [
            list(run) for _, run in groupby(series, lambda point: str(point["value"]))
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            steps = [point["step"] for point in run]
            next_step = next_run and next_run[0]["step"]
            expected.append(
                (
                    key,
                    run[0]["value"],
                    steps[0],
                    steps[-1],
                    next_step,
                    len(run),
                    sum(steps),
                )
            )
    flattened_df = runs_df.select(
        "key", "value", "first.step", "last.step", "next.step", "row_count", "weight"
    )
    assert_same_rows(flattened_df, expected)


def test_medians_are_exact(session):
    points = generate_skewed_points([None, 0.0, 0.0, *[n / 7 for n in range(-40, 40)]])
    expected = []
    for key, series in group_by_key(points).items():
        values = [point["value"] for point in series if point["value"] is not None]
        expected.append((key, statistics.median(values), len(values)))
    assert_same_rows(
        exact_medians(frame(session, POINT_SCHEMA, points), ["key"], "value"), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_a_plain_join(session, how):
    df = frame(session, POINT_SCHEMA, generate_skewed_points([1.0]))
    labels = [{"key": key, "label": key * 2} for key in ["hot", "", *"acegikz"]]
    lookup_df = frame(session, struct_schema(key=STRING, label=STRING), labels)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


def test_broadcast_threshold_is_based_on_bytes_not_rows(spark):
    limited_session = create_session(spark, {BROADCAST_BYTES_SETTING: "1000"})
    assert fits_broadcast(limited_session.range(10))
    assert not fits_broadcast(
        limited_session.range(1).withColumn("text", F.repeat(F.lit("x"), 1000))
    )
    assert not fits_broadcast(
        limited_session.range(1).withColumn(
            "numbers", F.sequence(F.lit(0), F.lit(1000))
        )
    )


def test_connected_components_handles_long_chains(spark):
    ids = [f"{number:03}" for number in Random(0).sample(range(100), 100)]
    chains = [ids[:70], ids[70:99], ids[99:]]
    edges = [
        {"id_a": a, "id_b": b}
        for chain in chains
        for a, b in zip(chain, chain[1:] + chain[-1:])
    ]
    components_df = connected_components(
        frame(spark, struct_schema(id=STRING), [{"id": asset} for asset in ids]),
        frame(spark, struct_schema(id_a=STRING, id_b=STRING), edges + edges),
    )
    assert_same_rows(
        components_df,
        [(asset, min(chain), len(chain)) for chain in chains for asset in chain],
    )


def compute_anchor_changes(
    series: list[float], anchor: float | None
) -> tuple[list[tuple[int, float | None]], float | None]:
    """Return (index, previous anchor) for each anchor move at a 5% threshold, along with the final anchor."""
    moves = []
    for index, price in enumerate(series):
        if anchor is None or abs(price / anchor - 1) >= 0.05:
            moves.append((index, anchor))
            anchor = price
    return moves, anchor


@given(
    series=st.lists(st.integers(80, 125).map(float), max_size=60),
    anchor=st.integers(70, 140).map(float),
)
def test_running_extrema_determine_final_anchor_for_any_initial_anchor(series, anchor):
    candidates = (
        final_anchor
        for index, final_anchor in final_anchors(series, 0.05)
        if abs(series[index] / anchor - 1) >= 0.05
    )
    assert next(candidates, anchor) == compute_anchor_changes(series, anchor)[1]


@pytest.mark.parametrize("stored", [None, 103.0])
def test_anchor_moves_match_a_sequential_scan(session, stored):
    rng, series = Random(0), [100.0]
    for _ in range(400):
        series.append(series[-1] * math.exp(rng.gauss(0, 0.015)))
    quotes_df = select_priced_quotes(
        history(session, [quote("hot", price) for price in series])
    )
    moves_df = find_anchor_moves(
        quotes_df.withColumn("anchor_price", F.lit(stored).cast("double")), 0.05
    )
    assert_same_rows(
        moves_df.select("quote_id", "anchor_price"),
        compute_anchor_changes(series, stored)[0],
    )


@pytest.mark.parametrize("growth", [1.001, 0.999])
def test_anchor_moves_are_correct_across_slices_for_monotonic_prices(strained, growth):
    series = [100 * growth**step for step in range(400)]
    quotes_df = select_priced_quotes(
        history(strained, [quote("hot", price) for price in series])
    )
    moves_df = find_anchor_moves(
        quotes_df.withColumn("anchor_price", F.lit(None).cast("double")), 0.05
    )
    assert_same_rows(
        moves_df.select("quote_id", "anchor_price"),
        compute_anchor_changes(series, None)[0],
    )


def test_smoothing_continues_across_arrow_batches(session):
    points = generate_skewed_points([1.0, 5.0, 80.0])
    expected = []
    for series in group_by_key(points).values():
        ema = series[0]["value"]
        for point in series:
            ema = 0.3 * point["value"] + 0.7 * ema
            expected.append((*point.values(), ema, point["value"]))
    df = frame(session, POINT_SCHEMA, points)
    assert_same_rows(
        add_exponential_smoothing(
            df, "key", "step", "value", {"slow": 0.3, "same": 1.0}
        ),
        expected,
    )
    with pytest.raises(ValueError, match="weights"):
        add_exponential_smoothing(df, "key", "step", "value", {"never": 0.0})


def test_deduplication_by_key_keeps_whole_rows(spark):
    tied_quotes = [quote("a", 2.0, at(hours=1)), quote("a", None, at(hours=1))]
    df = history(spark, [*tied_quotes, quote("a", 1.0), quote("A", 9.0)])
    assert prices(latest_by_key(df)) == [("A", 9.0), ("a", None)]
    assert (
        prices(first_by_key(df))
        == prices(first_by_key(first_by_key(df)))
        == [("A", 9.0), ("a", 1.0)]
    )
