"""Track an anchor price per asset, reset to a quote's price whenever the relative change reaches a threshold.

Each step depends on the previous one, so a naive scan would put all quotes of a hot asset in one task.
However, after the anchor first moves within a slice of the series, the rest of that slice is independent
of the starting anchor, and only a record (a new running high or low) can trigger that first move.
Three passes therefore give the exact result:

1. For each slice in parallel, compute the final anchor that follows from each of its records.
2. For each asset, scan the slices in order, binary searching those records to find each starting anchor.
3. For each slice in parallel, scan its quotes from that starting anchor.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.operators.series import IS_BOUNDARY, SLICE, SlicedSeries
from quoteloom.schemas import DOUBLE, INT, QUOTE_ORDER, STRING, struct_schema

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A single task scans this many quotes in less time than the two extra passes take to start.
MIN_SLICE_ROWS = 20_000

_SLICE_START_SCHEMA = struct_schema(id=STRING, **{SLICE: INT}, anchor_price=DOUBLE)
# Each array holds the prices of a slice's running highs or lows, then their indices, then their final anchors.
_SLICE_SUMMARY_SCHEMA = struct_schema(
    _SLICE_START_SCHEMA, highs=ArrayType(DOUBLE), lows=ArrayType(DOUBLE)
)


def find_anchor_moves(quotes: DataFrame, threshold: float) -> DataFrame:
    """Return the quotes that move their asset's anchor, with the previous anchor as `anchor_price`.

    `quotes` must be deduplicated priced quotes, with the asset's current anchor as `anchor_price`. If
    that is null, the first quote initializes the anchor and is returned with a null `anchor_price`.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be above 0")
    series = SlicedSeries(
        ["id"], QUOTE_ORDER, like=quotes, smallest_slice=MIN_SLICE_ROWS
    )
    sliced = series.slices(quotes)
    if series.is_sliced:
        start_anchors = _starting_anchors(sliced.where(IS_BOUNDARY), threshold).toDF(
            "id", SLICE, "start"
        )
        sliced = sliced.join(
            F.broadcast(start_anchors), ["id", SLICE], "left"
        )  # One row per slice of a sliced asset.
        sliced = sliced.withColumn("anchor_price", F.coalesce("start", "anchor_price"))
    partitioned = sliced.select(*quotes.columns, SLICE).repartition("id", SLICE)
    sorted_quotes = partitioned.sortWithinPartitions("id", SLICE, *QUOTE_ORDER)
    return sorted_quotes.mapInArrow(
        partial(_scan_quotes, threshold=threshold), partitioned.schema
    ).drop(SLICE)


def _starting_anchors(sliced: DataFrame, threshold: float) -> DataFrame:
    def summarize_slice(quotes: pa.Table) -> pa.Table:
        prices = quotes.sort_by([(name, "ascending") for name in QUOTE_ORDER])[
            "current_price"
        ].to_pylist()
        extrema = final_anchors(prices, threshold)
        summary = quotes.select(["id", SLICE, "anchor_price"]).slice(0, 1)
        for side, sign in (("highs", 1), ("lows", -1)):
            entries = [
                (prices[idx], idx, anchor)
                for idx, anchor in extrema
                if sign * prices[idx] >= sign * prices[0]
            ]
            summary = summary.append_column(
                side,
                pa.array([sum(map(list, zip(*entries)), [])], pa.list_(pa.float64())),
            )
        return summary

    by_slice = sliced.select(
        *_SLICE_START_SCHEMA.names, "current_price", *QUOTE_ORDER
    ).groupBy("id", SLICE)
    summaries = (
        by_slice.applyInArrow(summarize_slice, _SLICE_SUMMARY_SCHEMA)
        .repartition("id")
        .sortWithinPartitions("id", SLICE)
    )
    return summaries.mapInArrow(
        partial(_scan_slices, threshold=threshold), _SLICE_START_SCHEMA
    )


def should_move_anchor(price: float, anchor: float | None, threshold: float) -> bool:
    """Return whether a quote at `price` becomes the new anchor."""
    return anchor is None or abs(price / anchor - 1) >= threshold


def final_anchors(prices: Sequence[float], threshold: float) -> list[tuple[int, float]]:
    """Return (index, final anchor) for each new running high or low, assuming the anchor moves to that price."""
    end_anchors = list(prices)
    # Monotonic stacks for the reverse scan: indices of later running highs and lows, from most extreme to nearest.
    highs: list[int] = []
    lows: list[int] = []
    for idx in reversed(range(len(prices))):
        anchor = prices[idx]
        num_above = bisect_left(
            highs,
            True,
            key=lambda later_idx: prices[later_idx] / anchor - 1 < threshold,
        )
        num_below = bisect_left(
            lows,
            True,
            key=lambda later_idx: prices[later_idx] / anchor - 1 > -threshold,
        )
        next_moves = [
            stack[count - 1]
            for stack, count in ((highs, num_above), (lows, num_below))
            if count
        ]
        if next_moves:
            end_anchors[idx] = end_anchors[min(next_moves)]
        while highs and prices[highs[-1]] <= anchor:
            highs.pop()
        while lows and prices[lows[-1]] >= anchor:
            lows.pop()
        highs.append(idx)
        lows.append(idx)
    return [(idx, end_anchors[idx]) for idx in sorted({*highs, *lows})]


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def _take_with_anchors(
    batch: pa.RecordBatch, anchors: dict[int, float | None]
) -> pa.RecordBatch:
    """Select the rows indexed by the keys of `anchors`, setting `anchor_price` to the corresponding values."""
    rows = batch.take(pa.array(anchors.keys(), pa.int64()))
    column_idx = rows.schema.get_field_index("anchor_price")
    return rows.set_column(
        column_idx, "anchor_price", pa.array(anchors.values(), pa.float64())
    )


def _scan_slices(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    current_asset = anchor = None
    for batch in batches:
        start_anchors = {}
        for row_idx, (asset, stored_anchor) in enumerate(
            _iter_rows(batch, "id", "anchor_price")
        ):
            if asset != current_asset:
                current_asset, anchor = asset, stored_anchor
            start_anchors[row_idx] = anchor
            extrema = (
                batch[side][row_idx].values.to_numpy().reshape(3, -1)
                for side in ("highs", "lows")
            )
            anchor = _anchor_after_slice(anchor, *extrema, threshold)
        yield _take_with_anchors(
            batch.select(["id", SLICE, "anchor_price"]), start_anchors
        )


def _anchor_after_slice(
    anchor: float | None, highs: np.ndarray, lows: np.ndarray, threshold: float
) -> float:
    """Return a slice's final anchor, determined by the earliest running high or low that reaches the threshold."""
    if anchor is None:
        return float(highs[2, 0])
    high_idx = bisect_left(
        highs[0], True, key=lambda price: price / anchor - 1 >= threshold
    )
    low_idx = bisect_left(
        lows[0], True, key=lambda price: price / anchor - 1 <= -threshold
    )
    first_moves = [
        tuple(side[1:, idx])
        for side, idx in ((highs, high_idx), (lows, low_idx))
        if idx < side.shape[1]
    ]
    return float(min(first_moves)[1]) if first_moves else anchor


def _scan_quotes(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    current_key = anchor = None
    for batch in batches:
        previous_anchors = {}
        quotes = _iter_rows(batch, "id", SLICE, "anchor_price", "current_price")
        for row_idx, (asset, slice_no, start_anchor, price) in enumerate(quotes):
            if (asset, slice_no) != current_key:
                current_key = (asset, slice_no)
                anchor = start_anchor
            if should_move_anchor(price, anchor, threshold):
                previous_anchors[row_idx], anchor = anchor, price
        yield _take_with_anchors(batch, previous_anchors)
