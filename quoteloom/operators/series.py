"""Skew-resistant running aggregates over ordered rows.

A window partitioned by asset sorts all quotes of the busiest asset in one task. `SlicedSeries` splits
large keys into slices at sampled boundaries, runs the window within each slice, and merges in one
carry-over value per slice. The boundaries follow the data distribution, so bursts and tied timestamps
are split as evenly as other rows, and the result is exact for any choice of boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier

SLICE_ROWS_SETTING = "spark.quoteloom.sliceRows"
SLICE = "slice_no"
IS_BOUNDARY = "is_cut"

SLICES_PER_PARTITION = 16
MIN_AVG_SLICE_ROWS = 500
MAX_AVG_SLICE_ROWS = 1_000_000
# Broadcast limits on boundary count and total bytes. There are at most two carry-over rows per boundary.
MAX_BOUNDARIES = 2**19
MOST_CUT_BYTES = 32 * 2**20
# Approximate bytes of input kept as sampling candidates for each boundary.
BYTES_PER_SAMPLED_BOUNDARY = 16 * 2**10

Aggregate = Literal["sum", "min", "max", "last"]


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over a window frame within a key. Nulls are ignored; an empty sum is 0."""

    aggregate: Aggregate
    value: Column | str
    reach: Literal["earlier", "later", "overall"]

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value


def agg_preceding(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the rows before the current row. `agg_preceding("last", x)` is a lag that ignores nulls."""
    return WindowAggregate(aggregate, value, "earlier")


def agg_following(
    aggregate: Literal["sum", "min", "max"], value: Column | str
) -> WindowAggregate:
    """Aggregate over the rows after the current row."""
    return WindowAggregate(aggregate, value, "later")


def agg_overall(
    aggregate: Literal["sum", "min", "max"], value: Column | str
) -> WindowAggregate:
    """Aggregate over all rows of the key."""
    return WindowAggregate(aggregate, value, "overall")


class SlicedSeries:
    """Rows grouped by `keys` and sorted by `order`, range-partitioned into slices of similar size.

    `like` is only read to sample the boundaries. It can be any DataFrame with a distribution similar
    to the rows being processed, such as the raw table before an expensive deduplication.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame,
        smallest_slice: int = MIN_AVG_SLICE_ROWS,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.position = F.struct(*order)
        boundaries = _sample_boundaries(
            like.select(*self.keys, *self.order), smallest_slice
        )
        self._cut_count = len(boundaries)
        self._cuts = (
            self._by_key(like.sparkSession.createDataFrame(boundaries))
            if len(boundaries)
            else None
        )

    @property
    def is_sliced(self) -> bool:
        """False if the input is too small for any key to be split."""
        return self._cuts is not None

    def slices(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`, the ordered slice index within a key, and `IS_BOUNDARY`, true if the key has boundaries."""
        df = df.withColumn(SLICE, F.lit(0))
        if not self.is_sliced:
            return df.withColumn(IS_BOUNDARY, F.lit(False))
        df = df.join(F.broadcast(self._cuts), self.keys, "left")
        # Binary search over the key's boundaries, unrolled to stay within whole-stage codegen.
        for bit in reversed(range(self._cut_count.bit_length())):
            candidate = F.col(SLICE) + 2**bit
            reached_boundary = F.get("cuts", candidate - 1) <= self.position
            df = df.withColumn(
                SLICE, F.when(reached_boundary, candidate).otherwise(F.col(SLICE))
            )
        df = df.withColumn(IS_BOUNDARY, F.isnotnull("cuts")).drop("cuts")
        return df.withColumn(SLICE, pushdown_barrier(F.col(SLICE)))

    def scan(
        self, df: DataFrame, *, shuffle_first: bool = False, **aggs: WindowAggregate
    ) -> DataFrame:
        """Add one column per aggregate. Rows of a key must not tie in the sort order unless they are identical.

        With `shuffle_first`, the aggregate inputs are computed after the shuffle and sort instead of
        before. This reduces shuffle size when they are wider than the columns they are derived from.
        """
        sliced = self.slices(df)
        agg_inputs = {name: agg.column for name, agg in aggs.items()}
        if shuffle_first:
            result = _aggregate_after_sort(
                sliced, aggs, [*self.keys, SLICE], self.order
            )
        else:
            result = sliced.withColumns(agg_inputs).withColumns(
                _window_columns(aggs, [*self.keys, SLICE], self.order)
            )
        if self.is_sliced:
            carry_over = self._carried(sliced.withColumns(agg_inputs), aggs)
            result = result.join(F.broadcast(carry_over), [*self.keys, SLICE], "left")
            result = result.withColumns(
                {
                    name: _merge_partial_aggregates(name, agg)
                    for name, agg in aggs.items()
                }
            )
        return result.select(*df.columns, *aggs)

    def _by_key(self, boundaries: DataFrame) -> DataFrame:
        return (
            boundaries.coalesce(1)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(self.position)).alias("cuts"))
        )

    def _carried(
        self, sliced: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Aggregate across the slices of each split key to get the carry-over values for every slice."""
        partial_aggs = [
            self._slice_total(name, agg).alias(name) for name, agg in aggs.items()
        ]
        slice_totals = (
            sliced.where(IS_BOUNDARY).groupBy(*self.keys, SLICE).agg(*partial_aggs)
        )
        carry_over = slice_totals.withColumns(_window_columns(aggs, self.keys, [SLICE]))
        return carry_over.select(*self.keys, SLICE, F.struct(*aggs).alias("carried"))

    def _slice_total(self, name: str, agg: WindowAggregate) -> Column:
        if agg.aggregate == "last":
            return F.max_by(name, F.when(F.isnotnull(name), self.position))
        return F.call_function(agg.aggregate, name)


def _sample_boundaries(positions: DataFrame, smallest_slice: int) -> pa.Table:
    """Sample the positions with the smallest hashes (bottom-k). The k-th hash also estimates the row count.

    One scan is enough unless the data needs more boundaries than it takes to fill the shuffle partitions.
    """
    spark = positions.sparkSession
    sample_size = min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_BOUNDARIES,
    )
    sample = _smallest_hashes(positions, sample_size)
    row_count = (
        len(sample)
        if len(sample) < sample_size
        else int(sample_size / max(sample["draw"][-1].as_py(), 2.0**-60))
    )
    target_size = min(
        _target_boundary_count(spark, row_count, smallest_slice), MAX_BOUNDARIES
    )
    boundaries = (
        (
            sample
            if target_size <= sample_size
            else _smallest_hashes(positions, target_size)
        )
        .slice(0, target_size)
        .drop_columns("draw")
    )
    # Any prefix of the sample is also uniform, so dropping boundaries only makes the slices larger.
    while len(boundaries) and boundaries.nbytes > MOST_CUT_BYTES:
        boundaries = boundaries.slice(0, len(boundaries) // 2)
    return boundaries


def _smallest_hashes(positions: DataFrame, sample_size: int) -> pa.Table:
    hashed = positions.withColumn(
        "draw", F.xxhash64(*positions.columns) / 2.0**64 + 0.5
    )
    # Prefilter large inputs using the plan's size estimate, so tasks do not each send `sample_size` rows.
    estimated_bytes = int(
        positions._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if sample_size * BYTES_PER_SAMPLED_BOUNDARY < estimated_bytes < 2**56:
        candidates = hashed.where(
            F.col("draw") < sample_size * BYTES_PER_SAMPLED_BOUNDARY / estimated_bytes
        )
        if (
            len(sample := candidates.orderBy("draw").limit(sample_size).toArrow())
            == sample_size
        ):
            return sample
    return hashed.orderBy("draw").limit(sample_size).toArrow()


def _target_boundary_count(
    spark: SparkSession, row_count: int, smallest_slice: int
) -> int:
    rows_per_slice = spark.conf.get(SLICE_ROWS_SETTING, None)
    if rows_per_slice:
        return row_count // int(rows_per_slice)
    target_slices = SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        min(target_slices, row_count // smallest_slice), row_count // MAX_AVG_SLICE_ROWS
    )


def _window_spec(
    agg: WindowAggregate, partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if agg.reach == "overall":
        return window
    # Reverse the sort to aggregate following rows, since a shrinking frame takes quadratic time.
    direction = F.asc if agg.reach == "earlier" else F.desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _window_columns(
    aggs: dict[str, WindowAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    columns = {}
    for name, agg in aggs.items():
        agg_expr = (
            F.last(name, ignorenulls=True)
            if agg.aggregate == "last"
            else F.call_function(agg.aggregate, name)
        )
        columns[name] = agg_expr.over(_window_spec(agg, partition_cols, order))
        if agg.aggregate == "sum":
            columns[name] = F.coalesce(columns[name], F.lit(0))
    return columns


def _aggregate_after_sort(
    df: DataFrame,
    aggs: dict[str, WindowAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the window aggregates per partition, computing their inputs only after the rows are sorted."""
    df = df.repartition(*partition_cols)
    for direction, frames in ((F.desc, ["later"]), (F.asc, ["earlier", "overall"])):
        if frame_aggs := {
            name: agg for name, agg in aggs.items() if agg.reach in frames
        }:
            df = df.sortWithinPartitions(*partition_cols, *map(direction, order))
            df = df.withColumns({name: agg.column for name, agg in frame_aggs.items()})
            df = df.withColumns(_window_columns(frame_aggs, partition_cols, order))
    return df


def _merge_partial_aggregates(name: str, agg: WindowAggregate) -> Column:
    slice_value = F.col(name)
    carry_over = F.col("carried")[name]
    if agg.reach == "overall":
        return F.coalesce(carry_over, slice_value)
    if agg.aggregate == "sum":
        return slice_value + F.coalesce(carry_over, F.lit(0))
    return {"min": F.least, "max": F.greatest, "last": F.coalesce}[agg.aggregate](
        slice_value, carry_over
    )
