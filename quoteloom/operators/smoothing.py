"""Exponential smoothing, a recurrence that Spark's window functions cannot express."""

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.schemas import DOUBLE, struct_schema


def add_exponential_smoothing(
    df: DataFrame, key: str, order: str, value: str, weights: Mapping[str, float]
) -> DataFrame:
    """Add an exponential moving average column for each smoothing factor `alpha` in `weights`.

    Each average starts at the key's first value, then follows `alpha * value + (1 - alpha) * previous`.

    Intended for data already aggregated to one row per key and period. Sorted partitions are processed
    in Arrow batches of many keys each, and only the last smoothed row is kept as state between batches.
    """
    if not all(0 < alpha <= 1 for alpha in weights.values()):
        raise ValueError("smoothing weights must be above 0 and at most 1")

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_smoothed: dict[str, pd.DataFrame] = {}
        for batch in batches:
            batch_pdf = batch.select([key, value]).to_pandas()
            for name, alpha in weights.items():
                # Prepend the previous batch's last smoothed row to resume the recurrence.
                pdf = pd.concat([last_smoothed.get(name), batch_pdf], ignore_index=True)
                grouped = pdf.groupby(key, sort=False, dropna=False)[value]
                pdf[value] = grouped.ewm(alpha=alpha, adjust=False).mean().droplevel(0)
                last_smoothed[name] = pdf.tail(1)
                batch = batch.append_column(
                    name, pa.array(pdf[value].tail(len(batch_pdf)))
                )
            yield batch

    schema = struct_schema(df.schema, **dict.fromkeys(weights, DOUBLE))
    return (
        df.repartition(key)
        .sortWithinPartitions(key, order)
        .mapInArrow(smooth_batches, schema)
    )
