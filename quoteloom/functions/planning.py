"""Helpers that prevent the optimizer from duplicating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Return the value unchanged, as a column that downstream filters and joins reuse instead of recomputing.

    Spark inlines a column's whole expression into every filter it pushes down, which would
    reparse the payload for each filter. Predicates on a generator's output are not pushed past it.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]
