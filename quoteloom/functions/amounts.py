"""Validity checks for prices, market caps and volumes, any of which may be null, NaN or infinite."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check whether the value is finite: false for NaN (which Spark sorts above infinity), null for null.

    Uses plain comparisons so that the predicate is pushed down to the Parquet scan.
    """
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_positive(column: str) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (F.col(column) > 0.0) & (F.col(column) < math.inf)


def all_positive(*columns: str) -> Column:
    """Check whether all the given columns are finite and greater than zero."""
    return reduce(and_, map(is_positive, columns))


def nan_as_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), F.col(column))
