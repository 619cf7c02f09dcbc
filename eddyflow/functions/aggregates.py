"""Aggregate expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(c: Column | str) -> Column:
    """Mean of non-null values as a double, null when there are none.

    Spark's ``avg`` of a decimal column rounds to six places; summing the
    decimals exactly and dividing once keeps the full precision.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def row_contents(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
