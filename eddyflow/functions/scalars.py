"""Scalar helpers written as native column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by half-open bands: below ``edges[0]`` gets ``labels[0]``,
    ``edges[i-1] <= v < edges[i]`` gets ``labels[i]``, the rest the last label.
    A null value stays null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def format_two_decimals(c: Column) -> Column:
    """Number as text with exactly two decimals, rounded half up."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def fill_unknown(c: Column, placeholder: str = "Unknown") -> Column:
    """Value as text, or ``placeholder`` when null."""
    return F.coalesce(c.cast("string"), F.lit(placeholder))


def performance_score(speed: Column, rmax: Column) -> Column:
    """Processor speed times Rmax divided by one million."""
    return speed * rmax / F.lit(1_000_000)


def price_delta(open_price: Column, close_price: Column) -> Column:
    """Close minus open; null when either is null."""
    return close_price - open_price
