"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows that a lookup table may have to be sent whole to every executor.
BROADCAST_ROWS = 100_000


def send_code(module: str) -> None:
    """Send a module's functions to executors with each job, so that they need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def words(text: Column) -> Column:
    """The runs of non-space characters of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shared_lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a checkpointed lookup table for broadcast if it has few rows.

    Beyond ``max_rows`` the table is returned as it is, and the join that uses
    it shuffles by key.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
