"""Columns made by a caller's own Python function, on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(function: Callable, returns: str = "string") -> Callable[..., Column]:
    """Turn a function of plain values into one of columns that survives bad rows.

    The column it makes is a struct: ``value``, what the function returned, and
    ``error``, which is null unless the function failed on the row.  A row with a
    null argument gives a null value; the function is not called for it.
    """

    def one(*values) -> tuple:
        if any(pd.isna(v) for v in values):
            return None, None
        try:
            return function(*values), None
        except Exception as exc:  # the row is reported, the others go on
            return None, repr(exc)

    def batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(*row) for row in zip(*columns)], columns=["value", "error"], dtype=object)

    # The hints tell Spark which kind of function this is.
    def unary(a: pd.Series) -> pd.DataFrame:
        return batch(a)

    def binary(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return batch(a, b)

    schema = f"value {returns}, error string"
    by_arguments = {1: F.pandas_udf(unary, schema), 2: F.pandas_udf(binary, schema)}
    return lambda *columns: by_arguments[len(columns)](*columns)
