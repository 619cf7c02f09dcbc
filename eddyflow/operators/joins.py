"""Join building blocks for batch, stream-static and stream-stream joins.

No join here broadcasts a side whose size grows with the data: Spark's
adaptive execution turns a sort-merge join into a broadcast join at run time
only when the measured side is under ``spark.sql.autoBroadcastJoinThreshold``,
and splits skewed partitions (one hot key holding a large share of rows)
when ``spark.sql.adaptive.skewJoin.enabled`` is on.  Explicit broadcasts are
kept for inputs whose size is bounded by a parameter, such as a lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left", flag: str | None = None) -> DataFrame:
    """Equi-join facts to a dimension on ``key`` (exact equality; null matches nothing).

    With ``flag`` the output gains a boolean column that is true when a
    dimension row was found, even if all its other fields are null.
    """
    if flag:
        dim = dim.withColumn(flag, F.lit(True))
    out = facts.join(dim, on=key, how=how)
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def unmatched(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is null or absent from the dimension (anti join)."""
    return facts.join(dim.select(key), on=key, how="left_anti")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower: str,
    upper: str,
    how: str = "inner",
) -> DataFrame:
    """Equal keys and ``left_time + lower <= right_time <= left_time + upper``.

    Bounds are SQL interval literals such as ``'0 seconds'`` and
    ``'2 minutes'``; both ends are inclusive.  On streams, give both sides a
    watermark first: Spark then derives from the range how long each side's
    rows must stay in the join state, and emits null-padded outer rows once
    the watermark passes them.
    """
    cond = (
        (F.col(f"l.{left_key}") == F.col(f"r.{right_key}"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {lower}"))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {upper}"))
    )
    return left.alias("l").join(right.alias("r"), cond, how)
