"""Global 1-based positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort (one shuffle), each row
gets its partition id and index within the partition, and a tiny table of
per-partition row counts (one row per partition, so its size is bounded by
the partition count) gives each partition its starting offset.

The sorted, id-stamped rows are written to the shared checkpoint folder
first, so the counts and the final positions are computed from the same
materialised partitioning even if an executor is lost and tasks re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (which must be total)."""
    stamped = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _INDEX_BITS)
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    mask = F.lit((1 << _INDEX_BITS) - 1)
    return (
        stamped.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(
            name,
            (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rid").bitwiseAND(mask) + 1).cast("int"),
        )
        .drop("_rid", "_part", "_offset")
    )
