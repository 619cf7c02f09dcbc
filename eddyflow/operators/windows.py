"""Time-bucket aggregation: tumbling and sliding windows, with watermarks.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch; empty
windows produce no row.  Spark expands a row into every window that holds it
(two or three copies for a 5-day window sliding by 2 days), so callers
should filter and project before windowing.  The same functions serve batch
and streaming input; on a stream, ``watermark`` bounds the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed_aggregate(
    df: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str | Column],
    measures: Sequence[Column],
    slide: str | None = None,
    watermark: str | None = None,
    flatten: bool = True,
) -> DataFrame:
    """Group by an epoch-aligned window of ``time_col`` and ``keys``.

    ``slide`` makes the window sliding (it need not divide ``size``).
    ``watermark`` sets ``withWatermark(time_col, watermark)`` first so a
    streaming aggregate can evict closed windows and run in append mode.
    With ``flatten`` the window struct becomes ``window_start``/``window_end``.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(win.alias("window"), *keys).agg(*measures)
    if not flatten:
        return out
    rest = [c for c in out.columns if c != "window"]
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def tumbling_window(df, time_col, size, keys, measures, watermark=None):
    """Each row falls in exactly one window of length ``size``."""
    return windowed_aggregate(df, time_col, size, keys, measures, watermark=watermark)


def sliding_window(df, time_col, size, slide, keys, measures, watermark=None):
    """Overlapping windows of length ``size`` starting every ``slide``."""
    return windowed_aggregate(df, time_col, size, keys, measures, slide=slide, watermark=watermark)


def first_deliveries(df: DataFrame, keys: Sequence[str], time_col: str, delay: str) -> DataFrame:
    """Keep one row per key; the others are copies that were delivered again.

    On a stream a key is remembered until the watermark, ``delay`` behind the newest
    ``time_col``, has passed its time by another ``delay``, so the state stays bounded
    and outlives a restart.  A copy that comes later than that counts as new, unless
    a later step drops it as late.
    """
    if not df.isStreaming:
        return df.dropDuplicates([*keys])
    return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([*keys])


def stamp_processing_time(df: DataFrame, name: str = "processing_time", clock: Column | None = None) -> DataFrame:
    """Add the micro-batch's wall-clock time (constant within a batch).

    Pass ``clock`` (a column) to replay a stored arrival time instead, which
    makes processing-time results repeatable in tests and backfills.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())
