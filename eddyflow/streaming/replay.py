"""Feed stored tables to a streaming job in the order of their event times.

A watermark drops rows that arrive later than its delay, and a stored table
holds its rows in any order.  So the tables are handed over slice by slice of
event time, which makes no row late.  At the end a marker row moves the
watermark past everything, so that results that were waiting for it come out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far after the last row the marker lies, in microseconds: one day.
MARKER_GAP = 86_400_000_000


def _marker(df: DataFrame, time: str, key: str, name: str | None, at: int) -> DataFrame:
    """One row of the layout of ``df`` with only its time and key filled."""
    given = {time: F.timestamp_micros(F.lit(at)), key: F.lit(name)}
    return df.sparkSession.range(1).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in df.schema]
    )


def replay(
    inputs: dict[str, tuple[DataFrame, str, str]], advance: Callable[[], None], marker: str | None,
    slices: int = 3, gap: int = MARKER_GAP,
) -> None:
    """Append the inputs to their folders slice by slice, calling ``advance`` after each.

    ``inputs`` maps a folder to a table, its event-time column and its key
    column.  ``advance`` runs the job over what is new, from its checkpoint.
    Rows that come from the markers have ``marker`` as their key; the reader of
    the results leaves them out.  Rows without an event time go with the first
    slice.  Empty tables give empty folders and the markers.  The markers lie ``gap``
    microseconds after the last row; a window still open then needs a gap longer
    than the window and the watermark's delay.
    """
    ends = [df.agg(F.min(F.unix_micros(t)), F.max(F.unix_micros(t))).first() for df, t, _ in inputs.values()]
    low, high = min((e[0] for e in ends if e[0] is not None), default=0), max((e[1] or 0 for e in ends), default=0)
    cuts = [low + (high + 1 - low) * i // slices for i in range(1, slices)]
    for start, end in zip([None, *cuts], [*cuts, None]):
        for folder, (df, time, _) in inputs.items():
            part = df
            if start is not None:
                part = part.where(F.col(time) >= F.timestamp_micros(F.lit(start)))
            if end is not None:
                before = F.col(time) < F.timestamp_micros(F.lit(end))
                part = part.where(before if start is not None else before | F.col(time).isNull())
            part.write.mode("append").parquet(folder)
        advance()
    for folder, (df, time, key) in inputs.items():
        _marker(df, time, key, marker, high + gap).write.mode("append").parquet(folder)
    advance()
