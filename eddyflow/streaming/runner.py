"""Run a streaming query to the end of its available input.

``drain`` starts a query with the available-now trigger, so it processes
every file or offset present at start (in as many micro-batches as the
source's admission limits allow), commits, and stops.  Run it again with
the same checkpoint and it resumes where it left off: nothing is lost and
nothing is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    stream: DataFrame,
    *,
    checkpoint: str,
    output_mode: str = "append",
    fmt: str | None = None,
    path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
    options: dict[str, str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    to_table: str | None = None,
) -> StreamingQuery:
    """Configure and start one streaming query."""
    writer: DataStreamWriter = (
        stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if fmt:
        writer = writer.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if to_table:
        return writer.toTable(to_table)
    return writer.start(path) if path else writer.start()


def drain(stream: DataFrame, **kwargs) -> StreamingQuery:
    """Start a query with the available-now trigger and wait until it stops.

    Raises the query's own error if it failed.
    """
    query = start(stream, **kwargs)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def run_together(*starts: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries and wait until all have read their input.

    If one fails, the others are stopped and its error is raised.  Each has a
    checkpoint of its own, so a later call completes them all.
    """
    queries: list[StreamingQuery] = []
    try:
        for begin in starts:
            queries.append(begin())
        while any(q.isActive for q in queries):
            for query in queries:
                query.awaitTermination(1)  # raises the query's error
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


def run_until_caught_up(stream: DataFrame, every: str, **kwargs) -> StreamingQuery:
    """Run a query at an interval and stop it when no input is left.

    Unlike :func:`drain` it also reads what arrives while it runs.
    """
    query = start(stream, processing_time=every, **kwargs)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def dropped_as_late(query: StreamingQuery) -> int:
    """How many entries the last run of a query dropped because they came after the watermark.

    Spark counts them after each task has grouped its rows, so late rows of one
    window and key may count as one.  Only the batches whose progress Spark keeps
    (``spark.sql.streaming.numRecentProgressUpdates``) are counted.
    """
    return sum(
        operator.numRowsDroppedByWatermark for progress in query.recentProgress for operator in progress.stateOperators
    )


def run_to_folder(stream: DataFrame, work: str, output_mode: str = "append") -> str:
    """Drain a stream into ``<work>/out`` and return the folder to read.

    * append -- Spark's Parquet file sink: exactly-once, readers see only
      committed files.
    * complete -- each trigger's full result table goes to its own batch
      folder; the newest folder is the result.
    * update -- each trigger's changed rows go to their own batch folder;
      fold them with ``sinks.latest_per_key``.
    """
    from eddyflow.streaming import sinks

    out = f"{work}/out"
    if output_mode == "append":
        drain(stream, checkpoint=f"{work}/checkpoint", fmt="parquet", path=out)
    else:
        drain(
            stream,
            checkpoint=f"{work}/checkpoint",
            output_mode=output_mode,
            foreach_batch=sinks.batch_folder_writer(out),
        )
    return out
