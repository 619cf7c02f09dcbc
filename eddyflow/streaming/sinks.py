"""Streaming sinks beyond Spark's built-in formats.

* ``batch_folder_writer`` -- foreachBatch callback writing each non-empty
  micro-batch (optionally transformed, e.g. by SQL over a view of the batch)
  to ``<root>/batch_id=<N>``.  A retried batch overwrites its own folder, so
  replay is harmless; reading ``<root>`` yields ``batch_id`` as a column.
* ``latest_batch`` -- the newest batch folder, i.e. the last full result
  table of a complete-mode query, or the last version of a table.
* ``latest_per_key`` -- fold an update-mode change log into the final row
  per key.
* ``kafka_options`` / ``publish`` -- key/value delivery to a message bus.
* ``jdbc_batch_writer`` -- idempotent per-batch append to a database table.
* ``RowFileWriter`` -- a per-partition, per-epoch row writer for
  ``writeStream.foreach``.
"""

from __future__ import annotations

import json
import logging
import re
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def batch_folder_writer(
    root: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    fmt: str = "parquet",
) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback: write each batch to its own folder.

    A batch without rows writes its schema, so that a job without results has
    an empty table to read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")

    return write


def unseen_rows_writer(root: str, key: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback: append rows whose ``key`` the table at ``root`` lacks.

    A copy adds nothing, however late it comes, and neither does reading the same
    input again with another checkpoint.  Only the keys of stored rows in the
    batch's range are read.  Rows with a null key are left out.
    """
    run = zlib.crc32(checkpoint.encode())

    def write(batch: DataFrame, batch_id: int) -> None:
        name, spark = f"{run}-{batch_id}", batch.sparkSession
        fresh = batch.where(F.col(key).isNotNull()).dropDuplicates([key])
        if has_batches(spark, root):
            low, high = batch.agg(F.min(key), F.max(key)).first()
            stored = spark.read.parquet(root).where((F.col("part") != name) & F.col(key).between(low, high)).select(key)
            fresh = fresh.join(stored, key, "left_anti").select(*batch.columns)
        fresh.write.mode("overwrite").parquet(f"{root}/part={name}")

    return write


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback: compute each micro-batch once and hand it to several writers.

    After a failure the whole batch comes again under the same id, so each
    writer must stand a repeated batch, or its readers a repeated message.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def topic_writer(
    servers: str, topic: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback: publish each batch's ``key`` and ``value`` at least once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(transform(batch, batch_id) if transform else batch, servers, topic)

    return write


def has_batches(spark: SparkSession, root: str) -> bool:
    """Whether anything was written under ``root``; a failing file system raises."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def read_batches(spark: SparkSession, root: str, schema_hint: DataFrame | None = None) -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id`` (bigint)."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        if schema_hint is None:
            raise
        return schema_hint.limit(0).withColumn("batch_id", F.lit(None).cast("bigint"))
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the highest ``batch_id`` folder under ``root`` (partition-pruned)."""
    df = read_batches(spark, root)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def latest_per_key(changes: DataFrame, keys: Sequence[str], order_col: str = "batch_id") -> DataFrame:
    """Keep the newest emitted version of each key of an update-mode log."""
    rest = [c for c in changes.columns if c not in keys and c != order_col]
    newest = F.max_by(F.struct(*rest), F.col(order_col))
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def in_memory_table(rows: DataFrame, name: str) -> DataFrame:
    """Name a table for SQL and keep it in the executors' memory once it has been read."""
    rows.createOrReplaceTempView(name)
    rows.sparkSession.catalog.cacheTable(name)
    return rows.sparkSession.table(name)


def kafka_options(servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra or {})
    return opts


def publish(
    messages: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str | None = None,
    extra: dict[str, str] | None = None,
):
    """Deliver ``key``/``value`` rows to a Kafka topic, at least once.

    Works for batch and streaming frames; a stream is started and its query
    returned.  Needs the Spark Kafka connector on the classpath.
    """
    opts = kafka_options(servers, topic, extra)
    cols = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if messages.isStreaming:
        return cols.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    cols.write.format("kafka").options(**opts).save()
    return None


def jdbc_batch_writer(
    url: str,
    table: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    properties: dict[str, str] | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback appending each batch to a database table.

    Rows carry their ``batch_id``.  Before appending, rows already written
    for the same batch id (by an attempt that failed part-way) are deleted
    through the reader's ``sessionInitStatement``, so a replayed batch never
    duplicates rows.  The table is created on first use, also by an empty batch.
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = (transform(batch, batch_id) if transform else batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.limit(0).write.mode("append").options(**props).jdbc(url, table)
        if batch.isEmpty():
            return
        (
            spark.read.format("jdbc")
            .options(**props)
            .option("url", url)
            .option("query", f"SELECT COUNT(*) AS n FROM {table} WHERE \"batch_id\" = {int(batch_id)}")
            .option("sessionInitStatement", f"DELETE FROM {table} WHERE \"batch_id\" = {int(batch_id)}")
            .load()
            .collect()
        )
        out.write.mode("append").options(**props).jdbc(url, table)

    return write


def ship_by_value(*modules) -> None:
    """Pickle code from ``modules`` by value when it is sent to executors.

    Python objects handed to ``foreach`` run in executor Python workers;
    shipping their code by value means the workers need not have this
    package installed.
    """
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


class RowFileWriter:
    """``writeStream.foreach`` writer: one JSON-lines file per partition and epoch.

    ``open`` is called per partition and epoch; ``process`` handles one row
    at a time through ``render`` (a function of a Row returning a dict); a
    row whose rendering fails is reported in an error file and skipped, and
    the rest continue.  A retried epoch rewrites the same file names, so the
    output holds each row once.  ``root`` is a folder that all executors reach:
    a shared mount, or a URI of a store that Arrow can open (HDFS, S3, GCS).
    """

    def __init__(self, root: str, render: Callable):
        self.root = re.sub("^file:/*", "/", root)
        self.render = render

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow.fs import FileSystem

        self._files, folder = FileSystem.from_uri(self.root)
        self._files.create_dir(folder)
        self._stem = f"{folder}/part-e{epoch_id:06d}-p{partition_id:05d}"
        self._out = self._files.open_output_stream(f"{self._stem}.jsonl.inprogress")
        self._err = self._files.open_output_stream(f"{self._stem}.errors")
        return True

    def process(self, row) -> None:
        try:
            line = json.dumps(self.render(row), ensure_ascii=False)
        except Exception as exc:  # a bad row is reported and skipped
            self._err.write(json.dumps({"row": str(row), "error": repr(exc)}).encode() + b"\n")
            return
        self._out.write(line.encode("utf-8") + b"\n")

    def close(self, error) -> None:
        self._out.close()
        self._err.close()
        if error is None:
            self._files.move(f"{self._stem}.jsonl.inprogress", f"{self._stem}.jsonl")
        else:
            log.error("row writer partition failed: %s", error)

