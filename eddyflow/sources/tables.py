"""Open a table of a data folder as a batch or streaming DataFrame.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``;
the dataset may be a single file or a folder of part files.  Streaming reads
use Spark's file source, so new files are picked up incrementally and each
file is processed exactly once per checkpoint.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with the schema of its current files.

    When the table is a single file, the stream watches its folder and keeps
    only that file name; when it is a folder, the stream watches the folder.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_in_steps(spark: SparkSession, data_dir: str, name: str, steps: int = 10) -> DataFrame:
    """Streaming read that deals the table's current files into at most ``steps`` micro-batches.

    A stateful job opens all parts of its state in every micro-batch, however few
    rows come in.  With a fixed number of files per batch that cost would be paid
    more often the more files there are.
    """
    files = len(read_table(spark, data_dir, name).inputFiles())
    return stream_table(spark, data_dir, name, max(1, math.ceil(files / steps)))
