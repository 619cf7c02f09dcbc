"""Ranked supercomputer lists, one file of 500 systems per list.

These jobs exercise the streaming machinery: file streams with a fixed
schema, append/complete/update output modes, file and table sinks, an
in-memory table for interactive SQL, a table tailed by a second stream, and
a per-row writer.  Filters and projections run before any sink, so the file
source reads only the columns each job needs.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions.scalars import fill_unknown, performance_score
from eddyflow.operators.windows import stamp_processing_time
from eddyflow.sources.file_drop import EXACT_CSV
from eddyflow.sources.tables import read_table, stream_in_steps, stream_table
from eddyflow.streaming import runner, sinks

SCORE_SCHEMA = (
    "name STRING, country STRING, year INT, processor_speed INT, rmax DOUBLE, "
    "performance_score DOUBLE, processing_time TIMESTAMP"
)
REPORT_SCHEMA = (
    "source_file STRING, rank INT, name STRING, country STRING, coprocessor_cores STRING, "
    "processor_technology STRING, operating_system STRING"
)


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return stream_table(spark, data_dir, "supercomputers")


def _stream_in_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return stream_in_steps(spark, data_dir, "supercomputers")


def scores(systems: DataFrame) -> DataFrame:
    """Systems after 2015 with a performance score and processing-time stamp."""
    out = systems.where(F.col("year") > 2015).select(
        "name", "country", "year", "processor_speed", "rmax",
        performance_score(F.col("processor_speed"), F.col("rmax")).alias("performance_score"),
    )
    return stamp_processing_time(out)


def supercomputer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores appended to a headerless CSV folder with a checkpoint."""
    work = session.work_dir(spark, "supercomputer_scores")
    runner.drain(
        scores(_stream(spark, data_dir)),
        checkpoint=f"{work}/checkpoint",
        fmt="csv",
        path=f"{work}/csv",
        options=EXACT_CSV,
    )
    return spark.read.schema(SCORE_SCHEMA).options(**EXACT_CSV).csv(f"{work}/csv")


def supercomputers_after_2017(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systems after 2017 appended once each to a Parquet folder."""
    work = session.work_dir(spark, "supercomputers_after_2017")
    rows = _stream(spark, data_dir).where(F.col("year") > 2017).select(
        "rank", "name", "manufacturer", "country", "year", "rmax", "source_file"
    )
    return spark.read.parquet(runner.run_to_folder(rows, work))


def speed_by_country(systems: DataFrame) -> DataFrame:
    return systems.where(F.col("year") > 2018).groupBy("country").agg(
        F.count(F.lit(1)).alias("systems"), F.avg("processor_speed").alias("mean_speed")
    )


def mean_speed_by_country(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Complete-mode aggregate whose state survives a stop and restart.

    Pass the same ``work`` folder to a later run to resume from its
    checkpoint: files already counted are skipped and the state restored.
    """
    work = work or session.work_dir(spark, "mean_speed_by_country")
    agg = speed_by_country(_stream_in_steps(spark, data_dir))
    return sinks.latest_batch(spark, runner.run_to_folder(agg, work, output_mode="complete"))


def count_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systems per manufacturer after 2018; update mode emits changed counts."""
    work = session.work_dir(spark, "count_by_maker")
    agg = _stream_in_steps(spark, data_dir).where(F.col("year") > 2018).groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("systems")
    )
    out = runner.run_to_folder(agg, work, output_mode="update")
    return sinks.latest_per_key(sinks.read_batches(spark, out), ["manufacturer"])


def japan_supercomputers(spark: SparkSession, data_dir: str, table_name: str = "japan_supercomputers") -> DataFrame:
    """Japanese systems in an in-memory table named ``table_name``."""
    work = session.work_dir(spark, "japan_supercomputers")
    rows = _stream(spark, data_dir).where(F.col("country") == "Japan").select(
        "rank", "name", "manufacturer", "year", "total_cores", "rmax", "source_file"
    )
    return sinks.in_memory_table(spark.read.parquet(runner.run_to_folder(rows, work)), table_name)


def maker_table_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream appends to a catalog table; a second tails it from 2020 on."""
    work = session.work_dir(spark, "maker_table_tail")
    table = f"makers_{work.rsplit('-', 1)[-1]}"
    rows = _stream(spark, data_dir).select("name", "manufacturer", "year", "rank", "source_file")
    runner.drain(rows, checkpoint=f"{work}/writer-checkpoint", to_table=table, options={"path": f"{work}/table"})
    tail = spark.readStream.table(table).where(F.col("year") >= 2020).select("rank", "name", "manufacturer", "year", "source_file")
    return spark.read.parquet(runner.run_to_folder(tail, f"{work}/tail"))


def report_rows(systems: DataFrame) -> DataFrame:
    """Report fields as text with 'Unknown' for nulls (native expressions)."""
    return systems.select(
        "source_file", "rank", "name",
        fill_unknown(F.col("country")).alias("country"),
        fill_unknown(F.col("coprocessor_cores")).alias("coprocessor_cores"),
        fill_unknown(F.col("processor_technology")).alias("processor_technology"),
        fill_unknown(F.col("operating_system")).alias("operating_system"),
    )


def _render(row) -> dict:
    return row.asDict()


def supercomputer_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row report written by a writer opened per partition and epoch."""
    work = session.work_dir(spark, "supercomputer_row_report")
    sinks.ship_by_value(sinks, sys.modules[__name__])
    writer = sinks.RowFileWriter(f"{work}/report", _render)
    stream = report_rows(_stream(spark, data_dir))
    query = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreach(writer).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).json(f"{work}/report/*.jsonl")


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stamped with their micro-batch's wall-clock time and its text."""
    work = session.work_dir(spark, "processing_time_stamp")
    stamped = stamp_processing_time(_stream(spark, data_dir).select("rank", "name", "source_file"))
    stamped = stamped.withColumn("processing_time_text", F.date_format("processing_time", "yyyy-MM-dd HH:mm:ss"))
    return spark.read.parquet(runner.run_to_folder(stamped, work))


SCORES_SQL = """
SELECT name, country, year, processor_speed, rmax, processor_speed * rmax / 1000000 AS performance_score
FROM supercomputers WHERE year > 2015
"""

AFTER_2017_SQL = "SELECT rank, name, manufacturer, country, year, rmax, source_file FROM supercomputers WHERE year > 2017"

SPEED_BY_COUNTRY_SQL = """
SELECT country, count(*) AS systems, avg(processor_speed) AS mean_speed FROM supercomputers WHERE year > 2018 GROUP BY country
"""

COUNT_BY_MAKER_SQL = "SELECT manufacturer, count(*) AS systems FROM supercomputers WHERE year > 2018 GROUP BY manufacturer"

JAPAN_SQL = "SELECT rank, name, manufacturer, year, total_cores, rmax, source_file FROM supercomputers WHERE country = 'Japan'"

MAKER_TAIL_SQL = "SELECT rank, name, manufacturer, year, source_file FROM supercomputers WHERE year >= 2020"

ROW_REPORT_SQL = """
SELECT source_file, rank, name, COALESCE(country, 'Unknown') AS country,
       COALESCE(CAST(coprocessor_cores AS VARCHAR), 'Unknown') AS coprocessor_cores,
       COALESCE(processor_technology, 'Unknown') AS processor_technology,
       COALESCE(operating_system, 'Unknown') AS operating_system
FROM supercomputers
"""

