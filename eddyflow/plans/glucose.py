"""Glucose device readings sent as comma-separated text lines.

Each line is ``yyyy-MM-dd HH:mm:ss,<reading>,<device>`` with the event time
in UTC; ``arrived_at`` records when the line reached us and stands for
processing time.  Jobs parse lines into typed readings, then aggregate per
device over event-time windows (optionally watermarked) or over arrival
time.  Splitting and parsing are native expressions; every aggregate is a
combinable count/sum/min/max, so a device sending a large share of all lines
is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions import parsing as P
from eddyflow.operators import windows
from eddyflow.sources.tables import read_table, stream_in_steps, stream_table
from eddyflow.streaming import runner, sinks

READING_COLUMNS = ["event_time", "blood_glucose", "device_id", "arrived_at"]


def parse_glucose_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed readings: split on every comma, no quoting; bad fields become null."""
    split = lines.select(F.split(F.col(value_col), ",", -1).alias("_parts"), "arrived_at")
    parts = F.col("_parts")
    return split.select(
        P.spaced_utc_datetime(F.get(parts, 0)).alias("event_time"),
        P.signed_integer(F.get(parts, 1)).alias("blood_glucose"),
        F.get(parts, 2).alias("device_id"),
        "arrived_at",
    )


def _valid(readings: DataFrame, need_time: bool) -> DataFrame:
    cond = F.col("blood_glucose").isNotNull() & F.col("device_id").isNotNull()
    if need_time:
        cond = cond & F.col("event_time").isNotNull()
    return readings.where(cond)


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return parse_glucose_lines(read_table(spark, data_dir, "glucose_lines"))


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return parse_glucose_lines(stream_table(spark, data_dir, "glucose_lines"))


def glucose_reading_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read as a stream (with arrival time) and parsed into readings."""
    work = session.work_dir(spark, "glucose_reading_parse")
    return spark.read.parquet(runner.run_to_folder(_stream(spark, data_dir), work)).select(*READING_COLUMNS)


def glucose_positive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings above zero."""
    return _batch(spark, data_dir).where(F.col("blood_glucose") > 0)


def device_windows(readings: DataFrame, time_col: str, size: str, slide: str | None = None,
                   watermark: str | None = None, total: bool = False) -> DataFrame:
    measures = [F.count(F.lit(1)).alias("readings")]
    measures.append(F.sum("blood_glucose").alias("glucose_sum") if total else F.avg("blood_glucose").alias("mean_glucose"))
    return windows.windowed_aggregate(readings, time_col, size, ["device_id"], measures, slide=slide, watermark=watermark)


def device_outages(readings: DataFrame, longest: str = "1 hour") -> DataFrame:
    """Gaps of more than ``longest`` between a device's readings, by event time.

    Each day of a device is ordered apart, and only its first and last reading
    meet other days, so a busy device does not end up in one task.
    """
    times = readings.select("device_id", "event_time").where("device_id IS NOT NULL AND event_time IS NOT NULL").distinct()
    times = times.withColumn("day", F.to_date("event_time"))
    in_day = Window.partitionBy("device_id", "day").orderBy("event_time")
    by_day = Window.partitionBy("device_id").orderBy("day")
    within = times.select("device_id", F.lag("event_time").over(in_day).alias("silent_from"), F.col("event_time").alias("silent_to"))
    ends = times.groupBy("device_id", "day").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    between = ends.select("device_id", F.lag("last").over(by_day).alias("silent_from"), F.col("first").alias("silent_to"))
    return within.union(between).where(F.col("silent_to") > F.col("silent_from") + F.expr(f"INTERVAL {longest}")).select(
        "*", (F.unix_seconds("silent_to") - F.unix_seconds("silent_from")).alias("silent_seconds")
    )


def glucose_device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour without a reading, per device."""
    return device_outages(_batch(spark, data_dir))


def glucose_device_mean_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per device over 30-second event-time windows."""
    return device_windows(_valid(_batch(spark, data_dir), True), "event_time", "30 seconds")


def glucose_late_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device 10-second windows with a one-hour watermark, update mode.

    Each trigger emits the windows it changed; readings for windows already
    behind the watermark are dropped.  The change log is folded to the last
    emitted version per window and device.  The lines are read in up to ten steps.
    """
    session.prepare(spark)
    work = session.work_dir(spark, "glucose_late_reading_windows")
    readings = parse_glucose_lines(stream_in_steps(spark, data_dir, "glucose_lines"))
    agg = device_windows(_valid(readings, True), "event_time", "10 seconds", watermark="1 hour")
    out = runner.run_to_folder(agg, work, output_mode="update")
    return sinks.latest_per_key(sinks.read_batches(spark, out), ["window_start", "window_end", "device_id"])


# Aggregate run through SQL over a view of the parsed stream.
DEVICE_MEAN_VIEW_SQL = """
SELECT device_id,
       count(*) AS readings,
       avg(blood_glucose) AS mean_glucose,
       min(blood_glucose) AS min_glucose,
       max(blood_glucose) AS max_glucose
FROM glucose_readings
WHERE blood_glucose IS NOT NULL AND device_id IS NOT NULL
GROUP BY device_id
"""


def glucose_device_mean_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time per-device statistics, by SQL over a view of the parsed stream."""
    work = session.work_dir(spark, "glucose_device_mean_all_time")
    _stream(spark, data_dir).createOrReplaceTempView("glucose_readings")
    agg = spark.sql(DEVICE_MEAN_VIEW_SQL)
    return sinks.latest_batch(spark, runner.run_to_folder(agg, work, output_mode="complete"))


def glucose_arrival_second_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and reading total per wall-clock second of arrival."""
    return (
        _batch(spark, data_dir)
        .groupBy(F.date_trunc("second", "arrived_at").alias("arrival_second"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("blood_glucose").alias("glucose_sum"))
    )


def glucose_arrival_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device totals over 30-second windows sliding by 18 s on arrival time."""
    return device_windows(_valid(_batch(spark, data_dir), False), "arrived_at", "30 seconds", "18 seconds", total=True)


def glucose_arrival_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device mean over two-minute windows of arrival time."""
    return device_windows(_valid(_batch(spark, data_dir), False), "arrived_at", "2 minutes")


_DUCK_PARTS = "string_split(value, ',')"

PARSED_READINGS_SQL = f"""
WITH p AS (SELECT {_DUCK_PARTS} AS parts, arrived_at FROM glucose_lines)
SELECT
  CASE WHEN regexp_full_match(parts[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_CAST(replace(parts[1], ' ', 'T') || 'Z' AS TIMESTAMPTZ) END AS event_time,
  CASE WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS blood_glucose,
  parts[3] AS device_id,
  arrived_at
FROM p
"""

POSITIVE_READINGS_SQL = f"SELECT * FROM ({PARSED_READINGS_SQL}) WHERE blood_glucose > 0"

DEVICE_MEAN_30S_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL}), w AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 30000000) * 30) AS window_start, *
  FROM r WHERE event_time IS NOT NULL AND blood_glucose IS NOT NULL AND device_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, device_id,
       count(*) AS readings, avg(blood_glucose) AS mean_glucose
FROM w GROUP BY ALL
"""

DEVICE_MEAN_ALL_TIME_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL})
SELECT device_id, count(*) AS readings, avg(blood_glucose) AS mean_glucose,
       min(blood_glucose) AS min_glucose, max(blood_glucose) AS max_glucose
FROM r WHERE blood_glucose IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id
"""

ARRIVAL_SECOND_TOTALS_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL})
SELECT date_trunc('second', arrived_at) AS arrival_second, count(*) AS lines,
       CAST(sum(blood_glucose) AS BIGINT) AS glucose_sum
FROM r GROUP BY 1
"""

ARRIVAL_SLIDING_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL}), s AS (
  SELECT r.*, to_timestamp((floor(epoch_us(arrived_at) / 18000000) - k) * 18) AS window_start
  FROM r, range(0, 2) AS t(k) WHERE blood_glucose IS NOT NULL AND device_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, device_id,
       count(*) AS readings, CAST(sum(blood_glucose) AS BIGINT) AS glucose_sum
FROM s WHERE arrived_at < window_start + INTERVAL 30 SECOND GROUP BY ALL
"""

ARRIVAL_TUMBLING_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL}), w AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 120000000) * 120) AS window_start, *
  FROM r WHERE blood_glucose IS NOT NULL AND device_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, device_id,
       count(*) AS readings, avg(blood_glucose) AS mean_glucose
FROM w GROUP BY ALL
"""

DEVICE_OUTAGES_SQL = f"""
WITH r AS ({PARSED_READINGS_SQL}), t AS (
  SELECT DISTINCT device_id, event_time FROM r WHERE device_id IS NOT NULL AND event_time IS NOT NULL
), g AS (
  SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS silent_from, event_time AS silent_to
  FROM t
)
SELECT *, CAST(epoch(silent_to) - epoch(silent_from) AS BIGINT) AS silent_seconds
FROM g WHERE silent_to > silent_from + INTERVAL 1 HOUR
"""
