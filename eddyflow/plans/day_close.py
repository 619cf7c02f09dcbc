"""Close each day of balance messages once, and account for what comes after.

A day closes with the first message that is an hour or more into the time after it.
Its totals are published then and never revised; later messages of that day go to
an output of their own.  Messages are read as a stream in the order of delivery.
Every micro-batch writes its own folders and reads those of earlier batches, so one
that is processed again gives the same.  Only one row a day reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions import parsing as P
from eddyflow.plans.balances import DECODED_EVENTS_SQL, decode_balance_events
from eddyflow.sources.tables import read_table
from eddyflow.streaming import runner, sinks
from eddyflow.streaming.replay import replay

#: Stands for the batch after the last, in which the days still open are published.
END = 2**31 - 1


class DayBook:
    """The outputs of one run under ``root``: ``published`` days and ``late`` messages, and its records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _until(self, name: str, batch_id: int) -> DataFrame:
        return sinks.read_batches(self.spark, f"{self.root}/{name}").where(F.col("batch_id") <= batch_id).drop("batch_id")

    def closings(self, days: list[dt.date], batch_id: int) -> dict[dt.date, dt.datetime]:
        """When each of the days closed, as known after a batch; open days are left out."""
        marks = self._until("marks", batch_id).groupBy("closes").agg(F.min("at").alias("at")).collect()
        times = {day: min((m["at"] for m in marks if m["closes"] >= day), default=None) for day in days}
        return {day: at for day, at in times.items() if at is not None}

    def _publish(self, batch_id: int, closed: dict[dt.date, dt.datetime | None]) -> None:
        days = self.spark.createDataFrame(list(closed.items()), "day date, closed_at timestamp")
        totals = self._until("totals", batch_id).groupBy("day").agg(
            F.sum("messages").alias("messages"), F.sum("amount_total").cast("decimal(28,2)").alias("amount_total")
        )
        self._write(totals.join(F.broadcast(days), "day").select("day", "closed_at", "messages", "amount_total"), "published", batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of raw messages."""
        first = batch.groupBy("msg_value").agg(F.min(F.struct("msg_time", "msg_partition", "msg_offset")).alias("first"))
        events = decode_balance_events(first.select("msg_value", "first.*"), keep=("msg_value",)).where("event_time IS NOT NULL")
        new = events.select(
            F.sha2("msg_value", 256).alias("message"), P.utc_day("event_time").alias("day"), "msg_time", "balance",
            F.date_sub(P.utc_day(F.col("event_time") - F.expr("INTERVAL 1 HOUR")), 1).alias("closes"),
        )
        if batch_id:
            new = new.join(self._until("messages", batch_id - 1).select("message"), "message", "left_anti")
        new = self._write(new, "messages", batch_id)
        self._write(new.groupBy("closes").agg(F.min("msg_time").alias("at")), "marks", batch_id)

        days = [r.day for r in self._until("messages", batch_id).select("day").distinct().collect()]
        closed = self.closings(days, batch_id)
        before = self.closings(days, batch_id - 1) if batch_id else {}
        moments = self.spark.createDataFrame(list(closed.items()), "day date, closed_at timestamp")
        late = F.coalesce(F.col("msg_time") > F.col("closed_at"), F.lit(False))
        judged = new.join(F.broadcast(moments), "day", "left").withColumn("late", late)
        self._write(judged.where("late").select("message", "day", "msg_time", "balance", "closed_at"), "late", batch_id)
        in_time = judged.where("NOT late").groupBy("day")
        self._write(in_time.agg(F.count(F.lit(1)).alias("messages"), F.sum("balance").alias("amount_total")), "totals", batch_id)
        self._publish(batch_id, {day: at for day, at in closed.items() if day not in before})

    def finish(self) -> DataFrame:
        """Publish the days still open; return all days with what came in time and what came late."""
        days = [r.day for r in self._until("totals", END).select("day").distinct().collect()]
        closed = self.closings(days, END)
        self._publish(END, {day: None for day in days if day not in closed})
        late = self._until("late", END).groupBy("day").agg(
            F.count(F.lit(1)).alias("late_messages"), F.sum("balance").cast("decimal(28,2)").alias("late_amount_total"),
            F.min("closed_at").alias("closed_before"),
        )
        return self._until("published", END).join(late, "day", "full").select(
            "day", F.coalesce("closed_at", "closed_before").alias("closed_at"), F.coalesce("messages", F.lit(0)).alias("messages"),
            "amount_total", F.coalesce("late_messages", F.lit(0)).alias("late_messages"), "late_amount_total",
        )


def balance_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of each day of balance messages at its closing, and of those that came later."""
    session.prepare(spark)
    work, raw = session.work_dir(spark, "balance_day_close"), read_table(spark, data_dir, "balance_events")
    book = DayBook(spark, f"{work}/days")

    def advance() -> None:
        arrived = spark.readStream.schema(raw.schema).parquet(f"{work}/arrived")
        runner.drain(arrived, checkpoint=f"{work}/checkpoint", foreach_batch=book.add)

    replay({f"{work}/arrived": (raw, "msg_time", "msg_topic")}, advance, marker=None)
    return book.finish()


DAY_CLOSE_SQL = f"""
WITH d AS (
  SELECT min(e.msg_time) AS msg_time, any_value(e.event_time) AS event_time, any_value(e.balance) AS balance
  FROM ({DECODED_EVENTS_SQL}) e JOIN balance_events b USING (msg_partition, msg_offset)
  WHERE e.event_time IS NOT NULL GROUP BY b.msg_value
), days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM d),
c AS (
  SELECT day, min(msg_time) AS closed_at FROM days LEFT JOIN d ON d.event_time >= CAST(day AS TIMESTAMPTZ) + INTERVAL 25 HOUR GROUP BY day
), j AS (SELECT d.*, c.*, coalesce(msg_time > closed_at, false) AS late FROM d JOIN c ON CAST(event_time AS DATE) = day)
SELECT day, any_value(closed_at) AS closed_at, count(*) FILTER (WHERE NOT late) AS messages,
  CAST(sum(balance) FILTER (WHERE NOT late) AS DECIMAL(28,2)) AS amount_total, count(*) FILTER (WHERE late) AS late_messages,
  CAST(sum(balance) FILTER (WHERE late) AS DECIMAL(28,2)) AS late_amount_total
FROM j GROUP BY day
"""
