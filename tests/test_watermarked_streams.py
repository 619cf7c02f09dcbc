"""Streams that publish each result once, forget old keys, run together, or count what came too late."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from eddyflow.operators import windows
from eddyflow.plans import posts
from eddyflow.streaming import runner
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_moods_are_published_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trend = posts.hashtag_mood_trend(spark, data_dir)
    assert assert_same(trend, posts.MOOD_TREND_SQL, data_dir) == trend.select("window_start", "hashtag").distinct().count()


def _at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_copies_in_later_batches_vanish_after_a_restart_too(spark, tmp_path):
    def deliver(rows) -> list[int]:
        spark.createDataFrame(rows, "id int, at timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("id int, at timestamp").parquet(f"{tmp_path}/in")
        runner.run_to_folder(windows.first_deliveries(stream, ["id"], "at", "2 hours"), str(tmp_path))
        return sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect())

    assert deliver([(1, _at(1)), (1, _at(1)), (2, _at(2))]) == [1, 2]
    assert deliver([(1, _at(1)), (3, _at(3))]) == [1, 2, 3]
    deliver([(4, _at(20))])
    assert deliver([(5, _at(21)), (4, _at(20))]) == [1, 2, 3, 4, 5]


def test_a_failing_query_stops_the_others_and_a_restart_completes_both(spark, tmp_path):
    spark.range(100).repartition(4).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")

    def both(limit: int) -> None:
        fine = F.when(F.col("id") < limit, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")))
        runner.run_together(*[
            partial(runner.start, rows, checkpoint=f"{tmp_path}/{name}-checkpoint", fmt="parquet", path=f"{tmp_path}/{name}")
            for name, rows in (("all", stream), ("some", stream.select(fine.cast("bigint").alias("id"))))
        ])

    with pytest.raises(Exception, match="made to fail"):
        both(50)
    assert not spark.streams.active
    both(100)
    for name in ("all", "some"):
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/{name}").collect()) == list(range(100))


def test_a_query_at_an_interval_reads_what_arrives_meanwhile(spark, tmp_path):
    def add(first: int) -> None:
        spark.range(first, first + 5).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def write(batch, batch_id: int) -> None:
        if batch_id == 0:
            add(100)
        batch.write.mode("overwrite").parquet(f"{tmp_path}/out/batch_id={batch_id}")

    add(0)
    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
    query = runner.run_until_caught_up(stream, "100 milliseconds", checkpoint=f"{tmp_path}/c", foreach_batch=write)
    assert not query.isActive
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [*range(5), *range(100, 105)]
