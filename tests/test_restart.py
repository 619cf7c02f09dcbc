"""Stop-and-restart behaviour of checkpointed streams over a growing folder."""

from __future__ import annotations

from pyspark.sql import functions as F
from eddyflow.plans import supercomputers as C


def _split_table(spark, src_dir: str, name: str, dest_dir: str, key: str) -> list[str]:
    """Write the table as two part folders, split on ``key``; return their paths."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    k = F.col(key).cast("double")
    cut = df.select(k.alias("k")).approxQuantile("k", [0.5], 0.0)[0]
    parts = []
    for i, cond in enumerate([k <= cut, k > cut]):
        path = f"{dest_dir}/staging/{name}-{i}"
        df.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _add_part(spark, part: str, table_dir: str) -> None:
    spark.read.parquet(part).coalesce(1).write.mode("append").parquet(table_dir)


def test_complete_aggregate_restores_state_after_restart(spark, small, tmp_path):
    data = str(tmp_path / "data")
    parts = _split_table(spark, small, "supercomputers", str(tmp_path), "rank")
    table_dir = f"{data}/supercomputers.parquet"
    work = str(tmp_path / "work")

    _add_part(spark, parts[0], table_dir)
    C.mean_speed_by_country(spark, data, work=work)
    _add_part(spark, parts[1], table_dir)
    resumed = C.mean_speed_by_country(spark, data, work=work)

    expected = (
        spark.read.parquet(f"{small}/supercomputers.parquet")
        .where("year > 2018")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("systems"), F.avg("processor_speed").alias("mean_speed"))
    )
    key = ["country", "systems"]
    assert sorted(tuple(r) for r in resumed.select(*key).collect()) == sorted(tuple(r) for r in expected.select(*key).collect())


def test_append_of_unwatermarked_aggregate_is_rejected(spark, small, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from eddyflow.plans import posts
    from eddyflow.sources.tables import stream_table
    from eddyflow.streaming import runner

    counts = posts.word_counts(stream_table(spark, small, "posts"))
    with pytest.raises(AnalysisException):
        runner.drain(counts, checkpoint=str(tmp_path / "chk"), fmt="parquet", path=str(tmp_path / "out"))
