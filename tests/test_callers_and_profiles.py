"""A caller's functions on columns, title repair, column profiles and table snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddyflow.functions.callers import column_function
from eddyflow.plans import profiles
from eddyflow.sources.snapshots import Snapshot
from tests.compare import assert_same


def test_a_failing_row_is_reported(spark):
    rows = spark.createDataFrame([(6, 3), (1, 0), (None, 2), (4, None)], "a int, b int")
    got = rows.select("a", "b", column_function(lambda a, b: a // b, "bigint")("a", "b").alias("r")).select("a", "r.*").collect()
    assert [(r.a, r.value) for r in got] == [(6, 2), (1, None), (None, None), (4, None)]
    assert [r.error is None for r in got] == [True, False, True, True] and "ZeroDivisionError" in got[1].error


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profiles_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(profiles.csv_export_profile(spark, data_dir), profiles.EXPORT_PROFILE_SQL, data_dir)


def test_profile_of_odd_values(spark):
    values = ["007", "-0", "1.50", " 3 ", "2024-02-30", "2024-02-28", "2024-01-01T10:00:00Z", "2024-01-01 25:00:00", "", "  ", None]
    got = profiles.profile_columns(spark.createDataFrame([(v, None, 1) for v in values], "v string, w string, n int"))
    rows = {r.column_name: tuple(r)[1:] for r in got.collect()}
    assert rows == {"v": (11, 1, 2, "text", 5, "-0"), "w": (11, 11, 0, None, 0, None)}
    kinds = spark.createDataFrame([(v,) for v in values if v], "v string").select(profiles.value_kind(F.trim("v")).alias("k"))
    assert [r.k for r in kinds.collect()][:8] == ["text", "integer", "decimal", "integer", "text", "date", "timestamp", "text"]


def test_a_snapshot_changes_only_when_refreshed(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t")
    spark.sql(f"CREATE TABLE snapshot_source (id bigint) USING parquet LOCATION '{tmp_path}/t'")
    try:
        whole, some = Snapshot(spark, "snapshot_source"), Snapshot(spark, "SELECT id FROM snapshot_source WHERE id > 1")
        spark.range(3, 5).write.insertInto("snapshot_source")
        assert (whole.rows.count(), some.rows.count()) == (3, 1)
        first = whole.rows
        assert (whole.refresh().count(), some.refresh().count(), first.count()) == (5, 3, 3)
    finally:
        spark.sql("DROP TABLE snapshot_source")
