"""Stock and supercomputer jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest
from eddyflow.plans import supercomputers as C
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_scores_written_to_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = C.supercomputer_scores(spark, data_dir)
    assert_same(out.drop("processing_time"), C.SCORES_SQL, data_dir)
    assert out.where("processing_time IS NULL").count() == 0


def test_processing_time_is_constant_per_batch(spark, small):
    out = C.processing_time_stamp(spark, small)
    assert out.count() == spark.read.parquet(f"{small}/supercomputers.parquet").count()
    assert out.select("processing_time").distinct().count() == 1
