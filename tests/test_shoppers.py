"""Shopper payment jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from eddyflow.plans import shoppers as S
from tests.compare import assert_same

CASES = [
    (S.shopper_payment_join, S.PAYMENT_PAIRS_SQL),
    (S.mean_payment_by_gender, S.MEAN_PAYMENT_BY_GENDER_SQL),
    (S.mean_rating_by_age_band, S.MEAN_RATING_BY_AGE_BAND_SQL),
    (S.payment_band_sliding_windows, S.PAYMENT_BAND_SLIDING_SQL),
    (S.payment_line_validation, S.PAYMENT_LINE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_bands_and_half_up_text(spark):
    from pyspark.sql import functions as F

    from eddyflow.functions.scalars import band, format_two_decimals

    df = spark.createDataFrame([(24,), (25,), (39,), (40,), (None,)], "age int")
    got = [r[0] for r in df.select(band(F.col("age"), S.AGE_EDGES, S.AGE_LABELS)).collect()]
    assert got == ["less than 25", "25 to 40", "25 to 40", "more than 40", None]
    vals = spark.createDataFrame([("0.125",), ("2.675",), ("-2.675",)], "v string")
    assert [r[0] for r in vals.select(format_two_decimals(F.col("v"))).collect()] == ["0.13", "2.68", "-2.68"]
