"""Values at the edge of what the parsers accept; all payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eddyflow.functions import parsing as P
from eddyflow.plans.shoppers import amount
from eddyflow.streaming import sinks

AT = dt.datetime(2024, 1, 1)


def test_a_final_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("7",), ("7\n",)], "t string")
    assert [r[0] for r in df.select(P.digits_number("t", trim=False)).collect()] == [7, None]


def test_large_payments_count(spark):
    df = spark.createDataFrame([("1000000000000000.00",)], "transaction_amount string")
    assert df.select(amount()).first()[0] == 10**15


def test_batches_without_rows_leave_a_readable_table(spark, tmp_path):
    root = f"{tmp_path}/out"
    assert not sinks.has_batches(spark, root)
    sinks.batch_folder_writer(root)(spark.range(0), 0)
    assert sinks.has_batches(spark, root) and sinks.read_batches(spark, root).count() == 0
