"""Jobs on empty tables, on rows without times, and on rules that reach too far."""

from __future__ import annotations

import datetime as dt

import pytest

from eddyflow.plans import shoppers


def test_payment_ratings_are_whole_numbers(spark, small):
    lines = spark.read.parquet(f"{small}/shopper_payments.parquet")
    assert dict(shoppers.validate_payment_lines(lines).dtypes)["rating"] == "int"
