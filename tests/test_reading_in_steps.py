"""Streams over a table of many files take few micro-batches and still count every row once."""

from __future__ import annotations

import pytest

from eddyflow.plans import glucose, shoppers, supercomputers
from eddyflow.streaming import runner

FILES, ROWS = 21, 42

# Rows made up for the test, as expressions over a running number.
SYSTEMS = {"supercomputers": ["2020 AS year", "'A' AS country", "'B' AS manufacturer", "CAST(id AS int) AS processor_speed"]}
RATINGS = {"movie_ratings": [
    "id AS sequence_number", """encode('{"name": "A"}', 'UTF-8') AS body""", "timestamp_seconds(id) AS enqueued_time",
]}
LINES = {"glucose_lines": ["concat('2024-01-01 00:00:', lpad(id, 2, '0'), ',100,A') AS value", "timestamp_seconds(id) AS arrived_at"]}
MESSAGES = {"balance_events": [
    "id AS msg_offset", "0 AS msg_partition", "'account' AS msg_topic", "CAST(NULL AS binary) AS msg_key",
    """encode('{"ACNT_ID_NUM": "1", "BALANCE_STATUS": "POSTED", "TIMESTAMP": "2024-01-01T00:00:00Z"}', 'UTF-8') AS msg_value""",
    "timestamp_seconds(id) AS msg_time",
]}
PAYMENTS = {
    "shopper_payments": [
        "'A' AS file_name", "timestamp_seconds(id) AS arrived_at", "CAST(id AS string) AS customer_id",
        "'1' AS transaction_amount", "'5' AS transaction_rating",
    ],
    "shoppers": ["CAST(id AS string) AS customer_id", "'Male' AS gender", "'30' AS age"],
}


@pytest.mark.parametrize("job, tables, rows", [
    (glucose.glucose_late_reading_windows, LINES, "sum(readings)"),
    (supercomputers.count_by_maker, SYSTEMS, "sum(systems)"),
    (supercomputers.mean_speed_by_country, SYSTEMS, "sum(systems)"),
    (shoppers.shopper_payment_join, PAYMENTS, "count(*)"),
])
def test_many_files_take_few_batches(spark, tmp_path, monkeypatch, job, tables, rows):
    for name, columns in tables.items():
        spark.range(0, ROWS, 1, FILES).selectExpr(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    drain, batches = runner.drain, []

    def counting(*args, **kwargs):
        query = drain(*args, **kwargs)
        batches.extend(p for p in query.recentProgress if p.numInputRows)
        return query

    monkeypatch.setattr(runner, "drain", counting)
    assert job(spark, str(tmp_path)).selectExpr(rows).first()[0] == ROWS
    assert 1 <= len(batches) <= 10
