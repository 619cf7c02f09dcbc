"""Late rows, delivery to several sinks, files that arrive, and rows that fail."""

from __future__ import annotations

import json
from eddyflow.sources import messages
from eddyflow.streaming import sinks

# Texts made up to be hard to carry through a CSV file.
HARD_TEXTS = [None, "", " padded ", 'say "hi", ok', "a\\", "line\nbreak", "cr\r\nlf", "é,ü", '"', "\t", "#c"]


def _message_file(spark, folder: str, n: int, time: str) -> None:
    """Append one file with one made-up balance message of the given event time."""
    body = {"ACNT_ID_NUM": "1", "BALANCE": "1.00", "BALANCE_STATUS": "POSTED", "SEQ_NUM": str(n), "TIMESTAMP": time}
    row = spark.createDataFrame([(n, 0, json.dumps(body))], "msg_offset bigint, msg_partition int, value string")
    row.selectExpr("msg_offset", "msg_partition", "CAST(value AS BINARY) AS msg_value", "TIMESTAMP '2025-01-01' AS msg_time") \
        .coalesce(1).write.mode("append").parquet(folder)


def test_row_writer_reports_a_failing_row_and_goes_on(tmp_path):
    def render(row):
        return {"half": 1 / row}

    writer = sinks.RowFileWriter(f"file:{tmp_path}/out", render)
    writer.open(0, 0)
    for row in (1, 0, 2):
        writer.process(row)
    writer.close(None)
    written = (tmp_path / "out" / "part-e000000-p00000.jsonl").read_text().splitlines()
    assert [json.loads(line) for line in written] == [{"half": 1.0}, {"half": 0.5}]
    assert "ZeroDivisionError" in (tmp_path / "out" / "part-e000000-p00000.errors").read_text()


def test_subscription_starts_at_the_earliest_message(spark):
    options = messages.subscription("bus:9092", "account", 500)
    assert options["subscribe"] == "account" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "500"
    source = spark.sql("SELECT 1L AS offset, 0 AS partition, 't' AS topic, X'01' AS key, X'02' AS value, now() AS timestamp")
    assert messages.as_messages(source).columns == list(messages.MESSAGE_COLUMNS.values())
