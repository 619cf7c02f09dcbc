"""Subscribe to a topic of a Kafka message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns of a message as the balance jobs name them, by their name at the source.
MESSAGE_COLUMNS = {
    "offset": "msg_offset", "partition": "msg_partition", "topic": "msg_topic",
    "key": "msg_key", "value": "msg_value", "timestamp": "msg_time",
}


def subscription(servers: str, topic: str, max_messages: int | None = None) -> dict[str, str]:
    """Source options that read a topic from its earliest message on.

    A checkpoint that has progress takes precedence over the starting point.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    return options | ({"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {})


def as_messages(rows: DataFrame) -> DataFrame:
    """Rename the source's columns to those that the balance decoder reads."""
    return rows.select(*[F.col(old).alias(new) for old, new in MESSAGE_COLUMNS.items()])


def message_stream(spark: SparkSession, servers: str, topic: str, max_messages: int | None = None) -> DataFrame:
    """A topic as a stream; needs the Spark Kafka connector on the classpath."""
    return as_messages(spark.readStream.format("kafka").options(**subscription(servers, topic, max_messages)).load())
