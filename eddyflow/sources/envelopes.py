"""Read messages of any installed format as a stream that one decoder understands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def envelope_stream(
    spark: SparkSession, fmt: str, path: str | None, schema: str | None, columns: dict[str, str], **options: str
) -> DataFrame:
    """A stream of the format ``fmt`` with ``columns``, given as SQL over the source's own.

    ``columns`` maps the names that a decoder reads, such as ``value``, to
    expressions.  File formats need a ``path`` and a ``schema``; message buses have
    a schema of their own and take ``options``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    rows = reader.load(path) if path else reader.load()
    return rows.select(*[F.expr(expression).alias(name) for name, expression in columns.items()])
