"""Read a database table over several connections at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """Conditions that deal all rows of a table to ``parts`` reads by a whole-number key.

    Every row meets exactly one of them: rows without a key go with the first, and
    the outer ranges are open, so keys added after ``low`` and ``high`` were read count too.
    """
    cuts = [] if low is None else sorted({low + (high + 1 - low) * i // parts for i in range(1, parts)} - {low})
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def read_database_table(
    spark: SparkSession, url: str, table: str, key: str, parts: int = 16, properties: dict[str, str] | None = None
) -> DataFrame:
    """A database table, read by ``parts`` tasks, each with a range of the whole-number column ``key``.

    Names are put into the statements as they are, so quote them where the database needs it.
    """
    ends = spark.read.jdbc(url, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends", properties=properties).first()
    return spark.read.jdbc(url, table, predicates=key_ranges(key, ends[0], ends[1], parts), properties=properties)
