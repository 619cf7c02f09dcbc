"""Profile tables of text columns, so that a type can be chosen for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions import parsing as P
from eddyflow.sources.tables import read_table

# Kinds of values, in the order in which they are tried and in which ties are settled.
KINDS = ["integer", "decimal", "date", "timestamp", "text"]
CSV_EXPORTS = ("stock_quotes", "shoppers", "shopper_payments", "accounts")


def value_kind(value):
    """The first kind that a trimmed text fits; leading zeros make a number text."""
    instant = F.coalesce(P.spaced_utc_datetime(value), F.when(value.rlike(r"^[^+]*Z\z") & ~value.contains("."), P.iso_instant(value)))
    return (
        F.when(value.rlike(r"^-?(0|[1-9][0-9]*)\z"), "integer").when(value.rlike(r"^-?(0|[1-9][0-9]*)\.[0-9]+\z"), "decimal")
        .when(P.iso_date(value).isNotNull(), "date").when(instant.isNotNull(), "timestamp").otherwise("text")
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """One row for each text column of a table, whatever its schema.

    ``main_kind`` is the commonest kind of value.  ``misfits`` counts the values of other
    kinds, which reading the column as its main kind would break, and ``top_misfit``
    is the commonest of them.  Equal values are summed up before they are judged.
    """
    columns = [f.name for f in table.schema if f.dataType.simpleString() == "string"]
    counted = table.select(*columns).unpivot([], columns, "column_name", "value").groupBy(
        "column_name", F.trim("value").alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))
    is_value = F.col("value") != ""
    by_kind = counted.withColumn("kind", F.when(is_value, F.array_position(F.array(*map(F.lit, KINDS)), value_kind(F.col("value"))))).groupBy(
        "column_name", "kind"
    ).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("top"),
    )
    found = by_kind.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).alias("valueless"),
        F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct((-F.col("n")).alias("n"), "kind", "top")))).alias("kinds"),
    )
    others = F.slice("kinds", 2, len(KINDS))
    return found.select(
        "column_name", "row_count", "nulls", (F.col("valueless") - F.col("nulls")).alias("empties"),
        F.get(F.array(*map(F.lit, KINDS)), (F.get("kinds", 0)["kind"] - 1).cast("int")).alias("main_kind"),
        F.aggregate(others, F.lit(0).cast("bigint"), lambda total, k: total - k["n"]).alias("misfits"),
        F.array_min(F.transform(others, lambda k: k["top"]))["value"].alias("top_misfit"),
    )


def csv_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the text columns of all exported tables."""
    session.prepare(spark)
    profiles = [profile_columns(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in CSV_EXPORTS]
    return reduce(DataFrame.union, profiles)


def _column_sql(table: str, column: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, \"{column}\" AS raw FROM {table}"


_EXPORT_COLUMNS = {
    "stock_quotes": "quote_date open_price high_price low_price close_price adj_close volume ticker",
    "shoppers": "customer_id gender age",
    "shopper_payments": "file_name customer_id transaction_amount transaction_rating",
    "accounts": "acnt_id_num shdw_bal_amt shdw_bal_dttm shdw_bal_seq ldgr_bal_amt ldgr_bal_dttm ldgr_bal_seq",
}

EXPORT_PROFILE_SQL = f"""
WITH v AS ({" UNION ALL ".join(_column_sql(t, c) for t, cs in _EXPORT_COLUMNS.items() for c in cs.split())}),
k AS (
  SELECT *, trim(raw) AS value, CASE
    WHEN raw IS NULL OR trim(raw) = '' THEN NULL
    WHEN regexp_full_match(trim(raw), '-?(0|[1-9][0-9]*)') THEN 1
    WHEN regexp_full_match(trim(raw), '-?(0|[1-9][0-9]*)\\.[0-9]+') THEN 2
    WHEN regexp_full_match(trim(raw), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(trim(raw) AS DATE) IS NOT NULL THEN 3
    WHEN regexp_full_match(trim(raw), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9:]{{8}}|T[0-9:]{{8}}Z)')
      AND TRY_CAST(trim(raw) AS TIMESTAMPTZ) IS NOT NULL THEN 4
    ELSE 5 END AS kind FROM v
), m AS (
  SELECT table_name, column_name, kind FROM k WHERE kind IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, kind) = 1
), t AS (
  SELECT table_name, column_name, value FROM k JOIN m USING (table_name, column_name) WHERE k.kind <> m.kind GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE raw IS NULL) AS nulls,
  count(*) FILTER (WHERE k.value = '') AS empties, ['integer', 'decimal', 'date', 'timestamp', 'text'][any_value(m.kind)] AS main_kind,
  count(*) FILTER (WHERE k.kind <> m.kind) AS misfits, any_value(t.value) AS top_misfit
FROM k LEFT JOIN m USING (table_name, column_name) LEFT JOIN t USING (table_name, column_name) GROUP BY ALL
"""
