"""Shopper payments: payment lines from CSV files joined to a shopper dimension.

Payment files stream in (``file_name``, ``arrived_at``) with text fields;
shoppers are a static dimension read with a fixed schema.  The join is a
stream-static inner join on the exact ``customer_id`` text.  Aggregates are
per gender or age band -- a handful of groups -- so partial aggregation
reduces each task to a few rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow import session
from eddyflow.functions import parsing as P
from eddyflow.functions.scalars import band
from eddyflow.operators import windows
from eddyflow.sources.tables import read_table, stream_table
from eddyflow.streaming import runner

PAIR_COLUMNS = ["customer_id", "gender", "age", "transaction_amount", "transaction_rating", "file_name", "arrived_at"]

# Age bands: below 25, 25 to 39, 40 and above.
AGE_EDGES = [25, 40]
AGE_LABELS = ["less than 25", "25 to 40", "more than 40"]

# Field names of a header line read as a data row.
HEADER_CUSTOMER_ID = "Customer_ID"

# Payment files that one micro-batch reads at most.
FILES_PER_BATCH = 100

_EXACT = (38, 18)  # precision for exact sums and means of amounts


def join_payments(payments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Inner join on exact customer id text; header rows and unknown ids drop out."""
    return payments.join(shoppers, "customer_id", "inner").select(*PAIR_COLUMNS)


def amount(c: str = "transaction_amount") -> Column:
    return P.plain_decimal(c, 30, 10)


def age_band(c: str = "age") -> Column:
    return band(P.digits_number(c, type_name="decimal(38,0)"), AGE_EDGES, AGE_LABELS)


def exact_mean_amount(amount_col: Column) -> tuple[Column, Column]:
    """(mean as double, mean rounded half up to 2 places as text).

    The amounts are summed as decimals and divided once at 18 decimal
    places, so the half-up rounding of the text sees the exact mean.
    """
    total = F.sum(amount_col).cast(f"decimal({_EXACT[0]},{_EXACT[1]})")
    n = F.count(amount_col)
    q = total / n.cast("decimal(20,0)")
    return q.cast("double"), F.round(q, 2).cast("decimal(38,2)").cast("string")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return join_payments(read_table(spark, data_dir, "shopper_payments"), read_table(spark, data_dir, "shoppers"))


def shopper_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment files streamed, a bounded number per batch, joined to shoppers.

    Each batch reads the shoppers again, so batches of single files would cost more
    than the payments themselves.
    """
    session.prepare(spark)
    work = session.work_dir(spark, "shopper_payment_join")
    payments = stream_table(spark, data_dir, "shopper_payments", max_files_per_trigger=FILES_PER_BATCH)
    joined = join_payments(payments, read_table(spark, data_dir, "shoppers"))
    return spark.read.parquet(runner.run_to_folder(joined, work)).select(*PAIR_COLUMNS)


def mean_payment_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean amount per stored gender, also as half-up two-decimal text."""
    amt = amount()
    mean, text = exact_mean_amount(amt)
    return _pairs(spark, data_dir).groupBy("gender").agg(
        F.count(amt).alias("payments"), mean.alias("mean_amount"), text.alias("mean_amount_text")
    )


def mean_rating_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per age band (null age is its own band)."""
    rating = P.digits_number("transaction_rating", type_name="decimal(38,0)").cast("double")
    return (
        _pairs(spark, data_dir)
        .groupBy(age_band().alias("age_band"))
        .agg(F.count(rating).alias("ratings"), F.avg(rating).alias("mean_rating"))
    )


def payment_band_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per age band over 2-minute windows sliding by 1 minute of arrival."""
    pairs = _pairs(spark, data_dir).select("arrived_at", age_band().alias("age_band"), amount().alias("amount"))
    mean, _ = exact_mean_amount(F.col("amount"))
    return windows.sliding_window(
        pairs.where(F.col("amount").isNotNull()),
        "arrived_at",
        "2 minutes",
        "1 minute",
        ["age_band"],
        [F.count(F.lit(1)).alias("payments"), mean.alias("mean_amount")],
    )


def validate_payment_lines(payments: DataFrame) -> DataFrame:
    """Typed payment lines with a reject reason (null when valid).

    Header handling is explicit: a line whose customer id is the header's
    field name is a header read as data and is rejected as ``header``.
    """
    cid = F.when(F.trim("customer_id").rlike(P.DIGITS), F.col("customer_id"))
    amt = P.plain_decimal("transaction_amount")
    rating_num = P.digits_number("transaction_rating", type_name="decimal(38,0)").cast("double")
    rating = F.when(rating_num.between(1, 5), rating_num).cast("int")
    reason = (
        F.when(F.col("customer_id") == HEADER_CUSTOMER_ID, F.lit("header"))
        .when(cid.isNull(), F.lit("bad_customer"))
        .when(amt.isNull(), F.lit("bad_amount"))
        .when(rating.isNull(), F.lit("bad_rating"))
    )
    return payments.select(
        "file_name",
        "arrived_at",
        cid.alias("customer_id"),
        amt.alias("amount"),
        rating.alias("rating"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def quarantine_rejected_lines(validated: DataFrame, path: str) -> None:
    """Append rejected lines with their reason to a quarantine folder."""
    validated.where(~F.col("is_valid")).write.mode("append").parquet(path)


def payment_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment line, typed, with its reject reason.

    Rejected lines are also written to a quarantine folder.
    """
    session.prepare(spark)
    validated = validate_payment_lines(read_table(spark, data_dir, "shopper_payments"))
    quarantine_rejected_lines(validated, session.work_dir(spark, "rejected-payments"))
    return validated


_DUCK_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(trim(transaction_amount) AS DECIMAL(20,6)) END"
)
_DUCK_AGE = "CASE WHEN regexp_full_match(trim(age), '[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END"
_DUCK_BAND = (
    f"CASE WHEN {_DUCK_AGE} IS NULL THEN NULL WHEN {_DUCK_AGE} < 25 THEN 'less than 25' "
    f"WHEN {_DUCK_AGE} < 40 THEN '25 to 40' ELSE 'more than 40' END"
)

PAYMENT_PAIRS_SQL = """
SELECT p.customer_id, s.gender, s.age, p.transaction_amount, p.transaction_rating, p.file_name, p.arrived_at
FROM shopper_payments p JOIN shoppers s ON p.customer_id = s.customer_id
"""

MEAN_PAYMENT_BY_GENDER_SQL = f"""
WITH p AS (SELECT gender, {_DUCK_AMOUNT} AS amt FROM ({PAYMENT_PAIRS_SQL})),
g AS (SELECT gender, count(amt) AS payments, sum(amt) AS total FROM p GROUP BY gender)
SELECT gender, payments,
       CASE WHEN payments > 0 THEN CAST(total AS DOUBLE) / payments END AS mean_amount,
       CASE WHEN payments > 0 THEN CAST(round(CAST(total AS DECIMAL(38,10)) / CAST(payments AS DECIMAL(38,10)), 2) AS VARCHAR) END AS mean_amount_text
FROM g
"""

MEAN_RATING_BY_AGE_BAND_SQL = f"""
WITH p AS (
  SELECT {_DUCK_BAND} AS age_band,
         CASE WHEN regexp_full_match(trim(transaction_rating), '[0-9]+') THEN TRY_CAST(trim(transaction_rating) AS INTEGER) END AS rating
  FROM ({PAYMENT_PAIRS_SQL}))
SELECT age_band, count(rating) AS ratings, avg(rating) AS mean_rating FROM p GROUP BY age_band
"""

PAYMENT_BAND_SLIDING_SQL = f"""
WITH p AS (SELECT arrived_at, {_DUCK_BAND} AS age_band, {_DUCK_AMOUNT} AS amt FROM ({PAYMENT_PAIRS_SQL})),
s AS (
  SELECT p.*, to_timestamp((floor(epoch_us(arrived_at) / 60000000) - k) * 60) AS window_start
  FROM p, range(0, 2) AS t(k) WHERE amt IS NOT NULL)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, age_band,
       count(*) AS payments, CAST(sum(amt) AS DOUBLE) / count(*) AS mean_amount
FROM s GROUP BY ALL
"""

PAYMENT_LINE_VALIDATION_SQL = """
WITH t AS (
  SELECT file_name, arrived_at, customer_id AS raw_id,
    CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN customer_id END AS customer_id,
    CASE WHEN regexp_full_match(trim(transaction_amount), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(transaction_amount) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(trim(transaction_rating), '[0-9]+') AND TRY_CAST(trim(transaction_rating) AS INTEGER) BETWEEN 1 AND 5
         THEN TRY_CAST(trim(transaction_rating) AS INTEGER) END AS rating
  FROM shopper_payments),
r AS (
  SELECT *, CASE WHEN raw_id = 'Customer_ID' THEN 'header' WHEN customer_id IS NULL THEN 'bad_customer'
                 WHEN amount IS NULL THEN 'bad_amount' WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM t)
SELECT file_name, arrived_at, customer_id, amount, rating, reason IS NULL AS is_valid, reason FROM r
"""
