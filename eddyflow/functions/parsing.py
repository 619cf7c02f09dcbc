"""Strict text-to-type parsing as native Spark column expressions.

Source systems deliver numbers, sequences and times as text, often dirty.
Each parser accepts one well-defined form and returns null for anything
else, so a bad field never fails a job (ANSI mode stays on) and never
silently turns into a wrong value.  All of them stay inside whole-stage
code generation: regular-expression guards plus ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional minus, digits, then optionally a point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Digits only (no sign).
DIGITS = r"^[0-9]+\z"
# Optional minus and digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# ISO-8601 date-time with 'T', optional fraction, and 'Z' or a numeric offset.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)
# 'yyyy-MM-dd HH:mm:ss' with no zone.
SPACED_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# 'yyyy-MM-dd'.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed plain decimal text, rounded half up to ``scale`` places.

    '1,234.50', '1e5', 'N/A' and empty text give null; so does a value too
    large for the precision.  Spark's decimal cast rounds half up.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(DecimalType(precision, scale)))


def plain_double(c: Column | str) -> Column:
    """Trimmed plain decimal text as the nearest double, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def digits_number(c: Column | str, trim: bool = True, type_name: str = "bigint") -> Column:
    """Digits-only text ('007' is 7) as an integer type, else null."""
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t.rlike(DIGITS), t.try_cast(type_name))


def signed_integer(c: Column | str, type_name: str = "int") -> Column:
    """Optional minus and digits as an integer type ('12.5' gives null)."""
    t = _col(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(type_name))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 date-time with an explicit zone as a UTC instant, else null."""
    t = _col(c)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def spaced_utc_datetime(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC, independent of the session zone.

    Impossible dates (month 13, 30 February) give null.
    """
    t = _col(c)
    as_iso = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    return F.when(t.rlike(SPACED_DATETIME), as_iso.try_cast("timestamp"))


def stored_instant(c: Column | str) -> Column:
    """Either an ISO-8601 instant or a zone-less 'yyyy-MM-dd HH:mm:ss' in UTC."""
    t = _col(c)
    return F.coalesce(iso_instant(t), spaced_utc_datetime(t))


def iso_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' as a date; invalid calendar dates give null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def failed(raw: Column | str, parsed: Column) -> Column:
    """True when a non-null source field did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and 'Z'.

    Relies on the session zone being UTC (see ``eddyflow.session.prepare``).
    """
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def with_json_members(
    df: DataFrame, payload: str, keep: list[str], members: dict[str, str | Callable[[Column], Column]]
) -> DataFrame:
    """Keep some columns and add members of the JSON object in ``payload``.

    ``is_parsed`` tells whether the payload is one JSON object and nothing else; all
    members are null where it is not.  ``members`` gives each one's type, where
    ``string`` takes any value as text, or a function of its variant, which keeps
    every digit of a number and tells it from text.

    The payload is parsed inside brackets, as a list, because the parser would
    ignore what follows a complete value.  The result passes through a generator,
    which filters are not pushed below, so it is parsed once.
    """
    text = F.col(payload).cast("string")
    fields = ", ".join(f"`{name}`: {'variant' if callable(kind) else kind}" for name, kind in members.items())
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", strict)

    def alone(found: Column) -> Column:
        is_object = (F.size(found) == 1) & found[0].isNotNull()
        values = {m: kind(found[0][m]) if callable(kind) else found[0][m] for m, kind in members.items()}
        return F.struct(*[F.when(is_object, v).alias(m) for m, v in values.items()], is_object.alias("is_parsed"))

    return df.select(*keep, F.inline(F.transform(F.array(listed), alone)))


def exact_text(value: Column) -> Column:
    """A variant as text; null for a number in exponent form."""
    return F.when(F.schema_of_variant(value) != "DOUBLE", F.try_variant_get(value, "$", "string"))


def number_only(value: Column) -> Column:
    """A variant as a 32-bit float if it is a number, else null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", "float"))
