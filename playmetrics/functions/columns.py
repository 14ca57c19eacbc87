"""Column expressions shared by the jobs.

Dates and hours are derived from whole epoch seconds with integer arithmetic,
so they are UTC calendar values whatever ``spark.sql.session.timeZone`` the
session runs with, and they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Listener age bands: right-closed intervals (low, high] and their labels, in
# band order. Ages 1-17 fall in the first band; 0, negatives, ages above 100
# and null get no band.
AGE_BANDS = [
    (0, 25, "18-25"),
    (25, 35, "26-35"),
    (35, 45, "36-45"),
    (45, 55, "46-55"),
    (55, 65, "56-65"),
    (65, 100, "66+"),
]

# Text metrics: an optional sign and digits, or a finite decimal number,
# plain or with an exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC; fractions are dropped."""
    return F.unix_seconds(_col(ts))


def parse_listen_time(text: str | Column, on_error: str = "null",
                      pattern: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> Column:
    """Text in UTC to a timestamp. ``on_error='null'`` turns malformed text into
    null; ``'raise'`` fails the query on it (as a strict load should)."""
    zoned = F.concat(_col(text), F.lit("+00:00"))
    fmt = F.lit(pattern + "XXX")
    if on_error == "raise":
        parsed = F.try_to_timestamp(zoned, fmt)
        return F.when(_col(text).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("malformed listen_time: "), _col(text))))
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return F.try_to_timestamp(zoned, fmt)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    seconds_of_day = F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY))
    return F.floor(seconds_of_day / SECONDS_PER_HOUR).cast("int")


def age_band(age: str | Column, bands=AGE_BANDS) -> Column:
    """Label of the right-closed band holding ``age``; null outside all bands."""
    age = _col(age)
    expr = None
    for low, high, label in bands:
        cond = (age > low) & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band_order(label: str | Column, bands=AGE_BANDS) -> Column:
    """Position of a band label in band order (0 for the first band)."""
    label = _col(label)
    expr = None
    for pos, (_, _, name) in enumerate(bands):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr


def is_integer_text(text: str | Column) -> Column:
    """True when the trimmed text is an optional sign followed by digits."""
    return F.coalesce(F.trim(_col(text)).rlike(INTEGER_TEXT), F.lit(False))


def is_decimal_text(text: str | Column) -> Column:
    """True when the trimmed text is a finite decimal number, plain or with exponent."""
    return F.coalesce(F.trim(_col(text)).rlike(DECIMAL_TEXT), F.lit(False))


def session_id(user_id: str | Column, ts: str | Column) -> Column:
    """``<user_id>-<yyyy-MM-dd HH:mm:ss>`` label of a play, in the session time zone."""
    return F.concat_ws("-", _col(user_id).cast("string"), F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"))
