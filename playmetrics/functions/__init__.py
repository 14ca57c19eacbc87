"""Scalar column expressions, all built from JVM-side Spark functions."""

from playmetrics.functions.columns import (
    AGE_BANDS,
    SECONDS_PER_HOUR,
    age_band,
    age_band_order,
    epoch_seconds,
    is_decimal_text,
    is_integer_text,
    parse_listen_time,
    session_id,
    utc_date,
    utc_hour,
)

__all__ = [
    "AGE_BANDS",
    "SECONDS_PER_HOUR",
    "age_band",
    "age_band_order",
    "epoch_seconds",
    "is_decimal_text",
    "is_integer_text",
    "parse_listen_time",
    "session_id",
    "utc_date",
    "utc_hour",
]
