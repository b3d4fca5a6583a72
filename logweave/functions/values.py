"""Strict parsing of text fields into typed values.

Each helper returns NULL when the text is not an exact instance of the
expected form, so callers can separate valid from invalid records without
exceptions (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_value(text: Column | str) -> Column:
    """A 64-bit integer written in plain decimal digits, optionally negative."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def date_value(text: Column | str) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def decimal_value(text: Column | str) -> Column:
    """A finite decimal number (digits with an optional point), as a double.

    Digit strings too long for a double would cast to infinity; they are rejected.
    """
    text = _col(text)
    value = text.try_cast("double")
    finite = (value != F.lit(float("inf"))) & (value != F.lit(float("-inf")))
    return F.when(text.rlike(DECIMAL_TEXT) & finite, value)


def utc_datetime_value(text: Column | str, allow_t: bool = False) -> Column:
    """A UTC time written as 'YYYY-MM-DD HH:MM:SS' (or with 'T' when allowed).

    Parsed with an explicit zero offset, so the session time zone plays no part.
    """
    text = _col(text)
    pattern = DATETIME_TEXT if allow_t else DATETIME_TEXT.replace("[ T]", " ")
    normalized = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("+0000"))
    return F.when(text.rlike(pattern), F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssZ")))


def iso_utc_text(text: Column | str) -> Column:
    """Restate a validated 'YYYY-MM-DD?HH:MM:SS' UTC time as ISO-8601 with offset."""
    text = _col(text)
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("+00:00"))


# Largest magnitude of epoch milliseconds whose microseconds still fit in 64 bits.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def epoch_millis_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (independent of the session zone); NULL when out of range."""
    ms = _col(ms)
    return F.when(F.abs(ms) <= MAX_EPOCH_MILLIS, F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant; NULL when out of range."""
    ms = _col(ms)
    days = F.floor(ms / 86_400_000)
    return F.when((F.abs(ms) <= MAX_EPOCH_MILLIS) & (F.abs(days) <= 2**31 - 1),
                  F.date_from_unix_date(days.cast("int")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (independent of the session zone)."""
    return utc_date_of_millis(F.unix_millis(_col(ts)))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """A timestamp rounded down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator rounded half up on the exact quotient, as a double.

    floor((2 * 10^places * n + d) / (2 * d)) is computed in exact integer
    arithmetic, so 29/200 gives 0.15 and 3/200 gives 0.02 (rounding the binary
    double would give 0.14 and 0.01). NULL when the denominator is 0 or NULL.
    """
    num, den = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    scale = 10 ** places
    top = num * (2 * scale) + den
    bottom = den * 2
    quotient = (top - F.pmod(top, bottom)) / bottom
    return F.when(den != 0, quotient / F.lit(float(scale)))
