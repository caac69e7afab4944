"""Lenient type conversions for registry strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+(\.[0-9]*)?\s*\z"
_BARE_FRACTION_PATTERN = r"\A\s*[+-]?\.[0-9]+\s*\z"
_AMOUNT_PATTERN = r"\A\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\s*\z"
_NUMBER_PATTERN = r"(?i)\A\s*([+-]?(([0-9]+([.,][0-9]*)?|[.,][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\s*\z"
_DATE_SINCE_1900_PATTERN = r"\A(19|[2-9][0-9])[0-9]{6}\z"
_SECONDS_PER_DAY = 86_400


def lenient_int(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding whitespace and any fraction: ' 03', '+3' and '3.7' all give 3."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_INTEGER_PATTERN), integer_part).when(
        text.rlike(_BARE_FRACTION_PATTERN), 0
    )


def decimal_comma(text: Column, dtype: str = "float") -> Column:
    """Parse a number with a decimal comma and an optional exponent. Float types also accept 'NaN' and 'Infinity'.

    Return null for thousands separators ('1.000,50'), and for '12f' and '0x1p3', which a plain cast would accept.
    """
    return F.when(
        text.rlike(_NUMBER_PATTERN), _normalise_decimal_separator(text).try_cast(dtype)
    )


def exact_amount(text: Column) -> Column:
    """Parse a plain numeric amount with at most one decimal comma or point, rounding half away from zero to cents."""
    return F.when(
        text.rlike(_AMOUNT_PATTERN),
        _normalise_decimal_separator(text).try_cast(AMOUNT_TYPE),
    )


def intended_amount(text: Column) -> Column:
    """Parse a best-effort amount, ignoring any sign, currency symbol or thousands separators, as in 'R$ 1.000,50'."""
    return F.abs(
        F.coalesce(
            exact_amount(text), exact_amount(F.regexp_replace(text, r"R\$|\.", ""))
        )
    )


def compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date, returning null if it is invalid or before 1900."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DATE_SINCE_1900_PATTERN), iso_date.try_cast("date"))


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def _normalise_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
