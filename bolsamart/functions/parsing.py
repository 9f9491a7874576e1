"""Parse numbers, dates and headers from text. Invalid input returns null and never raises.

Parsers validate the format first, because a plain cast would also accept '1e3', 'NaN' or '2024-1'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    lit,
    lower,
    regexp_like,
    regexp_substr,
    replace,
    translate,
    when,
)

# A sign, digits and a decimal comma, with '.' (and '%' for percentages) allowed anywhere between.
_LOCALE_NUMBER_PATTERN = r"\A\.*+[+-]?\.*+[0-9][0-9.]*+(?:,\.*+[0-9][0-9.]*+)?\z"
_PERCENT_PATTERN = (
    r"\A[ .%]*+[+-]?[.%]*+[0-9][0-9.%]*+(?:,[.%]*+[0-9][0-9.%]*+)?[ .%]*+\z"
)
_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(pattern))


def _normalize_decimal_separator(text: Column | str) -> Column:
    return replace(replace(text, lit(".")), lit(","), lit("."))


def locale_number(text: Column | str) -> Column:
    """Parse a Brazilian-formatted number as a double: '-1.234,56' becomes -1234.56."""
    return when(
        _matches_pattern(text, _LOCALE_NUMBER_PATTERN),
        _normalize_decimal_separator(text).cast("double"),
    )


def is_readable_percent(text: Column | str) -> Column:
    """Return whether `percent_fraction` can parse the text, or null for null input."""
    return _matches_pattern(text, _PERCENT_PATTERN)


def percent_fraction(text: Column | str, number_type: str = "double") -> Column:
    """Parse a Brazilian-formatted percentage as a fraction: '1.234,56%' becomes 12.3456."""
    percent = _normalize_decimal_separator(replace(text, lit("%"))).cast(number_type)
    return when(is_readable_percent(text), (percent / 100).cast(number_type))


def whole_number(text: Column | str) -> Column:
    """Parse a plain decimal like '200.0' as a 32-bit int (half-even rounding; null on overflow)."""
    decimal_value = regexp_substr(text, lit(_PLAIN_NUMBER_PATTERN)).try_cast(
        "decimal(38, 27)"
    )
    return bround(decimal_value).try_cast("int")


def iso_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return regexp_substr(text, lit(_ISO_DATE_PATTERN)).try_cast("date")


def header_name(text: Column | str) -> Column:
    """A page header as a column name: 'Dív.Brut/ Patrim.' is 'dívbrut__patrim'."""
    return translate(lower(text), " /.", "__")
