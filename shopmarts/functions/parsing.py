"""Column expressions that turn loosely formatted text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO date, optionally followed by a time (space or T separator, minutes,
# optional seconds with up to six fraction digits) and an ignored zone suffix.
ISO_DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
# First date-shaped substring, as used when hire dates carry surrounding words.
DATE_SUBSTRING_PATTERN = r"\d{4}-\d{2}-\d{2}"
# US month/day/year and day-month-abbreviation-year forms accepted for hire dates.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DAY_MONTH_NAME_PATTERN = r"^\d{2}-[A-Za-z]{3}-\d{4}\z"
# A plain signed decimal number: digits with an optional point, nothing else.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
# Characters kept from an expense amount before it is read as a number.
AMOUNT_STRIP_PATTERN = r"[^0-9.-]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c, trim: bool = True) -> Column:
    """Parse an ISO date or date-time to ``timestamp_ntz``; anything else is NULL.

    The zone suffix is dropped, not applied.  Impossible dates such as
    February 30 are NULL.  With ``trim`` surrounding spaces are ignored.
    """
    s = F.trim(_col(c)) if trim else _col(c)
    # The date group is non-empty exactly when the whole text has an ISO shape;
    # the zone suffix is left out of the rebuilt text.
    day = F.regexp_extract(s, ISO_DATETIME_PATTERN, 1)
    clock = F.regexp_extract(s, ISO_DATETIME_PATTERN, 2)
    text = F.concat(day, F.when(clock != "", F.concat(F.lit(" "), clock)).otherwise(F.lit("")))
    return F.when(day != "", text.try_cast(T.TimestampNTZType()))


def whole_text_date(c) -> Column:
    """Parse text that is entirely a date: ISO date or date-time, M/d/yyyy or dd-MMM-yyyy.

    Text with anything around the date, or an impossible date, is NULL.
    """
    s = _col(c)
    return F.coalesce(
        iso_timestamp(s, trim=False).cast(T.DateType()),
        F.when(s.rlike(US_DATE_PATTERN), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(DAY_MONTH_NAME_PATTERN), F.try_to_date(s, "dd-MMM-yyyy")),
    )


def embedded_iso_date(c) -> Column:
    """The first ``yyyy-MM-dd`` substring of the text as a date; NULL if absent or impossible."""
    return F.regexp_substr(_col(c), F.lit(DATE_SUBSTRING_PATTERN)).try_cast(T.DateType())


def plain_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Text that is a plain signed decimal number, rounded half up; otherwise NULL.

    Currency marks, thousands separators and words make the value NULL.
    """
    s = _col(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast(T.DecimalType(precision, scale)))


def stripped_amount(c, precision: int = 10, scale: int = 2) -> Column:
    """Keep only digits, '.' and '-' and read the rest as a decimal, half away from zero.

    NULL when what remains is not a number or does not fit the type.
    """
    return F.regexp_replace(_col(c), AMOUNT_STRIP_PATTERN, "").try_cast(T.DecimalType(precision, scale))


def is_blank(c) -> Column:
    """NULL, empty, or only spaces."""
    return F.nullif(F.trim(_col(c)), F.lit("")).isNull()
