"""Parsing of messy numbers and dates into typed columns.

Everything is a native Column expression built from ``regexp``/``try_cast``
so it stays inside whole-stage code generation; no Python runs per row.
ANSI mode is on in Spark 4, so only ``try_`` casts are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import WHITESPACE_CHARS, clean_text

MONEY_TYPE = "decimal(18,4)"

# A plain or exponent decimal, after commas and white space are removed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Excel stores a date as days after 1899-12-30, the fraction being the time of day.
EXCEL_EPOCH = "1899-12-30 00:00:00"
SERIAL_MIN = 1
SERIAL_MAX = 80000
MICROS_PER_DAY = 86_400_000_000

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
COMPACT_DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_number(c: Column | str) -> Column:
    """Remove commas (always thousands separators) and every white-space character."""
    return F.translate(_col(c), "," + WHITESPACE_CHARS, "")


def number_from_stripped(s: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Cast a stripped plain or exponent decimal, rounding half up; anything else is null."""
    s = _col(s)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(data_type)).otherwise(F.lit(None).cast(data_type))


def parse_number(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Read a messy numeric cell as a decimal.

    Commas (always thousands separators) and all white space are removed, then a
    plain or exponent decimal is cast, rounding half up to the type's scale.
    Anything else, such as ``(5)``, ``5-``, ``12d``, ``NaN`` or ``#VALUE!``, and any
    value too large for the type, becomes null.
    """
    return number_from_stripped(strip_number(c), data_type)


def datetime_from_clean(s: Column | str) -> Column:
    """Read cleaned date text (trimmed, null tokens removed) as a zone-less timestamp.

    An ISO date or date-time; a number in [1, 80000], which is an Excel serial;
    ``M/d/yyyy``; ``yyyyMMdd``, unless it is such a serial.  Anything else, impossible
    calendar dates included, is null.  ``s`` should be a column reference: the
    expression refers to it many times.

    ISO dates come first because most cells hold one, and only text that looks like a
    number is cast to one: a failed cast costs more than all the patterns together.
    """
    s = _col(s)
    serial = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(22,10)"))
    is_serial = serial.between(SERIAL_MIN, SERIAL_MAX)
    serial_ts = F.timestamp_add(
        "MICROSECOND",
        F.round(serial * F.lit(MICROS_PER_DAY)).cast("bigint"),
        F.lit(EXCEL_EPOCH).cast("timestamp_ntz"),
    )
    us_iso = F.concat_ws(
        "-",
        F.regexp_extract(s, US_DATE_PATTERN, 3),
        F.lpad(F.regexp_extract(s, US_DATE_PATTERN, 1), 2, "0"),
        F.lpad(F.regexp_extract(s, US_DATE_PATTERN, 2), 2, "0"),
    )
    compact_iso = F.concat_ws(
        "-",
        F.regexp_extract(s, COMPACT_DATE_PATTERN, 1),
        F.regexp_extract(s, COMPACT_DATE_PATTERN, 2),
        F.regexp_extract(s, COMPACT_DATE_PATTERN, 3),
    )
    return (
        F.when(s.rlike(ISO_DATE_PATTERN) | s.rlike(ISO_DATETIME_PATTERN), s.try_cast("timestamp_ntz"))
        .when(is_serial, serial_ts)
        .when(s.rlike(US_DATE_PATTERN), us_iso.try_cast("timestamp_ntz"))
        .when(s.rlike(COMPACT_DATE_PATTERN), compact_iso.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_datetime(c: Column | str) -> Column:
    """Read a messy date cell as a zone-less timestamp (time of day kept); see ``datetime_from_clean``."""
    return datetime_from_clean(clean_text(c))


def to_calendar_date(c: Column | str) -> Column:
    """Drop the time of day of a zone-less timestamp."""
    return _col(c).cast("date")
