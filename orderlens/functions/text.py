"""Parsing and formatting of text cells.

Attribute values are free text.  Numbers are read only when they are plain
decimals, so that '1.250.000', '1e5' or 'n/a' never turn into a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional '-', 1 to 16 digits, optionally '.' and one or two digits,
# with white space allowed around it.
PLAIN_DECIMAL_PATTERN = r"^\s*(-?[0-9]{1,16}(\.[0-9]{1,2})?)\s*$"
# Whole numbers written with ASCII digits only.
DIGITS_PATTERN = r"\A[0-9]+\z"
# The sheet's time format.
SHEET_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(value: Column | str) -> Column:
    """True when the text is a plain decimal; NULL for NULL text."""
    return _col(value).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal(value: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The text as DECIMAL(18,2) when it is a plain decimal, else NULL."""
    value = _col(value)
    number = F.regexp_extract(value, PLAIN_DECIMAL_PATTERN, 1)
    return F.when(value.rlike(PLAIN_DECIMAL_PATTERN),
                  number.try_cast(f"decimal({precision},{scale})"))


def digits_to_long(value: Column | str) -> Column:
    """The text as BIGINT when it is all ASCII digits, else NULL."""
    value = _col(value)
    return F.when(value.rlike(DIGITS_PATTERN), value.try_cast("bigint"))


def format_sheet_time(ts: Column | str) -> Column:
    """A zone-less timestamp as 'MM/dd/yyyy HH:mm:ss'; NULL stays NULL.

    Built from the time's fields, so the session time zone and its
    daylight-saving gaps cannot shift the printed value.
    """
    ts = _col(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(two(F.month(ts)), F.lit("/"), two(F.dayofmonth(ts)), F.lit("/"),
                    F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(" "),
                    two(F.hour(ts)), F.lit(":"), two(F.minute(ts)), F.lit(":"), two(F.second(ts)))


SHEET_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def parse_sheet_time(text: Column | str) -> Column:
    """'MM/dd/yyyy HH:mm:ss' text as TIMESTAMP_NTZ; NULL when it does not parse
    or names no real time.  Independent of the session time zone."""
    text = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, SHEET_TIME_PATTERN, i).try_cast("int")

    return F.when(text.rlike(SHEET_TIME_PATTERN),
                  F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), part(6)))


def hour_start(ts: Column | str) -> Column:
    """A zone-less time truncated to its hour, as TIMESTAMP_NTZ.

    Built from the time's fields: truncating through the session time zone
    would move times inside a daylight-saving gap.
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def format_short_time(ts: Column | str) -> Column:
    """A zone-less time as 'M/d/yyyy H:mm:ss' (no leading zeros on month, day, hour)."""
    ts = _col(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(F.month(ts).cast("string"), F.lit("/"), F.dayofmonth(ts).cast("string"), F.lit("/"),
                    F.year(ts).cast("string"), F.lit(" "), F.hour(ts).cast("string"), F.lit(":"),
                    two(F.minute(ts)), F.lit(":"), two(F.second(ts)))


def month_start(ts: Column | str) -> Column:
    """First day of the time's month, as DATE."""
    return F.trunc(_col(ts).cast("date"), "month")
