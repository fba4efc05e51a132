"""Lenient parsers for free-text and spreadsheet-encoded form values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receipt time: year, month and day joined by "-" or "/" (the same one twice), then
# optionally " " or "T", hours:minutes:seconds and a fraction of a second.
RECEIVED_PATTERN = (r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})"
                    r"(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?$")

# Receipt time whose date ends with the year: two numbers and the year joined by the same "/",
# "-" or ".", then optionally " " or "T" and hours:minutes, with or without seconds.
YEAR_LAST_PATTERN = (r"^(\d{1,2})([-/.])(\d{1,2})\2(\d{4})"
                     r"(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$")

# First number in a text: optional minus, digits with grouping commas, optional fraction.
NUMBER_PATTERN = r"(-?(?:\d[\d,]*(?:\.\d*)?|\.\d+))"

# Spreadsheet serial dates count days from 1899-12-30; 25569 is the serial of 1970-01-01.
SERIAL_UNIX_EPOCH = 25569
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_received(text: Column | str) -> Column:
    """Parse a free-text receipt time into ``timestamp_ntz``; anything else gives NULL.

    Accepts ``y-M-d``, ``y/M/d``, either followed by `` `` or ``T`` and ``H:m:s`` with an
    optional fraction kept to the microsecond.  A date alone means midnight.  Impossible
    dates (31 February, day-first dates) give NULL instead of failing the query.
    """
    s = F.trim(_col(text))

    def part(i: int) -> Column:
        return F.regexp_extract(s, RECEIVED_PATTERN, i)

    matched = s.rlike(RECEIVED_PATTERN) & ((part(5) == "") | (part(7).cast("int") < 60))
    has_time = part(5) != ""
    fraction = F.rpad(F.substring(part(8), 1, 6), 6, "0")
    seconds = F.when(has_time, F.concat(part(7), F.lit("."), fraction)).otherwise(F.lit("0"))
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(3).cast("int"), part(4).cast("int"),
        F.when(has_time, part(5).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(6).cast("int")).otherwise(F.lit(0)),
        seconds.cast("decimal(16,6)"))
    return F.when(matched, ts)


def is_year_last(text: Column | str) -> Column:
    """True when a receipt time ends its date with the year, whatever order the rest has."""
    return F.coalesce(F.trim(_col(text)).rlike(YEAR_LAST_PATTERN), F.lit(False))


def parse_year_last(text: Column | str, month_first: bool) -> Column:
    """Parse a receipt time whose date ends with the year into ``timestamp_ntz``, reading the
    date day-first or month-first.  Other texts and impossible dates or times give NULL."""
    s = F.trim(_col(text))

    def part(i: int) -> Column:
        return F.regexp_extract(s, YEAR_LAST_PATTERN, i)

    def clock(i: int) -> Column:
        return F.when(part(i) == "", 0).otherwise(part(i).try_cast("int"))

    day, month = (part(3), part(1)) if month_first else (part(1), part(3))
    ts = F.try_make_timestamp_ntz(part(4).try_cast("int"), month.try_cast("int"),
                                  day.try_cast("int"), clock(5), clock(6),
                                  clock(7).cast("decimal(16,6)"))
    return F.when(is_year_last(s) & (clock(7) < 60), ts)


def first_number(text: Column | str) -> Column:
    """The first number in a text as a double, ignoring surrounding text and grouping
    commas ("about 7" -> 7.0, "1,250 staff" -> 1250.0); NULL when there is none."""
    token = F.regexp_extract(_col(text), NUMBER_PATTERN, 1)
    return F.when(token != "", F.replace(token, F.lit(","), F.lit("")).try_cast("double"))


def lenient_long(value: Column | str) -> Column:
    """Truncate a number (or numeric text) toward zero; unparsable values give NULL."""
    return _col(value).try_cast("double").try_cast("long")


def whole_number(text: Column | str) -> Column:
    """First number in a text, truncated toward zero to a long ("7.0" -> 7)."""
    return lenient_long(first_number(text))


def has_list_separator(text: Column | str) -> Column:
    """True when a hand-edited id list holds more than one entry ("," or ";")."""
    return _col(text).rlike("[,;]")


def week_of_year_blocks(day: Column | str) -> Column:
    """Week number counted in 7-day blocks from 1 January (31 December is week 53)."""
    return (F.floor((F.dayofyear(_col(day)) - 1) / 7) + 1).cast("int")


def week_midpoint(day: Column | str, years: Iterable[int] = (2023, 2024)) -> Column:
    """A fixed plotting date for the week of ``day``: 1 January + 7 * (week - 1) + 3 days.

    Only the listed years get a value, so plots over a chosen period line up by week.
    """
    d = _col(day)
    mid = F.date_add(F.trunc(d, "year"), (week_of_year_blocks(d) - 1) * 7 + 3)
    return F.when(F.year(d).isin(list(years)), mid)


def serial_to_millis(serial: Column | str) -> Column:
    """Unix milliseconds of a spreadsheet serial date-time, rounded to the millisecond."""
    return F.round((_col(serial) - SERIAL_UNIX_EPOCH) * MILLIS_PER_DAY).cast("long")


def millis_to_timestamp_ntz(millis: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of Unix milliseconds, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", millis,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def serial_to_timestamp(serial: Column | str) -> Column:
    """Spreadsheet serial date-time (days since 1899-12-30) to ``timestamp_ntz``."""
    return millis_to_timestamp_ntz(serial_to_millis(serial))


def format_datetime(ts: Column | str) -> Column:
    """Readable ``yyyy-MM-dd HH:mm:ss`` text of a timestamp (fractions truncated)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


MICROS_PER = {"second": 1_000_000.0, "minute": 60_000_000.0, "hour": 3_600_000_000.0,
              "day": 86_400_000_000.0}


def time_between(earlier: Column | str, later: Column | str, unit: str = "second") -> Column:
    """Time from ``earlier`` to ``later`` in ``unit`` as a double: exact microseconds
    divided once by the unit's length."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / MICROS_PER[unit]


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double (microsecond precision)."""
    return time_between(earlier, later, "second")
