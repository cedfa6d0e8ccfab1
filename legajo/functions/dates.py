"""Date and timestamp helpers: strict report timestamps, lenient contract dates,
ISO checks for posted outcomes, and the reporting period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from legajo.functions.text import strip_ws

STRICT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STRICT_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_MDY = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"
_ISO_8601 = (r"^(\d{4})-(\d{2})-(\d{2})"
             r"(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6})\d*)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z")

# Spanish month names, January to December, as the portal labels payslip periods.
SPANISH_MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                  "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]
# English month names, January to December, as they appear in formatted period text.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]


def _int(c: Column) -> Column:
    return c.cast("int")


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar-checked date from parts; null when the parts name no real day."""
    return F.try_make_timestamp_ntz(_int(year), _int(month), _int(day),
                                    F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_strict_timestamp(c: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` exactly (two-digit fields, calendar-valid); else null.

    The pattern pins the layout; the cast then rejects impossible days and times.
    """
    return F.when(c.rlike(_STRICT_TS), c.try_cast("timestamp_ntz"))


def strict_timestamp_violation(c: Column) -> Column:
    """True for a non-null text that is not a valid strict timestamp; null text is fine."""
    return c.isNotNull() & parse_strict_timestamp(c).isNull()


def _prepared(c: Column) -> Column:
    return F.substring(F.replace(strip_ws(c), F.lit("/"), F.lit("-")), 1, 10)


def read_ymd(s: Column) -> Column:
    """``yyyy-M-d`` over the whole text, calendar-valid, else null."""
    return F.when(s.rlike(_YMD), s.try_cast("date"))


def read_month_first(s: Column) -> Column:
    """``M-d-yyyy`` over the whole text, calendar-valid, else null."""
    return F.when(s.rlike(_MDY), _make_date(F.regexp_extract(s, _MDY, 3),
                                            F.regexp_extract(s, _MDY, 1),
                                            F.regexp_extract(s, _MDY, 2)))


def read_day_first(s: Column) -> Column:
    """``d-M-yyyy`` over the whole text, calendar-valid, else null."""
    return F.when(s.rlike(_MDY), _make_date(F.regexp_extract(s, _MDY, 3),
                                            F.regexp_extract(s, _MDY, 2),
                                            F.regexp_extract(s, _MDY, 1)))


def prepared_date_text(c: Column) -> Column:
    """Strip surrounding white space, turn '/' into '-', keep the first 10 characters."""
    return _prepared(c)


def parse_date_lenient(c: Column, day_first: bool = False) -> Column:
    """Free-form date: ISO first, then month-first, then day-first (swapped with ``day_first``).

    '03/11/2025' reads as 2025-03-11, '17/11/2025' as 2025-11-17, and
    '2025-03-04 00:00:00' as 2025-03-04; unreadable text gives null.
    """
    s = _prepared(c)
    second, third = (read_day_first(s), read_month_first(s)) if day_first \
        else (read_month_first(s), read_day_first(s))
    return F.coalesce(read_ymd(s), second, third)


def is_ambiguous_date(c: Column) -> Column:
    """Whether free-form date text reads as two different days, month-first and day-first; never null."""
    s = _prepared(c)
    return F.coalesce(read_ymd(s).isNull() & (read_month_first(s) != read_day_first(s)), F.lit(False))


def parse_posted_date(c: Column) -> Column:
    """A posted outcome date: ``yyyy-M-d`` exactly, no surrounding text; else null."""
    return read_ymd(c)


def parse_iso8601(c: Column) -> Column:
    """ISO 8601 date or date-time; any offset is dropped and the wall clock kept.

    A date alone reads as midnight.  Text in any other layout gives null.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(c, _ISO_8601, i)
    has_time = g(4) != ""
    frac = F.rpad(g(7), 6, "0")
    secs = F.concat(F.when(has_time, g(6)).otherwise(F.lit("00")), F.lit("."),
                    F.when(g(7) != "", frac).otherwise(F.lit("000000"))).cast("decimal(8,6)")
    parsed = F.try_make_timestamp_ntz(
        _int(g(1)), _int(g(2)), _int(g(3)),
        F.when(has_time, _int(g(4))).otherwise(F.lit(0)),
        F.when(has_time, _int(g(5))).otherwise(F.lit(0)),
        secs)
    return F.when(c.rlike(_ISO_8601), parsed)


def format_ymd(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def to_date_value(as_of: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def previous_month(as_of: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First day 00:00:00 and last day 23:59:59 of the calendar month before ``as_of``."""
    d = to_date_value(as_of)
    this_month = dt.datetime(d.year, d.month, 1)
    last_day = this_month - dt.timedelta(seconds=1)
    return dt.datetime(last_day.year, last_day.month, 1), last_day


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def spanish_period_label(as_of: str | dt.date) -> str:
    """'Diciembre 2025' for any ``as_of`` in January 2026."""
    start, _ = previous_month(as_of)
    return f"{SPANISH_MONTHS[start.month - 1]} {start.year}"


def spanish_month_text(c: Column) -> Column:
    """Text that starts with an English month name gets that name replaced everywhere
    by the capitalised Spanish one; other text and null pass through."""
    out = c
    for en, es in zip(ENGLISH_MONTHS, SPANISH_MONTHS):
        out = F.when(c.startswith(en), F.replace(c, F.lit(en), F.lit(es))).otherwise(out)
    return out
