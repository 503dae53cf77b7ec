"""Date and time columns that do not depend on the session time zone and never raise.

Lenient parsers return NULL for text that does not fit (``try_*`` functions), so they behave
the same whether ANSI mode is on or off. Anything described as "UTC" is computed from epoch
arithmetic, not from the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400

# Exact text shapes accepted by the strict parsers below.
DAY_MONTH_YEAR_SHAPE = r"^\d{2}\.\d{2}\.\d{4}$"
ISO_DATE_SHAPE = r"^\d{4}(-\d{2}(-\d{2})?)?$"
ISO_SECONDS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: _dt.date | str | None) -> Column:
    """A date literal; ``None`` means today's UTC date, read once on the driver."""
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(SECONDS_PER_DAY))


def parse_day_month_year(text: Column | str) -> Column:
    """Text in exactly the form dd.MM.yyyy as a date; NULL otherwise, or if impossible."""
    t = _col(text)
    return F.when(t.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_date(t, "dd.MM.yyyy"))


def parse_iso_date(text: Column | str) -> Column:
    """Text yyyy, yyyy-MM or yyyy-MM-dd (surrounding spaces ignored) as a date, else NULL.

    A missing month or day is taken as 1; impossible dates give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_SHAPE), t.try_cast("date"))


def parse_mixed_date(text: Column | str) -> Column:
    """Try dd.MM.yyyy first, then an ISO date; NULL when neither fits."""
    return F.coalesce(parse_day_month_year(text), parse_iso_date(text))


def whole_years_between(start: Column | str, as_of: Column) -> Column:
    """Whole years from ``start`` to ``as_of``: fractional months / 12, truncated toward zero.

    Two month-end days count as whole months (``months_between`` semantics).
    """
    return (F.months_between(as_of, _col(start)) / F.lit(12)).cast("int")


def parse_utc_seconds(text: Column | str) -> Column:
    """Text yyyy-MM-dd'T'HH:mm:ss read as a UTC wall-clock time; NULL if it does not fit.

    The shape is checked first, then the text with a 'Z' zone appended is cast, so the result
    does not depend on the session zone and impossible dates give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_SECONDS_SHAPE), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def strict_utc_epoch_seconds(text: Column | str) -> Column:
    """Like :func:`parse_utc_seconds` as epoch seconds, but raise on text that does not fit."""
    t = _col(text)
    parsed = parse_utc_seconds(t)
    failure = F.raise_error(
        F.concat(F.lit("text does not fit yyyy-MM-dd'T'HH:mm:ss: '"), t, F.lit("'"))
    )
    return F.when(t.isNotNull() & parsed.isNull(), failure.cast("bigint")).otherwise(
        F.unix_seconds(parsed)
    )


# Epoch milliseconds of the first and the last instant that a timestamp can show.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def truncate_to_minute(ts: Column | str) -> Column:
    """Start of the UTC minute holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(60)) * F.lit(60))


def millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction of a second; NULL outside the years 1 to 9999."""
    m = _col(millis)
    return F.when(m.between(*MILLIS_RANGE), F.timestamp_millis(m))


def format_epoch_millis_utc(millis: Column | str) -> Column:
    """Epoch milliseconds as UTC text MM-dd-yyyy HH:mm:ss, the fraction of a second dropped; NULL outside the
    years 1 to 9999."""
    m = F.when(_col(millis).between(*MILLIS_RANGE), _col(millis))
    secs = F.when(m >= 0, F.floor(m / F.lit(1000))).otherwise(F.ceil(m / F.lit(1000)))
    day = F.floor(secs / F.lit(SECONDS_PER_DAY))
    sod = secs - day * F.lit(SECONDS_PER_DAY)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(sod / 3600)), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), two(F.pmod(sod, F.lit(60)))
    )
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "MM-dd-yyyy")
    return F.when(m.isNotNull(), F.concat_ws(" ", date_text, clock))


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Read a timestamp's UTC wall-clock time as local time in ``zone``; return that instant."""
    return F.to_utc_timestamp(_col(ts), zone)


def utc_to_local(ts: Column | str, zone: str) -> Column:
    """Show an instant as the wall-clock time of ``zone`` (written as a UTC timestamp)."""
    return F.from_utc_timestamp(_col(ts), zone)


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, month and day of year of a date, as integers and as text (``MM`` padded, ``D`` not)."""
    c = _col(d)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day_of_year": F.dayofyear(c),
        "year_text": F.date_format(c, "yyyy"),
        "month_text": F.date_format(c, "MM"),
        "doy_text": F.date_format(c, "D"),
    }
