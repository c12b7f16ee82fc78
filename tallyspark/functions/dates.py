"""Date-label parsing and calendar-month helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-label layouts, tried in this order: yyyy-MM-dd, M/d/yyyy
# (month first), d/M/yyyy (day first), dd-MMM-yy (English month
# abbreviation, year 2000 + yy).
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ABBREV_DATE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _midnight(y: Column, m: Column, d: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_date_label(c: Column, pattern: str | None = None) -> Column:
    """Midnight of the date a label denotes, as timestamp_ntz, else null.

    `pattern` is the one layout that dates have, in Spark's notation such as
    `d-MMM-yyyy`; without it, the layouts above are tried.

    Each label is read on its own: '1/2/2016' is 2 January (month first),
    '13/2/2016' is 13 February (day first because 13 is no month).
    """
    if pattern is not None:
        return F.try_to_date(c, pattern).cast("timestamp_ntz")
    iso = F.when(
        c.rlike(ISO_DATE),
        _midnight(_group(c, ISO_DATE, 1), _group(c, ISO_DATE, 2), _group(c, ISO_DATE, 3)),
    )
    a, b, y = (_group(c, SLASH_DATE, i) for i in (1, 2, 3))
    slash = F.when(c.rlike(SLASH_DATE), F.coalesce(_midnight(y, a, b), _midnight(y, b, a)))
    month_no = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(c, ABBREV_DATE, 2)),
    ).cast("int")
    abbrev = F.when(
        c.rlike(ABBREV_DATE) & (month_no > 0),
        _midnight(_group(c, ABBREV_DATE, 3) + 2000, month_no, _group(c, ABBREV_DATE, 1)),
    )
    return F.coalesce(iso, slash, abbrev)


def month_start(c: Column) -> Column:
    """First day of the calendar month of a timestamp_ntz, at 00:00 (ntz)."""
    return F.trunc(c, "month").cast("timestamp_ntz")


def next_month_start_utc(c: Column) -> Column:
    """First instant of the month after c's month, read as UTC (timestamp)."""
    nxt = F.add_months(F.trunc(c, "month"), 1)
    zero = F.lit(0)
    return F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(1), zero, zero, zero, F.lit("UTC"))
