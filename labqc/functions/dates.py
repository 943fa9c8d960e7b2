"""Date and time column expressions.

Labs write dates in several layouts. Each accepted layout is matched by a regular
expression and built with try_make_timestamp_ntz, so an impossible date (Feb 30,
hour 25) gives null instead of failing the job under ANSI mode. No time zone is
applied anywhere: deliverables carry local wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labqc.functions.text import col, ws_trim

# Month/day/year with a one- or two-digit hour, and year-month-day; minutes are two digits.
MDY_HM = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) (\d{1,2}):(\d{2})$"
ISO_HM = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})$"
MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"
MDY_FOUR_DIGIT_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

# Two-digit years from this value up belong to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = 69


def _int(c: Column) -> Column:
    return c.try_cast("int")


def full_year(year_text: Column) -> Column:
    """Four-digit year from two- or four-digit text."""
    y = _int(year_text)
    return (
        F.when(F.length(year_text) == 4, y)
        .when(y >= CENTURY_PIVOT, y + 1900)
        .otherwise(y + 2000)
    )


def _extract(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def _mdy_timestamp(t: Column, pattern: str, with_time: bool) -> Column:
    month, day, year = (_extract(t, pattern, i) for i in (1, 2, 3))
    hour = _int(_extract(t, pattern, 4)) if with_time else F.lit(0)
    minute = _int(_extract(t, pattern, 5)) if with_time else F.lit(0)
    return F.try_make_timestamp_ntz(full_year(year), _int(month), _int(day), hour, minute, F.lit(0))


def parse_lab_datetime(c) -> Column:
    """Read M/D/YYYY H:MM, M/D/YY H:MM or YYYY-MM-DD H:MM text as a zone-less timestamp."""
    t = ws_trim(col(c))
    iso = F.try_make_timestamp_ntz(
        _int(_extract(t, ISO_HM, 1)),
        _int(_extract(t, ISO_HM, 2)),
        _int(_extract(t, ISO_HM, 3)),
        _int(_extract(t, ISO_HM, 4)),
        _int(_extract(t, ISO_HM, 5)),
        F.lit(0),
    )
    return F.when(t.rlike(MDY_HM), _mdy_timestamp(t, MDY_HM, True)).when(t.rlike(ISO_HM), iso)


def parse_mdy_date(c, two_digit_years: bool = True) -> Column:
    """Read M/D/YYYY (and, when allowed, M/D/YY) text as a date."""
    t = ws_trim(col(c))
    pattern = MDY if two_digit_years else MDY_FOUR_DIGIT_YEAR
    return F.when(t.rlike(pattern), F.to_date(_mdy_timestamp(t, pattern, False)))


def day_text(c) -> Column:
    """yyyyMMdd text of a date or timestamp."""
    return F.date_format(col(c), "yyyyMMdd")


def time_text(c) -> Column:
    """HH:mm:ss text of a timestamp."""
    return F.date_format(col(c), "HH:mm:ss")
