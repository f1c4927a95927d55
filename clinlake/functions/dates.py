"""Date and time expressions.

All parsers are lenient by default: text that does not match gives null instead of
failing the job, whatever the session's ANSI setting. Patterns are guarded by regular
expressions so that the result does not depend on parser leniency.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the start and the end of a claims reporting period.
PERIOD_SEPARATOR = " - "

# Age bands of the cohort summary, first match wins: (label, lowest age, highest age).
# The bands overlap on purpose: 35 is a young adult and 65 an adult.
AGE_BANDS = [
    ("Pediatric (0-17)", None, 17),
    ("Young Adult (18-35)", 18, 35),
    ("Adult (35-65)", 35, 65),
]
# Label for every age no band takes, including an unknown age.
AGE_BAND_OTHERWISE = "Senior (65+)"

_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_ISO_DATE_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{1,2}$"
_MONTH_NAME_YEAR = r"^[A-Za-z]+ [0-9]{4}$"
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column, regex: str, pattern: str) -> Column:
    return F.when(text.rlike(regex), F.try_to_date(text, pattern))


def period_end(period) -> Column:
    """Text after the first period separator, up to the next one; null without it."""
    return F.try_element_at(F.split(_col(period), PERIOD_SEPARATOR), F.lit(2))


def period_start(period) -> Column:
    """Text before the first period separator; the whole text without one."""
    return F.substring_index(_col(period), PERIOD_SEPARATOR, 1)


def parse_service_date(text) -> Column:
    """Trimmed text as ``M/d/yyyy``, else ``yyyy-M-d``; anything else is null.

    Month and day take one or two digits, the year exactly four. Impossible
    dates such as 02/30 give null.
    """
    t = F.trim(_col(text))
    return F.coalesce(_guarded(t, _US_DATE, "M/d/yyyy"), _guarded(t, _ISO_DATE_LOOSE, "yyyy-M-d"))


def parse_partial_date(text) -> Column:
    """Trimmed text as ``yyyy-M-d``, ``yyyy-M`` or ``<Month name> yyyy``.

    A missing day becomes the first of the month. Month names are full English
    names in any letter case; abbreviations and bare years give null.
    """
    t = F.trim(_col(text))
    return F.coalesce(
        _guarded(t, _ISO_DATE_LOOSE, "yyyy-M-d"),
        _guarded(t, _YEAR_MONTH, "yyyy-M"),
        _guarded(t, _MONTH_NAME_YEAR, "MMMM yyyy"),
    )


def parse_iso_date_strict(text, strict: bool = False) -> Column:
    """Text written exactly ``yyyy-MM-dd`` that names a real date; else null.

    With ``strict`` any other text fails the job, and only null gives null.
    """
    t = _col(text)
    date = _guarded(t, _ISO_DATE_STRICT, "yyyy-MM-dd")
    if not strict:
        return date
    return F.when(t.isNotNull(), F.coalesce(date, F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: "), t))))


def parse_iso_instant(text) -> Column:
    """ISO-8601 instant with ``Z`` or a ``+hh:mm`` offset, as a timestamp; else null."""
    t = _col(text)
    return F.when(
        t.rlike(_ISO_INSTANT),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
    )


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def age_years(birth_date, as_of: _dt.date | Column, completed: bool = False) -> Column:
    """Age on ``as_of``, a date or a date column.

    By default the difference of calendar years, so a birthday later in the
    year already counts. With ``completed`` the number of full years lived.
    """
    b = _col(birth_date)
    as_of_col = F.lit(as_of)
    years = F.year(as_of_col) - F.year(b)
    if not completed:
        return years
    before_birthday = (F.month(b) > F.month(as_of_col)) | (
        (F.month(b) == F.month(as_of_col)) & (F.dayofmonth(b) > F.dayofmonth(as_of_col))
    )
    return years - F.when(before_birthday, 1).otherwise(0)


def age_band(age, bands=None, otherwise: str = AGE_BAND_OTHERWISE, null_label: str | None = None) -> Column:
    """Label for an age, first matching band wins; null age gets ``null_label`` or ``otherwise``."""
    a = _col(age)
    expr = None
    for label, low, high in bands or AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (a >= low)
        if high is not None:
            cond = cond & (a <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if null_label is not None:
        expr = expr.when(a.isNull(), null_label)
    return expr.otherwise(otherwise)
