"""Numeric cleaning of spend text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that stands for a missing or unreadable spend in silver tables.
SPEND_SENTINEL = -1.0

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _readable(trimmed: Column) -> Column:
    return trimmed.rlike(_DECIMAL) | (trimmed == F.lit("NaN"))


def parse_spend(text, sentinel: float = SPEND_SENTINEL, strict: bool = False) -> Column:
    """Trimmed decimal text (or ``NaN``) as a double; anything else is the sentinel.

    Thousands separators, ``n/a``, empty text and null all become the sentinel. With ``strict`` any such text
    fails the job, and only null becomes the sentinel.
    """
    t = F.trim(_col(text))
    spend = F.when(_readable(t), t.try_cast("double"))
    if strict:
        spend = spend.when(t.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), t)).cast("double"))
    return spend.otherwise(F.lit(float(sentinel)))


def is_spend_missing(text) -> Column:
    """True when ``parse_spend`` would give the sentinel for this text."""
    t = F.trim(_col(text))
    return F.coalesce(~_readable(t), F.lit(True))


def valid_spend(value) -> Column:
    """The spend when it is a real positive amount, else null.

    Sentinels, zero, negatives and NaN are not valid spends.
    """
    v = _col(value)
    return F.when((v > 0) & ~F.isnan(v), v)
