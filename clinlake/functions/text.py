"""Text cleaning: headers, blanks, missing-value tokens and key repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that pandas' CSV reader treats as missing by default; a profile
# counts these as missing exactly as written, without trimming.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Width of a facility key; shorter numeric ids lost their leading zeros.
FACILITY_ID_DIGITS = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header(name: str) -> str:
    """Spaces and hyphens become underscores, parentheses vanish, letters go lower case."""
    return name.replace(" ", "_").replace("-", "_").replace("(", "").replace(")", "").lower()


def is_blank(text) -> Column:
    """True for null text or text that is empty after trimming spaces."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == F.lit(""))


def is_missing_token(text, tokens=None) -> Column:
    """True for null or for one of the missing-value tokens, compared exactly."""
    t = _col(text)
    return t.isNull() | t.isin(tokens if tokens is not None else MISSING_TOKENS)


def repair_facility_id(raw, digits: int = FACILITY_ID_DIGITS) -> Column:
    """Trimmed id of 1 to ``digits`` digits, left-padded with zeros; else null."""
    t = F.trim(_col(raw))
    return F.when(t.rlike(rf"^[0-9]{{1,{digits}}}$"), F.lpad(t, digits, "0"))
