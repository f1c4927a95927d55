"""Person names held as raw JSON text in patient resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a patient's ``name`` field: a list of name objects.
NAME_SCHEMA = "array<struct<family:string,given:array<string>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_name_array(text) -> Column:
    """True when the text parses as a JSON array whose elements are all objects."""
    t = _col(text)
    parsed = F.from_json(t, "array<string>")
    looks_like_array = F.ltrim(t).startswith("[")
    all_objects = F.forall(parsed, lambda e: F.ltrim(e).startswith("{"))
    return F.coalesce(looks_like_array & parsed.isNotNull() & all_objects, F.lit(False))


def parse_json_names(text) -> Column:
    """Parse name JSON into ``array<struct<family, given>>``; null unless it is an array of objects."""
    t = _col(text)
    return F.when(is_name_array(t), F.from_json(t, NAME_SCHEMA))


def primary_name(names) -> tuple[Column, Column]:
    """(last_name, first_name) of the first name object.

    The first name joins the given names with one space: empty text when the
    list is empty, null when it is absent.
    """
    first = F.get(_col(names), 0)
    return first.getField("family"), F.array_join(first.getField("given"), " ")
