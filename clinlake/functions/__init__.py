"""Column expressions: parsing, cleaning and classification of landed text.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark SQL functions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from clinlake.functions.dates import (
    age_band,
    age_years,
    parse_iso_date_strict,
    parse_iso_instant,
    parse_partial_date,
    parse_service_date,
    period_end,
    utc_date,
)
from clinlake.functions.names import parse_json_names, primary_name, is_name_array
from clinlake.functions.numbers import parse_spend, valid_spend, is_spend_missing
from clinlake.functions.text import (
    MISSING_TOKENS,
    is_blank,
    is_missing_token,
    normalize_header,
    repair_facility_id,
)

__all__ = [
    "MISSING_TOKENS",
    "age_band",
    "age_years",
    "is_blank",
    "is_missing_token",
    "is_name_array",
    "is_spend_missing",
    "normalize_header",
    "parse_iso_date_strict",
    "parse_iso_instant",
    "parse_json_names",
    "parse_partial_date",
    "parse_service_date",
    "parse_spend",
    "period_end",
    "primary_name",
    "repair_facility_id",
    "utc_date",
    "valid_spend",
]
