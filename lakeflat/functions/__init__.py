"""Column expressions: strict dates, unit conversion, safe arithmetic and JSON parsing."""

from lakeflat.functions.columns import (
    KELVIN_OFFSET,
    contains_text,
    hour_start,
    iso_date,
    iso_datetime,
    kelvin_to_celsius,
    month_of,
    numeric_text,
    run_stamp,
    safe_ratio,
    year_of,
)
from lakeflat.functions.json import (
    is_json_object,
    json_array_size,
    json_objects,
    parse_json_array,
)

__all__ = [
    "KELVIN_OFFSET",
    "contains_text",
    "hour_start",
    "is_json_object",
    "iso_date",
    "iso_datetime",
    "json_array_size",
    "json_objects",
    "kelvin_to_celsius",
    "month_of",
    "numeric_text",
    "parse_json_array",
    "run_stamp",
    "safe_ratio",
    "year_of",
]
