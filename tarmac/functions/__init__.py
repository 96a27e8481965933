"""Column-level building blocks shared by every job."""

from tarmac.functions.aggregates import count_distinct_if, distinct_count_per_key
from tarmac.functions.json import (
    json_elements,
    json_int_field,
    json_string_field,
    parse_json_value,
)
from tarmac.functions.timestamps import (
    DATETIME_PATTERNS,
    coerce_datetime,
    parse_booking_time,
    strip_utc,
    trim_space,
)

__all__ = [
    "DATETIME_PATTERNS",
    "coerce_datetime",
    "count_distinct_if",
    "distinct_count_per_key",
    "json_elements",
    "json_int_field",
    "json_string_field",
    "parse_booking_time",
    "parse_json_value",
    "strip_utc",
    "trim_space",
]
