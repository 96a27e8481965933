"""Date and time handling for text columns.

Everything here produces ``timestamp_ntz`` values holding the UTC wall-clock
time, built from validated text with ``try_cast``; no step depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker a column must contain as a whole word to be flagged for stripping.
UTC_WORD = r"(?<![\p{L}\p{N}_])UTC(?![\p{L}\p{N}_])"
# What is removed from every value of a flagged column: each UTC and the
# white space around it, also inside words.
UTC_WITH_SPACE = r"\s*UTC\s*"

# The six datetime shapes used to detect datetime columns, in order. A value
# matches when it starts with the shape; anything may follow.
DATETIME_PATTERNS = [
    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?",
    r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
    r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}",
    r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
]


def trim_space(text: Column) -> Column:
    """Trim white space (blanks, tabs, newlines) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strip_utc(text: Column) -> Column:
    """Remove every 'UTC' with its surrounding white space, then trim."""
    return trim_space(F.regexp_replace(text, UTC_WITH_SPACE, ""))


def has_utc_word(text: Column) -> Column:
    """True when the text contains 'UTC' as a whole word (case-sensitive)."""
    return text.rlike(UTC_WORD)


def starts_with_pattern(text: Column, pattern: str) -> Column:
    return text.rlike("^" + pattern)


def _millis(text: Column) -> Column:
    """Cut any fraction after the third digit, so the cast truncates to milliseconds."""
    return F.regexp_replace(text, r"(\.\d{3})\d+$", "$1")


def parse_booking_time(raw: Column) -> Column:
    """Booking time text to a UTC ``timestamp_ntz`` at millisecond precision.

    'UTC' markers and surrounding white space are removed, the rest is trimmed
    and must read 'yyyy-MM-dd HH:mm:ss' with an optional fraction; anything
    else (other layouts, junk, impossible dates) is NULL.
    """
    text = strip_utc(raw)
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
    return F.when(text.rlike(shape), _millis(text).try_cast("timestamp_ntz"))


def coerce_datetime(text: Column) -> Column:
    """Parse any of the six supported layouts to a UTC ``timestamp_ntz``.

    Layouts: 'yyyy-MM-dd HH:mm:ss[.f]', 'yyyy-MM-ddTHH:mm:ss[.f]' with an
    optional offset or 'Z', 'MM/dd/yyyy HH:mm:ss', 'yyyy/MM/dd HH:mm:ss',
    'yyyy-MM-dd' and 'MM/dd/yyyy' (month first). An offset is subtracted to
    reach UTC; fractions are truncated to milliseconds; values fitting no
    layout or naming impossible dates give NULL.
    """
    space = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}(\.\d+)?)$"
    iso = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})?$"
    us_time = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
    slash_time = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}:\d{2}:\d{2})$"
    day = r"^\d{4}-\d{2}-\d{2}$"
    us_day = r"^(\d{2})/(\d{2})/(\d{4})$"

    offset = F.regexp_extract(text, iso, 4)
    offset_sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_digits = F.regexp_replace(offset, r"[^0-9]", "")
    offset_minutes = F.when(
        (offset != "") & (offset != "Z"),
        offset_sign
        * (
            F.substring(offset_digits, 1, 2).cast("int") * 60
            + F.substring(offset_digits, 3, 2).cast("int")
        ),
    ).otherwise(F.lit(0))
    iso_local = F.concat_ws(" ", F.regexp_extract(text, iso, 1), F.regexp_extract(text, iso, 2))

    canonical = (
        F.when(text.rlike(space), text)
        .when(text.rlike(iso), iso_local)
        .when(text.rlike(us_time), F.regexp_replace(text, us_time, "$3-$1-$2 $4"))
        .when(text.rlike(slash_time), F.regexp_replace(text, slash_time, "$1-$2-$3 $4"))
        .when(text.rlike(day), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(us_day), F.regexp_replace(text, us_day, "$3-$1-$2 00:00:00"))
    )
    local = _millis(canonical).try_cast("timestamp_ntz")
    return local - F.make_interval(mins=offset_minutes)
