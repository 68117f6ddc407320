"""Date and time expressions that never raise on invalid data and are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The regex for each supported format token, ordered from year to second.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day; return null unless it is a valid date in the years 1000 to 9999."""
    # Range-checking the components is five times as fast as using try_make_timestamp.
    first_of_month = F.make_date(
        F.when(year.between(1000, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    return F.date_add(
        first_of_month,
        F.when(day.between(1, F.dayofmonth(F.last_day(first_of_month))), day).cast(
            "int"
        )
        - 1,
    )


def format_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Format year, month and day as a date string without validating it; return null if any component is null."""
    has_all_parts = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(has_all_parts, F.format_string("%d-%02d-%02d", year, month, day))


def till_time(text: Column, time_format: str = POS_TIMESTAMP_FORMAT) -> Column:
    """Parse a string as ``timestamp_ntz``; return null unless it is valid and matches the format exactly.

    The format must contain ``yyyy``, ``MM`` and ``dd``. ``HH``, ``mm`` and ``ss`` are optional and default to 0.
    Each token letter matches one digit, and all other characters are matched literally.
    """
    segments = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", time_format)
    if not {"yyyy", "MM", "dd"} <= set(segments) or len(set(segments[1::2])) < len(
        segments[1::2]
    ):
        raise ValueError(
            f"A time format needs yyyy, MM and dd, and no part twice: {time_format!r}"
        )
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(segment) or re.escape(segment)
        for segment in segments
    )
    token_values = {
        token: F.substring(text, time_format.index(token) + 1, len(token))
        for token in segments[1::2]
    }
    parts = [token_values.get(token, F.lit("00")) for token in _FORMAT_TOKEN_PATTERNS]
    normalized = F.concat_ws(
        " ", F.concat_ws("-", *parts[:3]), F.concat_ws(":", *parts[3:])
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), normalized).try_cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal (default: now) that stays constant across actions and task retries."""
    return F.lit((timestamp or datetime.now()).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, for computing the number of calendar months between two dates."""
    return F.year(day) * 12 + F.month(day)
