"""Column expressions: time parsing, numeric text, off-hours test, category levels."""

from riskframe.functions.columns import (
    escape_part,
    event_ts,
    is_bad_number,
    is_off_hours,
    level_text,
    marker_to_null,
    strict_number,
    text_date,
    text_hour,
)

__all__ = [
    "escape_part",
    "event_ts",
    "is_bad_number",
    "is_off_hours",
    "level_text",
    "marker_to_null",
    "strict_number",
    "text_date",
    "text_hour",
]
