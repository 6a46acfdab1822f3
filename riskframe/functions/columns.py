"""Column expressions shared by all jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none needs a Python worker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are text "yyyy-MM-dd HH:mm:ss" without a zone.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HOUR_PATTERN = r"^[0-9]{2}\z"
# A decimal number written as text: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

MISSING_MARKER = "\\N"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null or unreadable gives null.

    The shape is checked first and the fields are assembled with
    ``try_make_timestamp_ntz``, so impossible dates (Feb 30) give null instead of
    failing the job under ANSI mode, and no session time zone is involved."""
    t = _col(text)
    return F.when(
        t.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(t, 1, 4).cast("int"),
            F.substring(t, 6, 2).cast("int"),
            F.substring(t, 9, 2).cast("int"),
            F.substring(t, 12, 2).cast("int"),
            F.substring(t, 15, 2).cast("int"),
            F.substring(t, 18, 2).cast("decimal(8,6)"),
        ),
    )


def text_date(text) -> Column:
    """Characters 1-10 of the time text read as ``yyyy-MM-dd``; null when not a valid date."""
    d = F.substring(_col(text), 1, 10)
    return F.when(
        d.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(d, 1, 4).cast("int"),
            F.substring(d, 6, 2).cast("int"),
            F.substring(d, 9, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ),
    ).cast("date")


def text_hour(text) -> Column:
    """Characters 12-13 of the time text as an hour 0-23; null otherwise."""
    h = F.substring(_col(text), 12, 2)
    hour = F.when(h.rlike(HOUR_PATTERN), h.cast("int"))
    return F.when(hour.between(0, 23), hour)


def is_off_hours(hour, late: int = 23, early: int = 6) -> Column:
    """Hour range that wraps midnight, both end hours included. Null hour gives null."""
    h = _col(hour)
    return (h >= F.lit(late)) | (h <= F.lit(early))


def strict_number(text) -> Column:
    """Numeric text to double; the missing marker and any other text give null."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_bad_number(text, marker: str = MISSING_MARKER) -> Column:
    """True when a present, non-marker value would fail a strict numeric cast."""
    t = _col(text)
    return t.isNotNull() & (t != F.lit(marker)) & ~t.rlike(NUMBER_PATTERN)


def marker_to_null(text, marker: str = MISSING_MARKER) -> Column:
    """The two-character missing marker becomes null; every other value is kept as is."""
    t = _col(text)
    return F.when(t != F.lit(marker), t)


def level_text(value, dtype: str) -> Column:
    """A category value as text: booleans 'true'/'false', integers in digits, text unchanged."""
    v = _col(value)
    if dtype == "boolean":
        return F.when(v, F.lit("true")).when(~v, F.lit("false"))
    if dtype == "string":
        return v
    return v.cast("string")


def escape_part(text) -> Column:
    """Escape a category part so that joined pairs stay distinct: '\\' -> '\\\\', '|' -> '\\|'."""
    t = _col(text)
    return F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
