"""The action log's day-first time text (``dd/MM/yyyy HH:mm:ss``, naive local time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PATTERN = "dd/MM/yyyy HH:mm:ss"
_STRICT = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_log_time(col: Column | str) -> Column:
    """Day-first text to TIMESTAMP_NTZ; text of another shape or an impossible date is null.

    Only the exact two-digit shape is accepted, so formatting the result with
    ``LOG_PATTERN`` gives the original text back.
    """
    c = _c(col)
    parts = [F.regexp_extract(c, _STRICT, i).cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = parts
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # a 60th second would roll into the next minute; it is not a time the log can hold
    return F.when(c.rlike(_STRICT) & (second < 60), made)


def parse_log_time_ltz(col: Column | str) -> Column:
    """As parse_log_time, read in the session time zone as a TIMESTAMP."""
    c = _c(col)
    parts = [F.regexp_extract(c, _STRICT, i).cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = parts
    made = F.try_make_timestamp(year, month, day, hour, minute, second)
    return F.when(c.rlike(_STRICT) & (second < 60), made)


def format_log_time(col: Column | str) -> Column:
    """A timestamp written in the log's day-first text form."""
    return F.date_format(_c(col), LOG_PATTERN)
