"""Entry dates of change images: ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss.SSS``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted shapes, four-digit year, ASCII digits, a time that a day has.
ENTRY_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3})?\z"


def entry_date_sql(text: str) -> str:
    """SQL over column ``text``: the ``yyyy-MM-dd`` date of a valid entry time, else null."""
    shape = ENTRY_DATE_SHAPE.replace("\\", "\\\\")
    return (f"(CASE WHEN {text} RLIKE '{shape}' "
            f"AND try_to_date(substr({text}, 1, 10), 'yyyy-MM-dd') IS NOT NULL "
            f"THEN substr({text}, 1, 10) END)")


def entry_date_text(text: Column) -> Column:
    """The ``yyyy-MM-dd`` date of a valid entry time, else null.

    The shape is checked before parsing because the date parser would accept
    five-digit years; impossible dates such as 2026-02-30 give null.
    """
    day = F.substr(text, F.lit(1), F.lit(10))
    valid = text.rlike(ENTRY_DATE_SHAPE) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(valid, day)


def ntz_as_utc(ts: Column, session_time_zone: str) -> Column:
    """Read a timestamp without time zone as a UTC instant.

    The wall-clock value is moved from UTC to the session zone, where the
    cast to an instant reads it back, so the result is the same whatever the
    session zone is.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(session_time_zone), ts).cast("timestamp")
