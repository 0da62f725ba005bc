"""Scalar column expressions built only from Spark built-ins (they stay in generated code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
ISO_DATE = "yyyy-MM-dd"
# A forecast time as the weather service writes it, e.g. 2026-04-22 03:00:00.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(c: Column | str) -> Column:
    """A JSON number or a string holding a decimal number, as a double; anything else is null.

    JSON fields read with a string type keep the literal text of a number, so quoted and
    unquoted numbers arrive the same way and one cast handles both. Other texts that a cast would
    take, such as NaN, Infinity or 280d, give null.
    """
    return F.when(_col(c).rlike(DECIMAL_PATTERN), _col(c).try_cast("double"))


def kelvin_to_celsius(c: Column | str) -> Column:
    """Kelvin to Celsius in double precision, unrounded; non-numeric input gives null."""
    return numeric_text(c) - F.lit(KELVIN_OFFSET)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point division that is null (not an error) when the divisor is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def iso_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date; empty, malformed or impossible text is null."""
    return F.try_to_date(_col(c), ISO_DATE)


def year_of(c: Column | str) -> Column:
    """Calendar year of an ISO date string (null when the text is not a valid date)."""
    return F.year(iso_date(c))


def month_of(c: Column | str) -> Column:
    """Month 1-12 of an ISO date string (null when the text is not a valid date)."""
    return F.month(iso_date(c))


def iso_datetime(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, else null."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATETIME_PATTERN), col.try_cast("timestamp_ntz"))


def run_stamp(c: Column | str, part: str = "date") -> Column:
    """Labels used in lake paths: the date (``yyyy-MM-dd``) or time of day (``HH_mm_ss``)."""
    if part == "date":
        return F.to_date(_col(c))
    if part == "time":
        return F.date_format(_col(c), "HH_mm_ss")
    raise ValueError(f"unknown part {part!r}; use 'date' or 'time'")


def contains_text(c: Column | str, needle: str) -> Column:
    """Literal, case-sensitive substring test; null text never matches."""
    return F.coalesce(_col(c).contains(F.lit(needle)), F.lit(False))


def hour_start(c: Column | str) -> Column:
    """The start of the hour of a timestamp without time zone, computed from whole hours since
    1970-01-01, so the session time zone plays no part."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch, _col(c)), epoch)
