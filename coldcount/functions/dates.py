"""Date parsing and formatting, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    month,
    regexp_replace,
    try_to_date,
    when,
)

from coldcount.functions.text import SPACE_PATTERN, strip

_FIELD_PATTERNS = {
    "y": r"((?!0000)\d{4})",
    "m": r"(1[0-2]|0?[1-9])",
    "d": r"([12]\d|3[01]|0?[1-9])",
}
_SEPARATORS = {"ymd": "-", "mdy": "[-/.]", "dmy": "[-/.]"}
_TIME_PATTERN = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"

_STRICT_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_STRICT_TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _parse_date(
    cell: Column, layouts: Sequence[str], extra_formats: Sequence[str]
) -> Column:
    """Normalize the first matching layout to year-month-day in one regex pass and cast to date.

    The regex checks month and day ranges, so `13/03/2026` falls through to the day-first layout.
    Capture groups of other layouts stay empty. Non-matching text becomes `--`, which casts to
    null and falls back to `extra_formats`.
    """
    alternatives = "|".join(
        _SEPARATORS[layout].join(_FIELD_PATTERNS[part] for part in layout)
        for layout in layouts
    )
    pattern = rf"(?s)\A(?:{SPACE_PATTERN}*+(?:{alternatives}){_TIME_PATTERN}{SPACE_PATTERN}*+|.*)\z"
    groups = list(enumerate("".join(layouts), start=1))
    replacement = "-".join(
        "".join(f"${n}" for n, field in groups if field == part) for part in "ymd"
    )
    parsed = regexp_replace(cell, pattern, replacement).try_cast("date")
    return coalesce(parsed, *(try_to_date(strip(cell), fmt) for fmt in extra_formats))


def parse_month_first_date(cell: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an update timestamp's date as ISO, month-first, then day-first; null if invalid."""
    return _parse_date(cell, ("ymd", "mdy", "dmy"), extra_formats)


def parse_day_first_date(cell: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an expiry or manufacture date as ISO, day-first, then month-first; null if invalid."""
    return _parse_date(cell, ("ymd", "dmy", "mdy"), extra_formats)


def is_year_last(cell: Column) -> Column:
    """Return whether a parseable date string has the year last (day-first or month-first)."""
    return cell.rlike(rf"\A{SPACE_PATTERN}*+\d\d?[-/.]\d")


def can_swap_day_month(date_col: Column) -> Column:
    """Return whether swapping the day and month gives a different valid date."""
    return (dayofmonth(date_col) <= 12) & (dayofmonth(date_col) != month(date_col))


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exact YYYY-MM-DD format; null if invalid."""
    return when(text.rlike(rf"{_STRICT_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a local timestamp in exact YYYY-MM-DD HH:MM:SS format; null if invalid."""
    return when(
        text.rlike(rf"{_STRICT_DATE_PATTERN}{_STRICT_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def date_key(date_col: Column | str) -> Column:
    """Format a date as its date dimension key, YYYYMMDD."""
    return date_format(date_col, "yyyyMMdd")


def year_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def export_name(date_col: Column | str) -> Column:
    """Return the review export name for a date, inventario_DD-MM-YYYY."""
    return date_format(date_col, "'inventario_'dd-MM-yyyy")
