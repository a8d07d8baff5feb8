"""Numeric parsing of cell text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nanvl, rint, translate, when

from coldcount.functions.text import WHITE_SPACE, strip

_NUMBER_CHARACTERS = "0123456789+-.eE"
_LONG_LIMIT = 2.0**63


def _parse_finite_double(cell: Column, cleaned: Column) -> Column:
    """Parse `cell` as a finite double, falling back to the more expensive `cleaned` expression.

    Characters are validated first because a cast would also accept `12d`, `0x1p3`, `NaN` and `inf`.
    """
    value = (
        when(btrim(cell, lit(_NUMBER_CHARACTERS)) == "", cell)
        .when(btrim(cleaned, lit(_NUMBER_CHARACTERS)) == "", cleaned)
        .try_cast("double")
    )
    # `value - value` is 0, or NaN after an overflow. Adding 0 also normalizes -0.0 to 0.0.
    return nanvl(value - value + value, lit(None))


def parse_number(cell: Column) -> Column:
    """Parse a number with optional sign, decimal point, exponent and surrounding whitespace."""
    return _parse_finite_double(cell, strip(cell))


def parse_quantity(cell: Column) -> Column:
    """Parse a box count, also allowing whitespace as a thousands separator: `1 200`."""
    return _parse_finite_double(cell, translate(cell, WHITE_SPACE, ""))


def parse_kilograms(cell: Column) -> Column:
    """Parse a weight. Only surrounding ASCII whitespace is ignored, so `1 200` becomes null."""
    return _parse_finite_double(cell, btrim(cell, lit(string.whitespace)))


def has_fractional_part(value: Column) -> Column:
    """Return whether a double has a fractional part."""
    return value != rint(value)


def to_exact_long(value: Column) -> Column:
    """Cast a double to a long, returning null if it has a fractional part or overflows."""
    return when((value == rint(value)) & (value < _LONG_LIMIT), value.try_cast("long"))


def kg_to_tonnes(kg: Column) -> Column:
    """Convert kilograms to tonnes, rounded to two decimal places.

    Published historical data was rounded half to even in double arithmetic, so 545 kg is 0.55
    but 575 kg is 0.57. Spark's `round` and `bround` use the decimal representation and would
    give different results.
    """
    return rint(kg / 1000 * 100) / 100 + 0.0
