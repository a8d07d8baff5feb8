"""String helpers for whitespace, keyword matching and padding."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    translate,
    trim,
    when,
)

# Characters with Unicode's White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    # Single ASCII spaces are by far the most common case, so the pattern avoids rewriting them.
    return trim(
        regexp_replace(text, f"{SPACE_PATTERN}(?:{SPACE_PATTERN}+|(?<! ))", " ")
    )


def first_match(rules: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the first matching rule's result; defaults to null unless `otherwise` is chained."""
    case_expr = when(lit(False), None)
    for condition, result in rules:
        case_expr = case_expr.when(condition, result)
    return case_expr


def first_keyword(upper_text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first keyword in `labels` that the upper-cased text contains."""
    return first_match(
        (upper_text.contains(word.upper()), label) for word, label in labels.items()
    )


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike `lpad`, this never truncates a longer value."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def strip_accents(upper_text: Column) -> Column:
    """Replace accented upper-case Spanish letters with their ASCII equivalents."""
    return translate(upper_text, "ÁÉÍÓÚÜÑ", "AEIOUUN")
