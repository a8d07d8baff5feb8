"""Product columns: code, family, production type and pack. `upper_text` must be upper-cased."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, substr, upper, when

from coldcount.functions.text import first_keyword, normalize_whitespace, strip
from coldcount.site_profile import SiteProfile

OTHER_FAMILY = "OTROS"

# Placeholder values in the code column of subtotal and footer rows.
_MISSING_CODE_VALUES = ("", "nan", "None")
# Match production types as whole words. The lookahead only serves to skip most boundary checks.
_PRODUCTION_TYPE_PATTERN = r"(?=[OoCc])(?iU)\b(?:ORG[AÁ]NICO|CONVENCIONAL)\b"


def has_code(cell: Column) -> Column:
    """Return whether a row has a product code. The result is never null."""
    return cell.isNotNull() & ~strip(cell).isin(*_MISSING_CODE_VALUES)


def product_family(upper_text: Column, profile: SiteProfile) -> Column:
    """Return the first of the profile's families that appears in the text, or OTROS."""
    families = {name: name for name in profile.families}
    return first_keyword(upper_text, families).otherwise(OTHER_FAMILY)


def production_type(upper_text: Column) -> Column:
    """Return ORGÁNICO if the text contains it, with or without the accent, else CONVENCIONAL."""
    is_organic = upper_text.contains("ORGANICO") | upper_text.contains("ORGÁNICO")
    return when(is_organic, "ORGÁNICO").otherwise("CONVENCIONAL")


def pack_description(text: Column, upper_text: Column, family: Column) -> Column:
    """Remove the `family` prefix and the production type from stripped text, preserving case."""
    has_prefix = upper_text.startswith(upper(family))
    remainder = substr(text, when(has_prefix, length(family) + 1).otherwise(1))
    return normalize_whitespace(regexp_replace(remainder, _PRODUCTION_TYPE_PATTERN, ""))
