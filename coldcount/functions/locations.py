"""Stock location columns: site, state, chamber and slot. `upper_text` must be upper-cased."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    replace,
    split,
    substring_index,
    when,
)

from coldcount.functions.numbers import parse_number
from coldcount.functions.text import first_keyword, first_match, strip, zero_pad
from coldcount.site_profile import SiteProfile

CHAMBER = "CÁMARA"
RECEIVING_AREA = "RECEPCIÓN"
REPACKING = "REEMPAQUE"
EXTERNAL_GROUP = "EXTERNOS"
IN_SLOT = "POSICION"


def match_site(upper_text: Column, profile: SiteProfile) -> Column:
    """Return the first site whose keyword appears in a warehouse cell, or null."""
    return first_keyword(
        upper_text, {profile.own_site: profile.own_site, **profile.external_sites}
    )


def stock_state(upper_text: Column, profile: SiteProfile) -> Column:
    """Return REEMPAQUE for stock being repacked at `profile.own_site`, otherwise DISPONIBLE."""
    is_repacking = upper_text.contains(REPACKING) & upper_text.contains(
        profile.own_site.upper()
    )
    return when(is_repacking, REPACKING).otherwise("DISPONIBLE")


def warehouse_group(warehouse: Column, profile: SiteProfile) -> Column:
    """Return the name of `profile.own_site`, or EXTERNOS for any other or unknown warehouse."""
    return when(warehouse == profile.own_site, profile.own_site).otherwise(
        EXTERNAL_GROUP
    )


def is_own_stock(profile: SiteProfile) -> Column:
    """Return whether a fact row's stock is held at `profile.own_site`."""
    return F.col("almacen_grupo") == profile.own_site


def extract_chamber(cell: Column) -> Column:
    """Extract the first field of `chamber,rack,level,position`."""
    return strip(substring_index(cell, ",", 1))


def normalize_chamber(chamber: Column, profile: SiteProfile) -> Column:
    """Map exact matches in the profile's recodes to standard names; leave others unchanged."""
    recodes = profile.chamber_recodes.items()
    return first_match((chamber == old, new) for old, new in recodes).otherwise(chamber)


def parse_coordinates(cell: Column) -> list[Column]:
    """Parse rack, level and position as doubles; missing or non-numeric fields become null."""
    fields = split(cell, ",", 5)
    return [parse_number(get(fields, index)) for index in (1, 2, 3)]


def slot_key(
    upper_text: Column, rack: Column, level: Column, position: Column
) -> Column:
    """Build a key like CAM02-R007-N03-P01; null without a chamber and three valid coordinates."""
    parts = {
        "CAM": zero_pad(strip(replace(upper_text, lit(CHAMBER))), 2),
        "-R": zero_pad(rack, 3),
        "-N": zero_pad(level, 2),
        "-P": zero_pad(position, 2),
    }
    key = concat(
        *(col for prefix, part in parts.items() for col in (lit(prefix), part))
    )
    return when(
        upper_text.startswith(CHAMBER) & (rack >= 0) & (level >= 0) & (position >= 0),
        key,
    )


def location_kind(key: Column, upper_text: Column, group: Column) -> Column:
    """Classify a location, in priority order: slot, receiving area, external or unlocated."""
    return (
        when(key.isNotNull(), IN_SLOT)
        .when(upper_text == RECEIVING_AREA, "RECEPCION")
        .when(group == EXTERNAL_GROUP, "EXTERNO")
        .otherwise("SIN_UBICACION")
    )
