"""Site-specific business rules for a cold store."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

# Keyword in a warehouse cell -> external site name.
_EXTERNAL_SITES = {"MARBRUMA": "MARBRUMA", "GELIDOR": "GELIDOR FRIO"}

# Product families, in order of precedence.
_FAMILIES = ("MANGO", "PALTA", "FRESA", "PIÑA", "MARACUYA", "GRANADA")

# Chamber name as entered by operators -> canonical name.
_CHAMBER_RECODES = {
    "01": "CÁMARA 01",
    "02": "CÁMARA 02",
    "03": "CÁMARA 03",
    "RECEPCION": "RECEPCIÓN",
    "Recepcion": "RECEPCIÓN",
}

# Strings that represent null in exported reports.
_NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


@dataclass(frozen=True, eq=False)
class SiteProfile:
    """Keywords and value mappings used to parse and classify reports.

    Keywords are matched as case-insensitive, accent-sensitive substrings, in the order listed.
    `own_site` is checked before external sites. `extra_date_formats` are fallback Spark datetime
    patterns, such as `d/M/yy`, for dates that match none of the standard formats.
    """

    own_site: str = "ZORVALIN"
    external_sites: Mapping[str, str] = field(default_factory=_EXTERNAL_SITES.copy)
    families: Sequence[str] = _FAMILIES
    chamber_recodes: Mapping[str, str] = field(default_factory=_CHAMBER_RECODES.copy)
    null_tokens: Sequence[str] = _NULL_TOKENS
    extra_date_formats: Sequence[str] = ()

    @classmethod
    def from_file(cls, path: str) -> SiteProfile:
        """Load a profile from a JSON file, using defaults for omitted fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_PROFILE = SiteProfile()
