"""Expressions for extracting fields from nested road objects."""

from __future__ import annotations

from milepost.functions.coercion import to_integer
from milepost.functions.literals import literal


def get_property_value(name: str, properties: str = "egenskaper") -> str:
    """Return the value of the first property named ``name`` (case-insensitive), even if null."""
    return f"get(filter({properties}, p -> lower(p.navn) = {literal(name.lower())}), 0).verdi"


def is_in_county(county: int, counties: str = "lokasjon.fylker") -> str:
    """Check whether ``county`` matches any of the object's counties, not just the first."""
    return f"exists({counties}, listed -> {to_integer('listed', 'int')} <=> {literal(county)})"


def parse_distinct_links(links: str) -> str:
    """Parse an array of strings into distinct road link IDs, dropping invalid values."""
    return f"array_distinct(array_compact(transform({links}, link -> {to_integer('link')})))"


# Raw string expression for each flattened column. Only the first element of an array is used.
FIELD_EXPRS = {
    "nvdb_id": "id",
    "vegkategori": "get(lokasjon.vegsystemreferanser, 0).vegsystem.vegkategori",
    "fylke": "get(lokasjon.fylker, 0)",
    "kommune": "get(lokasjon.kommuner, 0)",
    "veglenkesekvensid": "get(lokasjon.stedfestinger.veglenkesekvensid, 0)",
    "startdato": "metadata.startdato",
    "sist_modifisert": "metadata.sist_modifisert",
    "geometri_wkt": "geometri.wkt",
    "fartsgrense": get_property_value("Fartsgrense"),
}
