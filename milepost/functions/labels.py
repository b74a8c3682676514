"""Mappings from coded values to labels and flags."""

from __future__ import annotations

from milepost.functions.literals import literal

# Road category codes and their official names.
CATEGORY_LABELS = {
    "E": "Europaveg",
    "F": "Fylkesveg",
    "K": "Kommunal veg",
    "P": "Privat veg",
    "R": "Riksveg",
    "S": "Skogsveg",
}
MAIN_ROAD_LABELS = ("Europaveg", "Riksveg")


def category_label(code: str = "vegkategori") -> str:
    """Map a road category code to its label by exact match. Other values and nulls pass through."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}"
        for key, label in CATEGORY_LABELS.items()
    )
    return f"CASE {code} {when_clauses} ELSE {code} END"


def maintenance_flag(text: str = "vegvedlikehold") -> str:
    """Map ``ja`` to 1, ``nei`` to 0 and anything else to null, after trimming and lowercasing."""
    return f"CASE lower(trim({text})) WHEN 'ja' THEN 1 WHEN 'nei' THEN 0 END"
