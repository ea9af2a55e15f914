"""Value maps: canonical spellings looked up on the trimmed, lower-cased cell."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical order status for each accepted spelling (matched trimmed and lower-cased).
ORDER_STATUS_VALUES = {
    "placed": "Placed",
    "shipped": "Shipped",
    "in transit": "Shipped",
    "delivered": "Delivered",
    "cancelled": "Cancelled",
    "canceled": "Cancelled",
    "returned": "Returned",
}

# Canonical gender for the short and long spellings of the customer export.
GENDER_VALUES = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}

# Canonical address type and country code for each accepted spelling.
ADDRESS_TYPES = {"home": "Home", "office": "Office", "other": "Others", "others": "Others"}
COUNTRY_CODES = {"norvania": "NV", "nv": "NV", "estmark": "EM", "em": "EM", "sudrelle": "SR", "sr": "SR"}

# Yes/no spellings of flag columns, mapped to the words 'true' and 'false'.
BOOLEAN_WORDS = {
    "true": "true", "yes": "true", "1": "true", "y": "true",
    "false": "false", "no": "false", "0": "false", "n": "false",
}


def clean_mapping(mapping: Mapping) -> dict[str, str]:
    """Normalise mapping keys the way cells are looked up: text, trimmed, lower-cased.

    Later keys win when two collide; entries mapping to None are dropped (they would have no
    effect). A key that is not text raises ``ValueError`` with the offending key.
    """
    cleaned: dict[str, str] = {}
    for key, value in mapping.items():
        if not isinstance(key, str):
            raise ValueError(f"value map keys must be text, got {key!r} ({type(key).__name__})")
        if value is None:
            continue
        cleaned[key.strip(" ").lower()] = str(value)
    return cleaned


def map_values(c: Column | str, mapping: Mapping, keep_unmapped: bool = True) -> Column:
    """Look up the trimmed, lower-cased cell in ``mapping``.

    On a hit the canonical value is returned; on a miss the original, untrimmed value (or NULL
    when ``keep_unmapped`` is false). NULL stays NULL. An empty mapping changes nothing.
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned = clean_mapping(mapping)
    if not cleaned:
        return col if keep_unmapped else F.lit(None).cast("string")
    lookup = F.create_map(*[F.lit(x) for kv in cleaned.items() for x in kv])
    hit = F.try_element_at(lookup, F.lower(F.trim(col)))
    return F.coalesce(hit, col) if keep_unmapped else hit


def parse_boolean_word(c: Column | str) -> Column:
    """true/yes/1/y -> True, false/no/0/n -> False (trimmed, any case), else NULL."""
    word = map_values(c, BOOLEAN_WORDS, keep_unmapped=False)
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
