"""Lookups in small configuration tables, inlined as map literals to avoid a join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_value(
    key: Column | str, mapping: Mapping[str, float], default: float | None = None
) -> Column:
    """Look up ``key`` by exact match, returning ``default`` if it is null or not in ``mapping``."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for entry in sorted(mapping.items()) for item in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def to_ntd(
    amount_col: str, currency: Column | str, rates: Mapping[str, float]
) -> Column:
    """Convert an amount to NTD. A null or unknown currency is treated as NTD."""
    return F.col(amount_col) * lookup_value(currency, rates, 1.0)
