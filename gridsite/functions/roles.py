"""Resolve source columns to the roles the price job needs.

Price reports arrive with differently named columns.  Each role has an ordered
list of case-insensitive aliases; the first alias found among the source
columns wins.  Resolution happens once on the Spark driver from ``df.columns``.
"""

from __future__ import annotations

from collections.abc import Iterable

# Role -> aliases, tried from left to right, compared case-insensitively.
ROLE_ALIASES: dict[str, tuple[str, ...]] = {
    "timestamp": ("deliverydatetime", "delivery_datetime", "timestamp"),
    "location": ("settlementpoint", "settlement_point", "settlement_point_name"),
    "price": ("settlementpointprice", "price", "spp"),
    "interval": ("deliveryinterval", "interval"),
    "hour": ("deliveryhour", "hour"),
    "date": ("deliverydate", "delivery_date", "date"),
}


class MissingColumnError(ValueError):
    """The source lacks a column the job cannot do without."""


def resolve_roles(columns: Iterable[str]) -> dict[str, str | None]:
    """Map each role to the source column that plays it (or None)."""
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    found: dict[str, str | None] = {}
    for role, aliases in ROLE_ALIASES.items():
        found[role] = next((by_lower[a] for a in aliases if a in by_lower), None)
    return found


def require_price_roles(columns: Iterable[str]) -> dict[str, str | None]:
    """Resolve roles and fail unless location, price and a time column exist."""
    columns = list(columns)
    roles = resolve_roles(columns)
    if roles["location"] is None or roles["price"] is None:
        raise MissingColumnError(
            f"no location or price column among {sorted(columns)}"
        )
    if roles["timestamp"] is None and roles["date"] is None:
        raise MissingColumnError(
            f"no timestamp or date column among {sorted(columns)}"
        )
    return roles
