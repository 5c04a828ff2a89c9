"""Column expressions shared by the operators."""

from gridsite.functions.prices import (
    ARRIVAL_ORDER,
    PRICE_PATTERN,
    compose_timestamp,
    parse_delivery_date,
    parse_price,
    strip_whitespace,
)
from gridsite.functions.roles import ROLE_ALIASES, resolve_roles

__all__ = [
    "ARRIVAL_ORDER",
    "PRICE_PATTERN",
    "ROLE_ALIASES",
    "compose_timestamp",
    "parse_delivery_date",
    "parse_price",
    "resolve_roles",
    "strip_whitespace",
]
