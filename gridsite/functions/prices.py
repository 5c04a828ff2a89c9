"""Column expressions for reading raw price report fields.

All of them are native Spark expressions, so they run inside whole-stage
code generation and are safe under ANSI mode (nothing here can throw on bad
input: unreadable values become NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Text such as 'NaN', 'inf', '1,234.5' or
# '1d' does not match and is treated as unusable.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space characters: ASCII white space and separator controls, next
# line, no-break space and the Unicode space separators, line and paragraph
# separators (an explicit class is much faster than Java's Unicode mode).
_WS = r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+$"

# Delivery dates are stored as text in this exact form.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Arrival order of report rows: when the row landed, then which request and
# where in that request's response.
ARRIVAL_ORDER = ("posted_at", "request_id", "row_no")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_WHITESPACE, "")


# The same number with optional surrounding white space; group 1 is the number.
PRICE_WITH_SPACE = rf"^{_WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$"
_DATE_GROUP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$"


def price_value(c: Column | str) -> Column:
    """Trimmed plain-decimal text to a double (NULL otherwise); may still be infinite.

    One regular-expression evaluation per row: the number is extracted and
    cast, and text that does not match extracts as '' and casts to NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col.cast("string"), PRICE_WITH_SPACE, 1).try_cast("double")


def finite(c: Column | str) -> Column:
    """The value when finite, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def parse_price(c: Column | str) -> Column:
    """Text or number to a finite double, else NULL.

    Strings are trimmed and must be a plain decimal number; NaN, infinities,
    thousands separators and other text give NULL.  Where many rows are
    parsed, prefer adding :func:`price_value` as a column and applying
    :func:`finite` to it, so the text is scanned once.
    """
    return finite(price_value(c))


def parse_delivery_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' text to a date; anything else (or an impossible day) gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col.cast("string"), _DATE_GROUP, 1).try_cast("date")


def compose_timestamp(date: Column, hour: Column, interval: Column) -> Column:
    """Interval timestamp: date + hour hours + (interval - 1) * 15 minutes.

    The hour is added as reported (hour-ending 1..24), so hour 24 lands on the
    following date.  Pure clock arithmetic on timestamp_ntz: no time zone and
    no daylight-saving adjustment.
    """
    minutes = hour.cast("long") * 60 + (interval.cast("long") - 1) * 15
    return date.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0)
    )
