"""Scalar text functions as native Spark column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens import presets

# Unicode-aware leading or trailing white space (covers tabs and no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim Unicode white space at both ends; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become null."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def parse_number(c, strip_percent: bool = True) -> Column:
    """Text to double: remove every '%', trim, accept only a plain decimal number.

    Junk, NaN and infinities give null.  Numeric input is passed through (NaN and infinities
    to null), so the function is safe on columns that are already typed.
    """
    s = col_of(c).cast("string")
    if strip_percent:
        s = F.regexp_replace(s, "%", "")
    s = utrim(s)
    parsed = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return finite_or_null(parsed)


def parse_boolean(c, true_tokens=None, false_tokens=None, default: bool | None = None) -> Column:
    """Exact tokens to boolean; anything else, null included, becomes ``default``."""
    true_tokens = presets.TRUE_TOKENS if true_tokens is None else true_tokens
    false_tokens = presets.FALSE_TOKENS if false_tokens is None else false_tokens
    default = presets.BOOLEAN_DEFAULT if default is None else default
    x = col_of(c).cast("string")
    return (
        F.when(x.isin(true_tokens), F.lit(True))
        .when(x.isin(false_tokens), F.lit(False))
        .otherwise(F.lit(default))
    )


def map_exact(c, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping`` by exact match; others pass through."""
    if not mapping:
        return col_of(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(c)), col_of(c))


def normalize_city(c="city", aliases=None) -> Column:
    return map_exact(c, presets.CITY_ALIASES if aliases is None else aliases)


def standardize_room_type(c="room_type") -> Column:
    """Free-text room types to the canonical classes by prefix and keyword rules."""
    t = utrim(c)
    low = F.lower(t)
    return (
        F.when(col_of(c).isNull(), F.lit(None).cast("string"))
        .when(low.startswith("entire"), F.lit(presets.ENTIRE_HOME))
        .when(low.contains("private"), F.lit(presets.PRIVATE_ROOM))
        .when(low.contains("shared"), F.lit(presets.SHARED_ROOM))
        .when(low == "room", F.lit(presets.PRIVATE_ROOM))
        .otherwise(t)
    )


def amenity_count(c="amenities") -> Column:
    """Count comma-separated amenity items, ignoring outer braces and blank pieces."""
    body = F.regexp_replace(col_of(c), r"^[{}]+|[{}]+$", "")
    pieces = F.split(body, ",")
    kept = F.filter(pieces, lambda p: F.regexp_replace(p, _EDGE_SPACE, "") != F.lit(""))
    return F.coalesce(F.size(kept), F.lit(0)).cast("int")


def id_from_url(c="listing_url") -> Column:
    """Digits right after the first '/rooms/' as bigint; null when absent or out of range."""
    u = col_of(c)
    pos = F.instr(u, "/rooms/")
    after = F.when(pos > 0, u.substr(pos + F.lit(7), F.lit(1 << 30)))
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def pct(count: Column, total: Column, places: int = 3) -> Column:
    """100·count/total rounded, 0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * count / total, places)
    )
