"""Lenient typing of numeric text: unreadable values become NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def plain_double(c: Column) -> Column:
    """Optional sign, digits, optional fraction -> double; anything else -> NULL."""
    return F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast("double"))


def plain_int(c: Column) -> Column:
    """Optional sign and digits within 32-bit range -> int; anything else -> NULL."""
    return F.when(c.rlike(_INTEGER_SHAPE), c.try_cast("int"))


def digits_only(c: Column) -> Column:
    """Delete every non-digit ('' when none remain)."""
    return F.regexp_replace(c, r"\D", "")


def labelled_amount(c: Column, label: str, free_text: str = "Free entrance") -> Column:
    """First 'd,dd' amount after ``label:`` (case-sensitive); ``free_text`` gives '0,00'."""
    found = F.regexp_extract(c, label + r":\s*(\d{1,3},\d{2})", 1)
    return F.when(c == free_text, F.lit("0,00")).otherwise(F.nullif(found, F.lit("")))


def comma_decimal(c: Column, precision: int = 4, scale: int = 2) -> Column:
    """Decimal comma -> point, then a decimal that is NULL when it does not fit."""
    return F.translate(c, ",", ".").try_cast(f"decimal({precision},{scale})")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = 6_371_000.0) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_m * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
