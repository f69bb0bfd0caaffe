"""Code, number and text-token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.util import as_col

# A decimal number as typed in a form: optional sign, digits, optional point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Characters that separate search tokens: anything but a Unicode letter or digit.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def clean_code(c) -> Column:
    """Trim and upper-case a typed code; empty becomes null."""
    v = F.upper(F.trim(as_col(c)))
    return F.when(v != "", v)


def clean_text(c) -> Column:
    """Trim a typed value; empty becomes null."""
    v = F.trim(as_col(c))
    return F.when(v != "", v)


def decimal_text(c) -> Column:
    """Trimmed text read as a decimal number; anything else is null."""
    v = F.trim(as_col(c))
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def route_key(origin="Origin", dest="Dest") -> Column:
    """``Origin-Dest``; null when either part is null."""
    return F.concat(as_col(origin), F.lit("-"), as_col(dest))


def tokens(c) -> Column:
    """Lower-cased letter-and-digit tokens of a text, empties dropped; null text gives []."""
    parts = F.split(F.lower(F.coalesce(as_col(c), F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != "")
