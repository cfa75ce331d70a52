"""Text normalisation of issue and address fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (str.isspace), as a
# Java regex class: ASCII controls TAB..CR, the separators 0x1C..0x1F, space,
# NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH
# SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
_WS = r"[\t\n\x0B\x0C\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def normalize_text(col: Column) -> Column:
    """Strip Unicode white space and upper-case; null stays null."""
    return F.upper(strip_ws(col))


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return col.isNull() | (strip_ws(col) == "")


def shortest_decimal_text(col: Column, places: int) -> Column:
    """Text of a double already rounded to ``places`` decimals, without padding.

    ``30.2`` stays ``30.2`` and ``30.0`` stays ``30.0``, as Python's repr
    writes them; going through an exact decimal avoids binary noise.
    """
    fixed = col.cast(f"decimal(20,{places})").cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def round_half_even(col: Column, places: int) -> Column:
    """Round a double half to even the way NumPy does: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def segment_id(address: Column, lat: Column, lon: Column) -> Column:
    """Road-segment key of a clean incident.

    The stripped, upper-cased address; when that is ``UNKNOWN`` the segment is
    ``<lat>_<lon>`` of the coordinates rounded half-even to 3 places. A blank
    address stays the empty segment.
    """
    norm = normalize_text(address)
    fallback = F.concat_ws(
        "_",
        shortest_decimal_text(round_half_even(lat, 3), 3),
        shortest_decimal_text(round_half_even(lon, 3), 3),
    )
    return F.when(norm.isNull() | (norm == "UNKNOWN"), fallback).otherwise(norm)
