"""Text expressions: Unicode trimming, the incident taxonomy and defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode (and Python's str.isspace) treats as white
# space: tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C..U+001F, space, next line U+0085, no-break
# space U+00A0, ogham space U+1680, U+2000..U+200A, line separator U+2028,
# paragraph separator U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Raw feed type (upper-cased, untrimmed) -> incident category. Anything else
# is OTRO.
TYPE_CATEGORIES = {
    "ACCIDENT": "ACCIDENTE",
    "JAM": "CONGESTION",
    "ROAD_CLOSED": "CORTE_RUTA",
    "HAZARD": "PELIGRO_VIAL",
    "WEATHERHAZARD": "PELIGRO_VIAL",
}
OTHER_CATEGORY = "OTRO"

# Defaults written in place of missing text during cleaning.
UNKNOWN_DISTRICT = "DESCONOCIDA"
UNNAMED_STREET = "SIN NOMBRE"
UNSPECIFIED_SUBTYPE = "NO_ESPECIFICADO"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def is_blank_or_null(col: Column) -> Column:
    """True for null or the empty string (not for white space only)."""
    return col.isNull() | (col == F.lit(""))


def default_if_empty(col: Column, default: str, strip: bool) -> Column:
    """``default`` for null or '' text; otherwise the text, stripped if asked.

    The emptiness test runs before the strip, so text made only of white space
    becomes '' rather than the default.
    """
    kept = strip_unicode(col) if strip else col
    return F.when(is_blank_or_null(col), F.lit(default)).otherwise(kept)


def incident_category(raw_type: Column) -> Column:
    """Map a raw feed type to its incident category (see TYPE_CATEGORIES)."""
    upper = F.upper(raw_type)
    expr = None
    for raw, category in TYPE_CATEGORIES.items():
        expr = (F.when(upper == F.lit(raw), F.lit(category)) if expr is None
                else expr.when(upper == F.lit(raw), F.lit(category)))
    return expr.otherwise(F.lit(OTHER_CATEGORY))
