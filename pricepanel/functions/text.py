"""Name cleaning and the text predicates used on report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Prefix of a metropolitan-area city name as printed in the reports.
METRO_PREFIX = "ZM "

# Footer, note and national-average rows of a report, matched on the state
# cell: anywhere for "Precio PPP" and "Promedio", at the start for the rest.
NOTE_ROW_PATTERN = r"Precio PPP|^ND:|^Nota:|^1/|^2/|Promedio"


def clean_name(col: Column | str) -> Column:
    """Non-breaking spaces become spaces, then outer spaces are removed.

    Case, accents and inner spaces are kept; the function is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.replace(c, F.lit(NBSP), F.lit(" ")))


def is_metro(city: Column | str) -> Column:
    """True when the city as printed starts with ``ZM`` and a plain space."""
    c = F.col(city) if isinstance(city, str) else city
    return F.coalesce(c.startswith(METRO_PREFIX), F.lit(False))


def strip_blank(col: Column) -> Column:
    """Remove white space, U+00A0 included, at both ends."""
    return F.regexp_replace(col, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
