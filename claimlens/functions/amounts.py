"""Parsing of money typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after commas are removed: optional minus, digits, optional
# fraction.  Anything else ('12d', 'NaN', '3.5 lakh', '1e5') is junk.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_amount(col: Column | str) -> Column:
    """Amount text to double: commas removed, white space trimmed, zero and junk null.

    Both Indian (``5,00,000``) and Western (``500,000``) digit grouping parse to
    500000.  A value equal to zero means "unknown" and becomes null.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = strip_ws(F.translate(col, ",", ""))
    value = F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))
    return F.when(value != 0, value)
