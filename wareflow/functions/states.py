"""Handling-state codes.

State codes arrive padded, in mixed case, empty or NULL. Reports compare them
after trimming Unicode white space and upper-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, written as a regex class
# that Java and RE2 both accept.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The handling-state codes that the warehouse reports break out by name.
STATE_CODES = ("RCV", "SRT", "STO", "PCK", "SHP", "TRN", "DLV", "RTN", "LST", "DMG")


def strip_space(col: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_state(col: Column | str) -> Column:
    """Trimmed, upper-cased state code; empty becomes NULL."""
    s = F.upper(strip_space(col))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank(col: Column | str) -> Column:
    """True for NULL or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_space(c) == "")
