"""Text expressions used by the mention graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A literal escape left by a bad decoder: backslash, 'x', two lower-case hex
# digits. Upper-case hex such as \xAB is real text and is kept.
ESCAPE_PATTERN = r"\\x[0-9a-f]{2}"


def match_key(col: Column | str) -> Column:
    """Case-folded text for substring matching.

    Spark's ``upper`` applies full Unicode case mapping (``ß`` becomes ``SS``,
    ligatures expand), which is what both sides of a match are compared in.
    Nothing is trimmed or accent-folded.
    """
    return F.upper(F.col(col) if isinstance(col, str) else col)


def clean_journal(col: Column | str) -> Column:
    """Delete every literal ``\\xNN`` escape in one pass, then trim spaces.

    ``trim`` removes U+0020 only; tabs and other white space stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, ESCAPE_PATTERN, ""))


def canonical_spelling(col: Column | str) -> Column:
    """Lower-cased text with each run of white space collapsed to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def is_blank(col: Column | str) -> Column:
    """True for an empty or white-space-only string, false for a null. White
    space is what Unicode calls so, no-break spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(r"(?U)\S")
