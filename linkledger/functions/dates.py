"""Parsing of the three publication date spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spellings a publication date may arrive in: regular expression that the
# untrimmed text must match in full, Spark datetime pattern, and format label.
# There is no year 0.
YEAR = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
DATE_SPELLINGS = (
    (rf"^[0-9]{{2}}/[0-9]{{2}}/{YEAR}$", "dd/MM/yyyy", "dmy"),
    (rf"^{YEAR}-[0-9]{{2}}-[0-9]{{2}}$", "yyyy-MM-dd", "iso"),
    (r"^[1-9][0-9]? (January|February|March|April|May|June|July|August|"
     rf"September|October|November|December) {YEAR}$", "d MMMM yyyy", "long"),
)


def parse_pub_date(col: Column | str) -> tuple[Column, Column]:
    """Return ``(day, format)`` for a raw date column.

    A value parses only when it matches one spelling exactly and names a real
    day (``31/02/2020`` does not); otherwise both results are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    day = None
    label = None
    for regex, pattern, name in DATE_SPELLINGS:
        parsed = F.when(c.rlike(regex), F.try_to_date(c, pattern))
        day = parsed if day is None else F.coalesce(day, parsed)
        hit = F.when(parsed.isNotNull(), F.lit(name))
        label = hit if label is None else F.coalesce(label, hit)
    return day, label
