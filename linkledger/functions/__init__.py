"""Column expressions built from Spark built-ins (no Python UDFs)."""

from linkledger.functions.text import (
    canonical_spelling, clean_journal, is_blank, match_key,
)
from linkledger.functions.dates import parse_pub_date
from linkledger.functions.money import line_amount
from linkledger.functions.sketches import approx_distinct

__all__ = ["approx_distinct", "canonical_spelling", "clean_journal", "is_blank",
           "line_amount", "match_key", "parse_pub_date"]
