"""Mergeable sketches for approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theta sketch size: 2^14 nominal entries. Counts below that are exact; above
# it the relative standard error is about 1/sqrt(2^14), under 1%.
THETA_LG_NOM_ENTRIES = 14


def approx_distinct(col: str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Approximate number of distinct non-null values of ``col``.

    A theta sketch per group: partial sketches are built map-side and merged,
    so a large group never has to be gathered; a group's state is bounded by
    the sketch size whatever the number of rows.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries)).cast("double")
