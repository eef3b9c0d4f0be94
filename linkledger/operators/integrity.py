"""Table constraints re-expressed as set-based checks.

Spark's Parquet tables do not enforce primary keys, foreign keys or NOT NULL,
so each declared constraint becomes an operator that reports (or removes) the
rows breaking it in bulk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_columns(columns: list[str]) -> Column:
    """Comma-joined names of the null columns among ``columns``, in order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def null_violations(df: DataFrame, required: list[str],
                    name: str = "missing") -> DataFrame:
    """Rows with a null in any required column, naming the null columns."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).withColumn(name, missing_columns(required))


def whole_row(columns: list[str]) -> Column:
    """A struct of the columns: compares nulls as equal when grouped."""
    return F.struct(*[F.col(c) for c in columns])


def duplicate_keys(df: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct versions.

    ``versions`` counts distinct ``compare`` tuples with nulls equal; it is a
    two-level aggregate, so a hot key is pre-aggregated before its shuffle.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole_row(compare)).alias("versions"))
            .where(F.col("rows") >= 2))


def exact_copies(df: DataFrame, columns: list[str], name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal) with how often it occurs."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def length_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows where a column holds more characters than its declared width.

    Lengths count Unicode code points, spaces included, nothing trimmed.
    """
    over = F.lit(False)
    for c, n in limits.items():
        over = over | (F.length(c) > n)
    return df.where(over)


def orphans(child: DataFrame, parent: DataFrame, child_key: str,
            parent_key: str) -> DataFrame:
    """Child rows whose key names no parent row (a broken foreign key)."""
    keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.join(keys, child_key, "left_anti").select(*child.columns)


def cascade_delete(child: DataFrame, removed_keys: DataFrame, child_key: str) -> DataFrame:
    """Child rows left after the parents in ``removed_keys`` are deleted with
    ``ON DELETE CASCADE``."""
    keys = removed_keys.select(child_key).distinct()
    return child.join(keys, child_key, "left_anti").select(*child.columns)


def restricted_updates(changes: DataFrame, child: DataFrame, old_key: str,
                       new_key: str, child_key: str) -> DataFrame:
    """Key changes that ``ON UPDATE RESTRICT`` blocks: changes whose old key
    differs from the new one while child rows still refer to the old key.
    Adds ``referencing_rows``; child references are counted per key before
    the join, so a heavily referenced key is combined map-side."""
    refs = (child.groupBy(F.col(child_key).alias(old_key))
            .agg(F.count(F.lit(1)).alias("referencing_rows")))
    moving = changes.where(F.col(new_key).isNotNull()
                           & (F.col(new_key) != F.col(old_key)))
    return moving.join(refs, old_key, "inner")
