"""Words one typing error away from a term, without comparing all with all.

Two words differ by one added, removed, replaced or swapped character exactly if
they are unequal and become equal after removing at most one character from each,
up to a check of the distance. So both sides are spelled out with each character
left out, joined on equal spellings, and only the pairs found are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_left_out(word: Column) -> Column:
    """The word itself and every spelling of it with one character left out."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.left(word, i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), F.when(F.length(word) > 0, cut).otherwise(F.array())))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one added, removed, replaced or swapped character parts two words."""
    def swapped(i: Column) -> Column:
        return F.concat(F.left(a, i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b
    apart = F.levenshtein(a, b)
    swap = F.when((apart == 2) & (F.length(a) == F.length(b)),
                  F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)).otherwise(False)
    return (apart == 1) | swap


def near_misses(terms: DataFrame, words: DataFrame, term: str, word: str) -> DataFrame:
    """Distinct pairs ``(term, word)`` that one typing error parts.

    Neither side is copied whole to every task, so both may be large: each word
    brings as many rows as it has characters. Nulls take no part.
    """
    spelled = lambda df, c: (df.where(F.col(c).isNotNull()).select(c).distinct()
                             .withColumn("_spelling", F.explode(one_left_out(F.col(c)))))
    return (spelled(terms, term).join(spelled(words, word), "_spelling").select(term, word).distinct()
            .where(one_error_apart(F.col(term), F.col(word))))
