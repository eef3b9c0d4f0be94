"""Substring join of a term dictionary against a text corpus.

A dictionary row matches a corpus row when the case-folded text contains the
case-folded term literally, even inside a word. A naive plan compares every
term with every text (a nested loop). Instead, every term is *anchored* on its
first ``q`` characters: a term can only occur in a text that contains that
prefix, so the corpus is exploded into its distinct ``q``-grams, equi-joined to
the term prefixes and the candidates are confirmed with ``contains``.

* Grams are distinct per text and each term has a single anchor, so a pair is
  produced at most once; repeated rows on either side still repeat pairs.
* Terms of at least ``MIN_ANCHOR`` characters share one anchor length ``q``
  (at most ``gram``, at most the shortest of them). Shorter terms get their
  own pass per length, where the gram is the whole term, so one very short
  term cannot shrink the anchors of all the others. An empty term matches
  every text.
* The dictionary side is broadcast only after its size has been checked.
  Beyond the limit a term is anchored on the rarest of all its grams, as
  counted in the corpus, instead of its first characters: "SODIUM ACETATE" and
  a thousand other salts then don't all meet every text with "SODI". A term
  with a gram that no text holds is left out at once. Only texts that hold an
  anchor are shuffled to meet its terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.config import BROADCAST_MAX_ROWS
from linkledger.functions.text import match_key

DEFAULT_GRAM = 4
# Terms shorter than this are matched by whole-term grams in their own pass.
MIN_ANCHOR = 3
# Bytes of term text we accept on the broadcast side.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

_TERM_KEY = "_term_key"
_TEXT_KEY = "_text_key"
_GRAM = "_gram"


@dataclass(frozen=True)
class DictionaryProfile:
    rows: int
    shortest: int | None  # shortest key of at least MIN_ANCHOR characters
    key_bytes: int
    short_lengths: tuple[int, ...] = ()  # lengths below MIN_ANCHOR present
    has_empty: bool = False

    def fits_broadcast(self) -> bool:
        return (self.rows <= BROADCAST_MAX_ROWS
                and self.key_bytes <= BROADCAST_MAX_BYTES)


def profile_terms(terms: DataFrame, term_col: str) -> DictionaryProfile:
    """One small aggregate over the dictionary: row count, key lengths, size."""
    key = match_key(term_col)
    n = F.length(key)
    row = (terms.where(F.col(term_col).isNotNull())
           .agg(F.count(F.lit(1)).alias("rows"),
                F.min(F.when(n >= MIN_ANCHOR, n)).alias("shortest"),
                F.sum(F.octet_length(key)).alias("key_bytes"),
                F.collect_set(F.when(n < MIN_ANCHOR, n)).alias("short"))
           .first())
    short = sorted(int(x) for x in row["short"])
    return DictionaryProfile(int(row["rows"]),
                             None if row["shortest"] is None else int(row["shortest"]),
                             int(row["key_bytes"] or 0),
                             tuple(x for x in short if x > 0), 0 in short)


def _distinct_grams(text_key: Column, q: int) -> Column:
    """Distinct ``q``-character substrings of a text, in one linear regex
    pass: at every character a look-ahead captures the next ``q`` characters
    (whole code points, line breaks included) and one character is consumed."""
    return F.array_distinct(
        F.regexp_extract_all(text_key, F.lit(f"(?s)(?=(.{{{q}}}))."), 1))


def _first_grams(anchors: DataFrame, q: int) -> DataFrame:
    """Terms anchored on their first ``q`` characters."""
    return anchors.withColumn(_GRAM, F.substring(F.col(_TERM_KEY), 1, q))


def _rarest_grams(anchors: DataFrame, grams: DataFrame, q: int) -> DataFrame:
    """Terms anchored on their gram that the fewest texts hold; terms with a
    gram that is in no text can't match and are left out."""
    held = grams.groupBy(_GRAM).agg(F.count(F.lit(1)).alias("_texts"))
    spelled = (anchors.select(_TERM_KEY).distinct()
               .withColumn(_GRAM, F.explode(_distinct_grams(F.col(_TERM_KEY), q))))
    rarest = (spelled.join(held, _GRAM, "left").groupBy(_TERM_KEY)
              .agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("texts"),
                                  F.col(_GRAM).alias("gram"))).alias("_rarest"))
              .where(F.col("_rarest.texts") > 0)
              .select(_TERM_KEY, F.col("_rarest.gram").alias(_GRAM)))
    return anchors.join(rarest, _TERM_KEY)


def anchored_candidates(texts: DataFrame, anchors: DataFrame, q: int,
                        use_broadcast: bool) -> DataFrame:
    """Candidates of one anchor length: texts exploded into distinct q-grams,
    equi-joined to the terms anchored on one of them."""
    grams = texts.withColumn(_GRAM, F.explode(_distinct_grams(F.col(_TEXT_KEY), q)))
    if use_broadcast:
        return grams.join(F.broadcast(_first_grams(anchors, q)), on=_GRAM, how="inner")
    # Grams of a stream can't be counted before they are joined.
    anchors = _first_grams(anchors, q) if texts.isStreaming else _rarest_grams(anchors, grams, q)
    # First drop grams that anchor no term, using the distinct anchors (far
    # fewer than terms, and checked), so only candidates are shuffled.
    keys = anchors.select(_GRAM).distinct()
    if keys.count() <= BROADCAST_MAX_ROWS:
        grams = grams.join(F.broadcast(keys), on=_GRAM, how="left_semi")
    return grams.join(anchors, on=_GRAM, how="inner")


def _with_empty_terms(texts: DataFrame, empty: DataFrame, use_broadcast: bool) -> DataFrame:
    """Every text with every empty term. Too many of them to broadcast go to
    each of the tasks among which the texts are dealt."""
    if use_broadcast:
        return texts.withColumn(_GRAM, F.lit("")).join(
            F.broadcast(empty.withColumn(_GRAM, F.lit(""))), on=_GRAM, how="inner")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.withColumn(_GRAM, F.pmod(F.spark_partition_id(), F.lit(tasks)).cast("string"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<string>"))
    return dealt.join(empty.select("*", everywhere.alias(_GRAM)), on=_GRAM, how="inner")


def match_terms(corpus: DataFrame, terms: DataFrame, text_col: str,
                term_col: str, gram: int = DEFAULT_GRAM,
                broadcast: bool | None = None,
                profile: DictionaryProfile | None = None) -> DataFrame:
    """Inner substring join: every (corpus row, dictionary row) pair where the
    upper-cased ``text_col`` contains the upper-cased ``term_col``.

    Returns all columns of both inputs (names must not collide). Rows with a
    null text or term never match. ``broadcast=None`` decides from the
    dictionary's checked size.
    """
    profile = profile or profile_terms(terms, term_col)
    use_broadcast = profile.fits_broadcast() if broadcast is None else broadcast
    anchors = (terms.where(F.col(term_col).isNotNull())
               .withColumn(_TERM_KEY, match_key(term_col)))
    key_len = F.length(F.col(_TERM_KEY))
    texts = (corpus.where(F.col(text_col).isNotNull())
             .withColumn(_TEXT_KEY, match_key(text_col)))

    passes = []
    if profile.shortest is not None:
        q = max(1, min(gram, profile.shortest))
        passes.append(anchored_candidates(texts, anchors.where(key_len >= MIN_ANCHOR), q,
                                          use_broadcast))
    for n in profile.short_lengths:
        passes.append(anchored_candidates(texts, anchors.where(key_len == n), n,
                                          use_broadcast))
    if profile.has_empty:
        passes.append(_with_empty_terms(texts, anchors.where(key_len == 0), use_broadcast))
    if not passes:
        passes.append(anchored_candidates(texts, anchors, gram, use_broadcast))

    candidates = passes[0]
    for more in passes[1:]:
        candidates = candidates.unionByName(more)
    return (candidates.where(F.col(_TEXT_KEY).contains(F.col(_TERM_KEY)))
            .drop(_GRAM, _TEXT_KEY, _TERM_KEY))


def match_terms_nested(corpus: DataFrame, terms: DataFrame, text_col: str,
                       term_col: str) -> DataFrame:
    """Same result as :func:`match_terms` by a broadcast nested-loop join.

    Compares every pair, so it is only for small dictionaries and for checking
    the anchored plan; the dictionary is the broadcast side, after the same
    size check as the anchored join.
    """
    if not profile_terms(terms, term_col).fits_broadcast():
        raise ValueError("dictionary too large for a nested-loop match; "
                         "use match_terms")
    anchors = F.broadcast(terms.where(F.col(term_col).isNotNull())
                          .withColumn(_TERM_KEY, match_key(term_col)))
    texts = (corpus.where(F.col(text_col).isNotNull())
             .withColumn(_TEXT_KEY, match_key(text_col)))
    return (texts.join(anchors, F.col(_TEXT_KEY).contains(F.col(_TERM_KEY)),
                       "inner")
            .drop(_TEXT_KEY, _TERM_KEY))
