"""Score texts with a bigram model smoothed by deleted interpolation.

A word's probability after its predecessor mixes three maximum-likelihood
estimates: of the pair, of the word alone, and a uniform one. The weights depend
on how often the predecessor was seen. They are learned by expectation
maximisation on deleted counts: each training occurrence is predicted from the
counts of all others, which makes it a held-out one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkledger.llm.key_exchange import (QUESTIONS, answered, exchange, question_rows, shards, table)
from linkledger.llm.storage import kept
from linkledger.llm.tokens import _GRAM, joined, mix, ranked, slices, text_column, word_hashes
from linkledger.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)   # ends each text, and stands before its first word
GRID = 2.0                            # cells per doubling in the deleted counts' summary
CELLS = "bucket int, pair int, word int, n long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, "
          "known_log double, score double")


def is_held_out(doc_id: int | None) -> bool:
    """One document in seven is held out, by a checksum of its id; so are rows
    without an id."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2


class _Tokens:
    """A shard's tokens: documents, distinct words and pairs, and where each
    token finds its own."""

    def __init__(self, docs: pa.Table):
        texts, found, counts = text_column(docs.column("text")), [], []
        self.ids = docs.column("doc_id").to_pylist()
        for first, last in slices(texts):
            words, bounds = word_hashes(*joined(texts, first, last))
            number = np.diff(bounds)
            tokens = np.full(len(words) + len(number), END)
            tokens[np.arange(len(words)) + np.repeat(np.arange(len(number)), number)] = words
            found.append(tokens)
            counts.append(number + 1)
        tokens = np.concatenate(found)
        self.counts = np.concatenate(counts)
        before = np.append(END, tokens[:-1])
        self.words, self.word = ranked(tokens)
        self.pairs, self.pair = ranked(mix(before * _GRAM + tokens))
        self.context = np.append(np.searchsorted(self.words, END), self.word[:-1])
        self.held_out = np.array([is_held_out(i) for i in self.ids])
        self.learned = np.repeat(~self.held_out, self.counts)


def _questions(parts: int):
    """Tell how often a shard's training documents hold each word and pair."""
    def run(docs: pa.Table) -> pa.Table:
        shard = docs.column("shard")[0].as_py()
        with np.errstate(over="ignore"):
            t = _Tokens(docs)
        rows = []
        for kind, keys, place in (("word", t.words, t.word), ("pair", t.pairs, t.pair)):
            counts = np.bincount(place[t.learned], minlength=len(keys)).astype(np.uint64)
            rows += question_rows(kind, shard, keys, counts, parts)
        return table(rows, QUESTIONS)
    return run


def _sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first)


def _counts(docs: pa.Table, answers: pa.Table):
    with np.errstate(over="ignore"):
        t = _Tokens(docs)
    words, pairs = (answered(answers, kind, np.uint64).astype(np.int64) for kind in ("word", "pair"))
    return t, pairs[t.pair], words[t.context], words[t.word]


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts never seen, seen once, two or three times, up to seven times..."""
    return np.frexp(context.astype(np.float64))[1]


def _deleted(n_tokens: int):
    """Count training tokens by context bucket and by the two estimates that
    the other occurrences give them, on a logarithmic grid."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table([], CELLS)
        t, pair, context, word = _counts(docs, answers)
        pair, context, word = (c[t.learned] - 1 for c in (pair, context, word))
        with np.errstate(divide="ignore", invalid="ignore"):
            by_pair = np.where(pair > 0, np.round(GRID * np.log2(pair / context)), -999)
            by_word = np.where(word > 0, np.round(GRID * np.log2(word / n_tokens)), -999)
        cells, n = np.unique(np.stack([_bucket(context), by_pair.astype(int), by_word.astype(int)]),
                             axis=1, return_counts=True)
        return table([(*map(int, c), int(k)) for c, k in zip(cells.T, n)], CELLS)
    return run


def mixture_weights(cells: list[tuple[int, int, int, int]], n_words: int,
                    tolerance: float = 1e-7) -> np.ndarray:
    """Weights of the pair, word and uniform estimates per context bucket.

    ``cells`` counts deleted tokens by bucket and grid places of the two
    estimates. Buckets without tokens take the next lower bucket's weights.
    Fitting a bucket ends when a round raises the log-likelihood by less than its
    ``tolerance``-th part.
    """
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    data = np.array(cells, np.float64).reshape(-1, 4)
    for bucket in range(65):
        own = data[data[:, 0] == bucket]
        if not len(own):
            weights[bucket] = weights[max(bucket - 1, 0)]
            continue
        estimates = np.where(own[:, 1:3] > -999, np.exp2(own[:, 1:3] / GRID), 0.0)
        estimates = np.column_stack([estimates, np.full(len(own), 1 / (n_words + 1))])
        mixed = np.full(3, 1 / 3)
        likelihood, gain = -np.inf, np.inf
        while gain > tolerance * abs(likelihood):
            share = estimates * mixed
            total = share.sum(1, keepdims=True)
            before, likelihood = likelihood, float((np.log(total) * own[:, 3:]).sum())
            gain = likelihood - before
            mixed = (share / total * own[:, 3:]).sum(0) / own[:, 3].sum()
        mixed = np.maximum(mixed, [0, 0, 1e-6])
        weights[bucket] = mixed / mixed.sum()
    return weights


def _scored(weights: np.ndarray, n_tokens: int, n_words: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table([], SCORES)
        t, pair, context, word = _counts(docs, answers)
        w = weights[_bucket(context)]
        p = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n_tokens, 1)
             + w[:, 2] / (n_words + 1))
        first = np.cumsum(t.counts) - t.counts
        sums = [np.add.reduceat(x, first) for x in (word > 0, np.log10(word + 1.0), np.log10(p))]
        return pa.table([pa.array(c, k) for c, k in zip(
            [t.ids, t.held_out, t.counts, sums[0], sums[1], sums[2]],
            [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()])],
            names=[c.split()[0] for c in SCORES.split(", ")])
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the training documents.

    A to Z are lower-cased. A text's tokens are its words and one end; a null
    text is an end alone. Returns per row ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training documents),
    ``train_tokens`` (all of those documents), ``base_score`` (add-one unigram
    estimate) and ``score`` (the interpolated model). Repeated rows count as
    often as they occur. Other columns are ignored; no rows give no rows.
    """
    dealt, count = shards(docs, id_col, text_col)
    by_shard = dealt.groupBy("shard")
    answers = kept(exchange(by_shard.applyInArrow(_questions(count), QUESTIONS),
                            {"word": (np.uint64, _sum), "pair": (np.uint64, _sum)}), "counts")
    totals = answers.filter("shard < 0 and kind = 'word'").agg(F.sum("total"), F.sum("found")).first()
    n_tokens, n_words = totals[0] or 0, totals[1] or 0
    together = by_shard.cogroup(answers.filter("shard >= 0").groupBy("shard"))
    cells = (together.applyInArrow(_deleted(n_tokens), CELLS)
             .groupBy("bucket", "pair", "word").agg(F.sum("n")).collect())
    weights = mixture_weights([tuple(c) for c in cells], n_words)
    base = F.col("known_log") - F.col("n_tokens") * F.log10(F.lit(float(n_tokens + n_words + 1)))
    return (together.applyInArrow(_scored(weights, n_tokens, n_words), SCORES)
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(n_tokens).cast("long").alias("train_tokens"),
                    base.alias("base_score"), "score"))


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all texts of the ``documents`` table."""
    return score_texts(read_table(spark, root, "documents"))
