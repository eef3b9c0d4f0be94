"""Remove passages that already stand in an earlier document.

The corpus is parsed as for a prefix-free parse: a rolling hash triggers phrase
boundaries that depend on the content alone, so repeated text falls into equal
phrases wherever it stands. The dictionary of distinct phrases settles nearly
all repeated text at once. A passage that ends inside phrases is settled by
the order of dictionary suffixes, of which only equality of their first
``length`` bytes matters here; it is taken from hashes of those bytes instead
of a full suffix array, and only where a fingerprint shared by different
phrases shows that such bytes may stand elsewhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkledger.llm.key_exchange import (QUESTIONS, answered, exchange, question_rows, shards, table)
from linkledger.llm.storage import kept
from linkledger.llm.tokens import _BASE, _BASE_INVERSE, _BYTE, _power, joined, mix, ranked, slices, text_column
from linkledger.sources.tables import read_table

TRIGGER, PHRASE = 28, 128     # bytes of the trigger window, average phrase length
MIXED = np.uint32(2**32 - 1)
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class _Slice:
    """Phrases and byte windows of some whole documents.

    ``window`` holds the start of every ``length``-byte string within a
    document, ``doc`` its document and ``phrase`` its phrase.
    """

    def __init__(self, texts: pa.Array, first: int, last: int, known: np.ndarray, length: int):
        self.data, self.starts = joined(texts, first, last)
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _power("up", _BASE, n), out=total[1:])
        self.total, self.down, self.length = total, _power("down", _BASE_INVERSE, n), length
        fits = np.maximum(np.diff(self.starts) - length, 0) * known
        self.window = (np.repeat(self.starts[:-1] - np.cumsum(fits) + fits, fits)
                       + np.arange(fits.sum())).astype(np.int32)
        self.doc = np.repeat(np.arange(last - first, dtype=np.int32), fits)
        self.grams = mix((total[TRIGGER:] - total[:-TRIGGER]) * self.down[:n + 1 - TRIGGER]) \
            if n >= TRIGGER else np.zeros(0, np.uint64)
        if not len(self.window):
            self.phrase = self.window
            self.phrases = np.zeros(0, np.uint64)
            self.phrase_doc = self.window
            return
        triggers = self.grams % np.uint64(PHRASE) == 0
        begins = triggers[self.window] | np.append(True, np.diff(self.doc) > 0)
        begin = np.flatnonzero(begins)
        self.phrase = np.cumsum(begins, dtype=np.int32) - np.int32(1)
        low = self.window[begin]
        high = self.window[np.append(begin[1:], len(self.window)) - 1] + length
        self.phrases = mix((total[high] - total[low]) * self.down[low] + (high - low).astype(np.uint64))
        self.phrase_doc = self.doc[begin]
        triggers = np.cumsum(triggers)
        self.ahead = (triggers[self.window + length - TRIGGER] - triggers[self.window]).astype(np.uint8)

    def fingerprints(self) -> np.ndarray:
        """Per window the smallest trigger-sized hash inside it, with the number
        of phrases that begin inside: equal windows have equal fingerprints, and
        neighbouring windows of one phrase mostly share one."""
        span, low, width = self.length - TRIGGER + 1, self.grams, 1
        while width * 2 <= span:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        return low[self.window] + self.ahead.astype(np.uint64) * _BASE

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of the chosen windows' bytes."""
        at = self.window[chosen]
        return mix((self.total[at + self.length] - self.total[at]) * self.down[at])


def _sliced(docs: pa.Table, length: int):
    texts = text_column(docs.column("text"))
    ids = docs.column("doc_id").fill_null(0).to_numpy()
    known = docs.column("doc_id").is_valid().to_numpy()
    for first, last in slices(texts):
        yield ids[first:last], _Slice(texts, first, last, known[first:last], length), first


def _smallest(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its smallest value."""
    order = np.lexsort([values, keys])
    keys, values = keys[order], values[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return keys[new], values[new]


def _phrase_questions(parts: int, length: int):
    """Ask for each phrase's first document, and which fingerprints occur in
    more than one phrase."""
    def run(docs: pa.Table) -> pa.Table:
        shard, phrases, marks = docs.column("shard")[0].as_py(), [], []
        with np.errstate(over="ignore"):
            for ids, part, _ in _sliced(docs, length):
                phrases.append((part.phrases, ids[part.phrase_doc]))
                if len(part.window):
                    mark = part.fingerprints()
                    at = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (np.diff(part.phrase) > 0)))
                    inside = part.phrases[part.phrase[at]] >> np.uint64(32)
                    marks.append((mark[at], np.minimum(inside.astype(np.uint32), MIXED - 1)))
        rows = question_rows("phrase", shard, *_smallest(*map(np.concatenate, zip(*phrases))), parts)
        if marks:
            keys, inside = map(np.concatenate, zip(*marks))
            order = np.argsort(keys, kind="stable")
            keys, inside = keys[order], inside[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            rows += question_rows("mark", shard, keys[first], _one_or_mixed(inside, first), parts)
        return table(rows, QUESTIONS)
    return run


def _one_or_mixed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    low = np.minimum.reduceat(values, first)
    return np.where(low == np.maximum.reduceat(values, first), low, MIXED)


def _first_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, first)


def _shared(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _one_or_mixed(values, first) == MIXED


def _settled(docs: pa.Table, answers: pa.Table, length: int):
    """What the first exchange says about a shard's windows.

    Per slice: ids, slice, its first row, whether each window's phrase stands
    in an earlier document, and the windows that remain to be looked up.
    """
    parts, runs, marks = list(_sliced(docs, length)), [], []
    for _, part, _ in parts:
        mark = part.fingerprints() if len(part.window) else np.zeros(0, np.uint64)
        runs.append(np.append(True, mark[1:] != mark[:-1])[:len(mark)])
        marks.append(mark[runs[-1]])
        del part.grams
    ends = np.cumsum([len(m) for m in marks])[:-1]
    shared = np.split(answered(answers, "mark", np.bool_)[ranked(np.concatenate(marks))[1]], ends)
    ends = np.cumsum([len(part.phrases) for _, part, _ in parts])[:-1]
    earliest = answered(answers, "phrase", np.int64)
    earliest = np.split(earliest[ranked(np.concatenate([p.phrases for _, p, _ in parts]))[1]], ends)
    for (ids, part, first), run, flags, known in zip(parts, runs, shared, earliest):
        covered = (known < ids[part.phrase_doc])[part.phrase]
        flags = np.repeat(flags, np.diff(np.append(np.flatnonzero(run), len(run))))
        yield ids, part, first, covered, np.flatnonzero(~covered & flags)


def _string_questions(parts: int, length: int):
    """Ask for the first document of each byte string that phrases leave open."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table([], QUESTIONS)
        with np.errstate(over="ignore"):
            found = [(part.strings(open_), ids[part.doc[open_]])
                     for ids, part, _, _, open_ in _settled(docs, answers, length)]
        keys, first = _smallest(*map(np.concatenate, zip(*found)))
        return table(question_rows("string", docs.column("shard")[0].as_py(), keys, first, parts), QUESTIONS)
    return run


def _cut(length: int):
    """Cut all repeated bytes out of a shard's documents."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if not docs.num_rows:
            return table(rows, RESULT)
        valid = docs.column("doc_id").is_valid().to_pylist()
        with np.errstate(over="ignore"):
            settled = [(*s, s[1].strings(s[4])) for s in _settled(docs, answers, length)]
            earliest = answered(answers, "string", np.int64)
            earliest = np.split(earliest[ranked(np.concatenate([s[-1] for s in settled]))[1]],
                                np.cumsum([len(s[-1]) for s in settled])[:-1])
            for (ids, part, first, covered, open_, _), known in zip(settled, earliest):
                covered[open_] = known < ids[part.doc[open_]]
                change = np.zeros(len(part.data) + 1, np.int32)
                at = part.window[covered]
                change[at] += 1
                change[at + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                begins = gone & ~np.append(False, gone[:-1])
                for i, (a, b) in enumerate(zip(part.starts[:-1], part.starts[1:] - 1)):
                    mask = gone[a:b]
                    rows.append((int(ids[i]) if valid[first + i] else None, int(b - a), int(mask.sum()),
                                 int(begins[a:b].sum()),
                                 hashlib.sha256(part.data[a:b][~mask].tobytes()).hexdigest()))
        return table(rows, RESULT)
    return run


def remove_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    in a document with a smaller id.

    Texts are compared as UTF-8 bytes and judged on the input; matches never
    cross documents. Returns per row ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the remaining
    bytes. A null text is empty; texts shorter than ``length`` stay whole, and
    so do rows without an id, which don't count as earlier for others either.
    Rows sharing an id don't affect each other. Other columns are ignored.
    """
    dealt, count = shards(docs, id_col, text_col)
    by_shard = dealt.groupBy("shard")
    phrases = kept(exchange(by_shard.applyInArrow(_phrase_questions(count, length), QUESTIONS),
                            {"phrase": (np.int64, _first_document), "mark": (np.uint32, _shared)})
                   .filter("shard >= 0"), "phrases")
    asked = by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(_string_questions(count, length), QUESTIONS)
    strings = kept(exchange(asked, {"string": (np.int64, _first_document)}).filter("shard >= 0"), "strings")
    answers = phrases.union(strings)
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(_cut(length), RESULT)


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Text of the whole ``documents`` table that earlier documents hold."""
    return remove_repeated_text(read_table(spark, root, "documents"))
