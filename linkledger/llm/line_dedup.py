"""Remove lines that repeat an earlier line with at most one word changed, where
one word is a small enough share of the line.

Two lines are within one word edit exactly when deleting one word from either,
or from both at the same place, makes them equal. Each line therefore emits
hashed keys of its one-word deletions, and equal keys meet: a key that includes
the place of the deletion proves a distance of one, so that only the earliest
document of each key matters and no pairs are formed. To keep the number of keys
small, a line emits deletions only if another line shares its first or second
half, which one edit must leave intact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkledger.llm.key_exchange import (QUESTIONS, answered, exchange, question_rows, shards, table)
from linkledger.llm.storage import kept
from linkledger.llm.tokens import _GRAM, mix, joined, ranked, slices, text_column, word_hashes
from linkledger.sources.tables import read_table

NEVER = np.int64(2**63 - 1)
MIXED = np.uint32(2**32 - 1)
_INVERSE = np.uint64(pow(int(_GRAM), -1, 2**64))


class _Lines:
    """The lines of a shard that have words: document, place in it, and
    hashes of the whole line and of its word sequence's parts. One word may
    change in lines of ``editable`` words or more."""

    def __init__(self, docs: pa.Table, editable: int):
        self.editable = editable
        texts = text_column(docs.column("text"))
        ids = docs.column("doc_id").fill_null(NEVER).to_numpy()
        row, at, count, words = [], [], [], []
        for first, last in slices(texts):
            data, starts = joined(texts, first, last)
            breaks = np.flatnonzero(data == 10)
            hashes, bounds = word_hashes(data, breaks)
            size = np.diff(bounds)
            doc = np.searchsorted(starts, breaks[:-1] + 1, "right") - 1
            row.append(doc + first)
            at.append(np.arange(len(doc)) - np.searchsorted(doc, doc))
            count.append(size)
            words.append(hashes)
        row, at, size = map(np.concatenate, (row, at, count))
        offset = np.cumsum(size) - size
        filled = size > 0
        self.n_lines = np.bincount(row, minlength=len(ids))
        self.row, self.at, self.size, self.offset = (x[filled] for x in (row, at, size, offset))
        self.doc = ids[self.row]
        values = np.concatenate(words)
        n = len(values) + 1
        self.up = np.cumprod(np.append(np.uint64(1), np.full(n, _GRAM)), dtype=np.uint64)
        self.down = np.cumprod(np.append(np.uint64(1), np.full(n, _INVERSE)), dtype=np.uint64)
        self.total = np.append(np.uint64(0), np.cumsum(values * self.up[:len(values)], dtype=np.uint64))
        self.whole = mix(self.run(self.offset, self.size) + self.size.astype(np.uint64))

    def run(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Hash of ``size`` words from ``start``, the same wherever they stand."""
        return (self.total[start + size] - self.total[start]) * self.down[start]

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of both halves of each line that may differ by an edit, for the
        lengths that it and a line one word shorter can have in common."""
        long = np.flatnonzero(self.size >= self.editable)
        keys, line = [], []
        for shorter in (0, 1):
            size = self.size[long] - shorter
            half = size // 2
            for tail in (0, 1):
                start = self.offset[long] + tail * (self.size[long] - half)
                keys.append(mix(self.run(start, half) + (size * 2 + tail).astype(np.uint64)))
                line.append(long)
        return np.concatenate(keys), np.concatenate(line)

    def deletions(self, line: np.ndarray):
        """For every word of the given lines: line, hash of the line without the
        word, and that hash with the word's place."""
        size = self.size[line]
        each = np.repeat(line, size)
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        start, size = self.offset[each], self.size[each]
        rest = self.run(start + k + 1, size - k - 1)
        without = mix(self.run(start, k) + rest * self.up[k] + (size - 1).astype(np.uint64))
        return each, without, mix(without + (k + 1).astype(np.uint64) * _GRAM)


def _first(keys: np.ndarray, values: np.ndarray, merge) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], merge(values, new) if len(new) else values


def _earliest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, first)


def _one_or_mixed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    low = np.minimum.reduceat(values, first)
    return np.where(low == np.maximum.reduceat(values, first), low, MIXED)


def _differ(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _one_or_mixed(values, first) == MIXED


def _half_questions(parts: int, editable: int):
    """Ask which halves belong to more than one distinct line."""
    def run(docs: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            lines = _Lines(docs, editable)
            keys, line = lines.halves()
        owner = np.minimum((lines.whole[line] >> np.uint64(32)).astype(np.uint32), MIXED - 1)
        return table(question_rows("half", docs.column("shard")[0].as_py(),
                                   *_first(keys, owner, _one_or_mixed), parts), QUESTIONS)
    return run


def _line_keys(lines: _Lines, answers: pa.Table) -> dict[str, tuple[np.ndarray, ...]]:
    """Per kind of question: keys, the line of each, whether the line is found
    under the key, and whether it looks the key up. Lines without a word don't look
    each other up: equal ones may lack words at different places."""
    keys, line = lines.halves()
    shared = answered(answers, "half", np.bool_)[ranked(keys)[1]]
    each, without, placed = lines.deletions(np.unique(line[shared]))
    everything = np.arange(len(lines.whole))
    edited = np.unique(each)
    longer = lines.size[each] > lines.editable
    return {
        "line": (np.concatenate([lines.whole, without[longer]]), np.concatenate([everything, each[longer]]),
                 np.arange(len(lines.whole) + longer.sum()) < len(lines.whole),
                 np.ones(len(lines.whole) + longer.sum(), bool)),
        "shorter": (np.concatenate([without, lines.whole[edited]]), np.concatenate([each, edited]),
                    np.arange(len(each) + len(edited)) < len(each),
                    np.arange(len(each) + len(edited)) >= len(each)),
        "placed": (placed, each, np.ones(len(each), bool), np.ones(len(each), bool)),
    }


def _line_questions(parts: int, editable: int):
    """Ask for the first document of every key of a shard's lines."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table([], QUESTIONS)
        rows = []
        with np.errstate(over="ignore"):
            lines = _Lines(docs, editable)
            for kind, (keys, line, found, _) in _line_keys(lines, answers).items():
                values = np.where(found, lines.doc[line], NEVER)
                rows += question_rows(kind, docs.column("shard")[0].as_py(),
                                      *_first(keys, values, _earliest), parts)
        return table(rows, QUESTIONS)
    return run


def _cleaned(docs: pa.Table, answers: pa.Table, editable: int) -> pa.Table:
    """Cut repeated lines out of a shard's documents."""
    if not docs.num_rows:
        return (docs.drop_columns(["shard"]).append_column("n_lines", pa.array([], pa.int64()))
                .append_column("n_removed_lines", pa.array([], pa.int64())))
    with np.errstate(over="ignore"):
        lines = _Lines(docs, editable)
        asked = _line_keys(lines, answers)
    gone = np.zeros(len(lines.whole), bool)
    for kind, (keys, line, found, asks) in asked.items():
        distinct, place = ranked(keys)
        gone[line[asks & (answered(answers, kind, np.int64)[place] < lines.doc[line])]] = True
        # Within a document, the first line under each key stays.
        own = np.lexsort([lines.at[line], lines.row[line], place])
        same = np.append(False, (place[own][1:] == place[own][:-1])
                         & (lines.row[line][own][1:] == lines.row[line][own][:-1]))[:len(own)]
        group = np.cumsum(~same) - 1
        first = np.full(group[-1] + 1 if len(group) else 0, NEVER)
        np.minimum.at(first, group[found[own]], lines.at[line][own][found[own]])
        gone[line[own][asks[own] & (first[group] < lines.at[line][own])]] = True
    texts = docs.column("text").to_pylist()
    removed = np.zeros(len(texts), np.int64)
    rows = lines.row[gone]
    for row, at in zip(np.unique(rows), np.split(lines.at[gone], np.flatnonzero(np.diff(rows)) + 1)):
        drop = set(at.tolist())
        texts[row] = "\n".join(x for i, x in enumerate(texts[row].split("\n")) if i not in drop)
        removed[row] = len(drop)
    docs = docs.drop_columns(["shard"])
    return (docs.set_column(docs.column_names.index("text"), "text", pa.array(texts, pa.string()))
            .append_column("n_lines", pa.array(lines.n_lines, pa.int64()))
            .append_column("n_removed_lines", pa.array(removed, pa.int64())))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          changed_share: float = 0.125) -> DataFrame:
    """Remove every line that an earlier line repeats but for one word at most.

    The bound on the change is the same share of every line: a word may be added,
    removed or replaced where that is at most ``changed_share`` of the line's words.
    With 0.125, two lines of 8 words that share 7 are repeats, and two lines of 3
    words that share 2 are different lines. 0 removes equal lines only.

    Earlier means in a document with a smaller id, or further up in the same
    one. Words are compared with A to Z in lower case and white space ignored.
    Lines without words always stay. An earlier line counts even if it is itself
    removed.

    Returns all rows and columns with the remaining text, named ``doc_id`` and
    ``text``, and adds ``n_lines`` and ``n_removed_lines`` (existing columns of
    these names are dropped). A null text stays null. Rows without an id come
    last: they lose lines to others, and keep what repeats only among them.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col, "doc_id", "text", "shard",
                                                   "n_lines", "n_removed_lines")]
    editable = math.ceil(1 / changed_share) if changed_share > 0 else 2**62
    dealt, count = shards(docs, id_col, text_col, *others)
    by_shard = dealt.groupBy("shard")
    bare = dealt.select("shard", "doc_id", "text").groupBy("shard")
    halves = kept(exchange(bare.applyInArrow(_half_questions(count, editable), QUESTIONS),
                           {"half": (np.uint32, _differ)}).filter("shard >= 0"), "halves")
    asked = bare.cogroup(halves.groupBy("shard")).applyInArrow(_line_questions(count, editable), QUESTIONS)
    found = kept(exchange(asked, {kind: (np.int64, _earliest) for kind in ("line", "shorter", "placed")})
                 .filter("shard >= 0"), "lines")
    kinds = {f.name: f.dataType.simpleString() for f in dealt.schema if f.name != "shard"}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return (by_shard.cogroup(halves.union(found).groupBy("shard"))
            .applyInArrow(lambda docs, answers: _cleaned(docs, answers, editable),
                          f"{schema}, n_lines long, n_removed_lines long"))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
