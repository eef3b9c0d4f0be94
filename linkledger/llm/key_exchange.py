"""Look up corpus-wide facts about billions of hashed keys with little data.

Documents are dealt into shards by id. A shard asks about its distinct keys
(n-grams, phrases): it sorts them and sends each range of the key space one
message of delta-coded keys with a value per key. A range combines the values
of all shards and answers each message in the order of its keys, so an answer
needs no keys. A frequent key appears once per shard however often it occurs,
and key ranges are even because keys are hashes: no group grows with skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from linkledger.llm.storage import text_bytes

QUESTIONS = "kind string, part int, shard int, keys binary, values binary"
ANSWERS = "shard int, kind string, part int, values binary, total long, found long"
SHARD_BYTES = 8 << 20     # text that one task holds at a time


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte of equal weight, so that Spark's compression of
    shuffled data removes the many leading zeros."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(dtype).ravel()


def shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           *others: str) -> tuple[DataFrame, int]:
    """``(shard, doc_id, text, *others)`` and the number of shards, which
    follows the size of the texts. Rows without an id are dealt by their text."""
    count = max(text_bytes(docs, text_col) // SHARD_BYTES + 1,
                docs.sparkSession.sparkContext.defaultParallelism)
    own = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    key = F.xxhash64(own, F.lit(1))
    return docs.select(F.pmod(key, F.lit(count)).cast("int").alias("shard"),
                       F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"), *others), count


def question_rows(kind: str, shard: int, keys: np.ndarray, values: np.ndarray, parts: int) -> list:
    """Messages about sorted distinct ``keys``, one for each range that has any."""
    step = 2**64 // parts + 1
    ends = np.searchsorted(keys, np.arange(1, parts, dtype=object) * step) if parts > 1 else []
    rows = []
    for part, (a, b) in enumerate(zip([0, *ends], [*ends, len(keys)])):
        if b > a:
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            rows.append((kind, part, shard, _planes(steps), _planes(values[a:b])))
    return rows


def table(rows: list, schema: str) -> pa.Table:
    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "long": pa.int64(),
             "double": pa.float64(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _answer(combine: dict[str, tuple[str, Callable]]):
    def run(messages: pa.Table) -> pa.Table:
        kind, part = messages.column("kind")[0].as_py(), messages.column("part")[0].as_py()
        dtype, merge = combine[kind]
        with np.errstate(over="ignore"):
            keys = [np.cumsum(_numbers(k, np.uint64), dtype=np.uint64)
                    for k in messages.column("keys").to_pylist()]
        values = np.concatenate([_numbers(v, dtype) for v in messages.column("values").to_pylist()])
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        merged = merge(values[order], np.flatnonzero(new))
        out = np.empty(len(keys), merged.dtype)
        out[order] = merged[np.cumsum(new) - 1]
        rows = [(s, kind, part, _planes(v), None, None)
                for s, v in zip(messages.column("shard").to_pylist(), np.split(out, ends))]
        total = (-1, kind, part, None, int(merged.sum()), int(np.count_nonzero(merged)))
        return table([*rows, total], ANSWERS)
    return run


def exchange(questions: DataFrame, combine: dict[str, tuple[str, Callable]]) -> DataFrame:
    """Answer all questions.

    ``combine[kind]`` is the value type and a function of the values sorted by
    key and the first index of each key, which returns one value per key.
    The answer with shard -1 has each range's sum of combined values and the
    number of those that aren't zero.
    """
    return questions.groupBy("kind", "part").applyInArrow(_answer(combine), ANSWERS)


def answered(answers: pa.Table, kind: str, dtype) -> np.ndarray:
    """A shard's answers of one kind, in the order of its sorted keys."""
    mine = [(p, v) for k, p, v in zip(*(answers.column(c).to_pylist() for c in ("kind", "part", "values")))
            if k == kind]
    return np.concatenate([np.zeros(0, dtype), *(_numbers(v, dtype) for _, v in sorted(mine))])
