"""Neighbour search against a comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from linkledger.llm import neighbours


def _unit(count: int, size: int) -> np.ndarray:
    made = np.random.default_rng(8).standard_normal((count, size))
    return made / np.linalg.norm(made, axis=1)[:, None]


def _compared(ids: np.ndarray, unit: np.ndarray, query: int, k: int) -> list[int]:
    score = (unit @ unit[query]).round(12)
    return [int(ids[j]) for j in np.lexsort([ids, -score]) if ids[j] != ids[query]][:k]


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 250)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    unit = _unit(1000, 32)
    unit[500:508] = unit[0]                     # more copies of one vector than are asked for
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(unit)]
    frame = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    ids = np.arange(1000)
    want = {q: _compared(ids, unit, q, 5) for q in range(0, 1000, 20)}
    assert [r.vec_id for r in got[0]] == [500, 501, 502, 503, 504]
    assert all([r.rank for r in got[q]] == [1, 2, 3, 4, 5] for q in want)
    assert all(abs(r.score - unit[q] @ unit[r.vec_id]) < 1e-12 for q in want for r in got[q])
    hits = sum(len({r.vec_id for r in got[q]} & set(want[q])) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_few_vectors_reach_the_comparison():
    unit = _unit(8000, 64)
    at = unit @ neighbours.axes(64)
    fifth = np.sort(unit @ unit[:40].T, axis=0)[-6]
    near = neighbours.SortedLines(at).candidates(at[:40], np.sqrt(2 - 2 * fifth))
    assert near.mean() < 0.1


def test_fewer_vectors_than_asked_for(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0]), (3, [1.0, 0.0, 0.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 2, 0.0), (2, 1, -1.0)]
    assert neighbours.nearest(spark.createDataFrame([], schema), F.lit(True)).collect() == []
