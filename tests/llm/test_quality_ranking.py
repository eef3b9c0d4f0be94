"""Quality scores: held-out accuracy, and rows that could go wrong."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkledger.llm import quality_ranking
from linkledger.sources.tables import read_table


def test_held_out_labels_are_predicted(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    got = quality_ranking.rank_quality(docs, labels)
    assert got.count() == docs.count()
    judged = got.filter("held_out").join(labels.select("doc_id", "quality"), "doc_id").collect()
    right = [r.predicted == r.quality for r in judged]
    assert len(right) > 100 and np.mean(right) > 0.95
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in judged)


def test_odd_rows_are_scored(spark):
    # Made-up documents: prose against shouting, with null, empty and repeated ones.
    rows = [(i, "some plain words, in a line. " * (i % 5 + 1), "x") for i in range(30)]
    rows += [(i, "BUY!! NOW!! " * (i % 5 + 3), "x") for i in range(30, 60)]
    rows += [(60, None, "x"), (61, "", None), (None, "some plain words.", "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(5, 1), (7, None), (99, 1)],
                                   "doc_id long, quality int")
    got = [tuple(r) for r in quality_ranking.rank_quality(docs, labels).collect()]
    assert len(got) == len(rows) and all(0 <= score <= 1 for _, _, score, _ in got)
    assert {i: p for i, _, _, p in got if i is not None and i < 60} == {i: int(i < 30) for i in range(60)}
    assert [p for i, _, _, p in got if i is None] == [1]


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(i, "a b" if i else None) for i in range(6)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    one = quality_ranking.rank_quality(docs, labels)
    assert {r.score for r in one.collect()} == {1.0}
    none = quality_ranking.rank_quality(docs, labels.filter(F.lit(False)))
    assert {r.score for r in none.collect()} == {0.5}
    assert quality_ranking.rank_quality(docs.filter(F.lit(False)), labels).collect() == []


def test_comparisons_grow_with_documents_not_pairs(spark):
    df = quality_ranking.form_features(spark.createDataFrame(
        [(i, int(i % 4 == 0), "a b") for i in range(400)], "doc_id long, quality int, text string"))
    assert 400 < quality_ranking.comparisons(df, 4).count() < 3000


def test_value_at_a_place_is_exact_in_long_and_short_columns(spark):
    for n, place in ((3, 1.5), (20_000, 4_999.5), (20_000, 0.0), (20_000, 19_999.0)):
        df = spark.range(n).selectExpr(f"double((id * 7919) % {n}) x")
        assert quality_ranking.value_at(df, "x", place, n) == pytest.approx(place)


def test_every_label_that_is_not_held_out_is_learned_from(spark, monkeypatch):
    seen, fit = [], quality_ranking.fit_ranking

    def counted(labelled, *args):
        seen.append(labelled.count())
        return fit(labelled.limit(200), *args)     # the count is what matters here
    monkeypatch.setattr(quality_ranking, "fit_ranking", counted)
    docs = spark.range(36_000).selectExpr("id doc_id", "if(id % 2 = 0, 'a b', 'A!! A!!') text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) quality")
    quality_ranking.rank_quality(docs, labels)
    assert seen == [docs.filter(~quality_ranking.held_out()).count()] and seen[0] > 20_000
