"""Text operators against brute force on small made-up rows, odd ones included."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkledger.llm import (key_exchange, language_model, license_scan, line_dedup, mixing, near_dedup,
                            neighbours, packing, personal_data, quality_rules, repeated_text)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_rng = np.random.default_rng(1)
VOCABULARY = ["".join(_rng.choice(list("abcdefgéß"), 5)) for _ in range(300)]
PROSE = [" ".join(_rng.choice(VOCABULARY, 40)) for _ in range(6)]
# Made-up documents: copies, one changed word, shared passages, null, empty and blank texts.
TEXTS = [
    (1, PROSE[0] + "\n" + PROSE[1]), (2, PROSE[0] + "\n" + PROSE[1]),
    (3, PROSE[0].replace(PROSE[0].split()[20], "other", 1) + "\n" + PROSE[1]),
    (4, PROSE[2]), (5, None), (6, ""), (7, " \t\n"), (8, "one two"), (9, "ONE x  two"),
    (10, PROSE[3] + " " + PROSE[2][:90]), (11, "la la la " * 60), (12, PROSE[4] * 30), (12, PROSE[4] * 30),
    (None, PROSE[2]),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with a source, and columns whose names operators use too."""
    rows = [(i, t, None if k % 5 == 0 else f"s{k % 3}", 1, "x") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, component string")


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_quality_measurements(docs):
    def expected(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(covered)
    ledger = quality_rules.quality_ledger(docs)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in ledger.collect())
    assert got == Counter((i, *expected(t)) for i, t in TEXTS)
    kept = {r.doc_id for r in quality_rules.passing(docs).collect()}
    assert {1, 2, 3, 4, 10, None} <= kept and not kept & {5, 6, 7, 8, 11}
    failed = {(r.policy, r.rule): r.n_failed for r in quality_rules.ablation(ledger).collect()}
    assert failed["v1", "too_few_words"] == 5


def test_near_duplicates_link_by_full_sets(docs):
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got[2] == 1 and got[3] == 1 and got[12] == 12 and got[None] is None
    assert all(got[i] == i for i in (1, 4, 5, 6, 7, 8, 9, 10, 11))


def test_texts_without_ids_are_spread_over_shards(spark):
    rows = [(None, f"text {i}") for i in range(100)]
    dealt, count = key_exchange.shards(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dealt.select("shard").distinct().count() == count


def test_repeated_text_is_cut_by_bytes(docs):
    texts = [(i, (t or "").encode()) for i, t in TEXTS]
    first = {}
    for i, data in texts:
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    expected = Counter()
    for i, data in texts:
        gone = {k + j for k in range(len(data) - 49 if i is not None else 0)
                if first[data[k:k + 50]] < i for j in range(50)}
        expected[i, len(data), len(gone)] += 1
    got = repeated_text.remove_repeated_text(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in got) == expected


def test_repeated_lines(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1].n_removed_lines == 0 and got[2].text == "" and got[3].n_removed_lines == 2
    assert got[5].text is None and got[8].text == "one two" and got[4].component == "x"


def test_repeated_short_lines(spark):
    rows = [(1, "All rights reserved.\nfirst"), (2, "all rights  reserved.\n\nsecond\n\nsecond"), (3, "first")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "\nsecond\n", 3: ""}


def test_packing_is_gapless_and_complete(spark, docs):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, text in TEXTS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 256):
            expected[i, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes())] += 1
    rows = packing.pack(docs, path, capacity=256).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_language_model_beats_unigrams_on_held_out_text(spark):
    order = np.random.default_rng(2).permutation(len(VOCABULARY))
    rows = [(i, " ".join(VOCABULARY[order[(i * 7 + k) % 300]] for k in range(50))) for i in range(150)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert all(r.n_tokens == 51 and r.train_tokens == 51 * (150 - len(held)) for r in got)


def test_mixing_targets_share_the_total(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 190), (None, 0)],
                                  "source string, source_size long")
    got = {r.source: r.target for r in
           mixing.source_targets(mixing.cyclic_weights(sizes)).collect()}
    assert got == {"a": pytest.approx(67.5), "b": 30, "c": pytest.approx(202.5), None: 0}
    rows = mixing.mix(docs.withColumn("size", mixing.word_count("text"))).collect()
    assert len(rows) == len(TEXTS) and max(r.copies for r in rows) <= 3


def test_mixed_rows_without_or_with_repeated_ids(spark, docs):
    alone = docs.withColumn("source", F.lit("a"))
    assert Counter(corpus_pipeline.mix_sources(spark, alone, "").collect()) == Counter(alone.collect())
    rows = [(None, f"{i} " * 10, "a" if i < 300 else "b") for i in range(400)]
    got = corpus_pipeline.mix_sources(
        spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    taken = Counter(r.source for r in got)
    assert abs(taken["a"] - 400 / 3) < 20 and abs(taken["b"] - 800 / 3) < 20


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16)).astype("float32")
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = {(q, int(j)) for q in range(0, 400, 20)
            for j in [j for j in np.argsort(-(unit @ unit[q])) if j != q][:5]}
    assert len(got) == 100 and len({(r.query_id, r.vec_id) for r in got} & best) >= 90


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@mail.example now, ip 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, +1 (555) 123-4567"
    rows = [(1, text), (2, None), (3, "call (555) 123-4567 today"), (4, "order 12345678 of 2020-01-02")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert got[2].spans == "" and got[3].spans == "phone:5:19" and got[4].spans == ""


def test_disguised_addresses_in_any_notation(spark):
    # Made-up addresses.
    texts = [f"write to jane {at} mail.example today" for at in ("(at)", "[ at ]", "( at )", "(At)", "[aT ]")]
    got = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.spans for r in got} == {i: f"email:9:{len(t) - 6}" for i, t in enumerate(texts)}


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, None), (3, ""),
            (4, "The license plate of the car was stolen"), (4, "The license plate of the car was stolen")]
    got = license_scan.license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licenses) for r in got) == [(1, ["mit"]), (2, []), (3, []), (4, []), (4, [])]


def test_licenses_without_the_word(spark):
    declared = {"Redistribution and use in source and binary forms, with or without": ["bsd"],
                "Released under CC BY 4.0": ["cc"], "Distributed under the GPL": ["gpl"],
                "All rights reserved.": ["proprietary"], "All rights go to the heirs of the farm": []}
    rows = [(i, "Some text.\n" + line) for i, line in enumerate(declared)]
    got = license_scan.license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.licenses for r in sorted(got)] == list(declared.values())
    assert all(r.n_unknown == 0 for r in got)


def test_no_documents(docs):
    none = docs.limit(0)
    for operator in (near_dedup.near_duplicates, repeated_text.remove_repeated_text,
                     line_dedup.remove_repeated_lines, language_model.score_texts,
                     personal_data.find_personal_data, quality_rules.quality_ledger, mixing.mix):
        assert operator(none).count() == 0


def test_word_tokens_equal_those_of_whole_texts(monkeypatch):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD. it's John's. ...a, É. J̌ump. İ. ΣΑΣ, 12. 3,4 x,. ́a.", " . ,, ..\n\nʼn,",
             "Hello, hello. ﬁ, ẞ.", *PROSE]
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)      # words are forgotten and learnt again
    with open(path, encoding="utf-8") as f:
        tokens = packing._WordTokens(f.read())
    whole = Tokenizer.from_file(path)
    for text in texts * 2:
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert tokens([text]) == [expected]


def test_new_words_are_encoded_many_at_a_time():
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokens = packing._WordTokens(f.read())
    encode, encoded = tokens.encode, []
    tokens.encode = lambda texts, **options: encoded.extend(texts) or encode(texts, **options)
    # A letter that the tokenizer takes apart, and numbers, must not shift the words around them.
    text = " ".join([*VOCABULARY, "\u0958.", "\u0958", "3,4", *(w.upper() + "!" for w in VOCABULARY)])
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokens([text, "", text]) == [np.array(whole, "<u4").tobytes(), b"", np.array(whole, "<u4").tobytes()]
    assert len(encoded) < len(VOCABULARY)
