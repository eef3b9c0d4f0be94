"""Rules of the mention graph on small invented rows (all values made up)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkledger.operators.matching import (anchored_candidates, match_terms, match_terms_nested,
                                            profile_terms)
from linkledger.operators.publications import mention_edges, publications
from linkledger.plans import mentions
from linkledger.schemas import ARTICLES, CLINICAL_TRIALS, DRUGS

DICTIONARY = [("K1", "ZORINE"), ("K2", "Velmax"), ("K3", "UNUSEDOL"), (None, "QUARTIN")]
TRIALS = [
    ("t1", "Zorine, then more zorine", "3 March 2021", "Alpha"),
    ("t2", "Metazorine dosing", "3 March 2021", "Alpha"),
    ("t3", "VELMAX safety", "04/03/2021", "Alpha \\xab\\x12"),
    (None, "Velmax again", "04/03/2021", "Gamma"),
]
ARTICLE_ROWS = [
    ("a1", "Quartin review", "2021-03-05", "Gamma"),
    ("a2", "Zorine uptake", "2021-03-05", "alpha"),
    ("a3", "  ", "2021-03-05", "Gamma"),
    ("7", "Zorine notes", None, "Gamma"),
    ("", "Velmax with zorine", "06/03/2021", "Bêta"),
]
EXPECTED_EDGES = [
    ("ZORINE", "Alpha", "yes", "no", "3 March 2021"),
    ("ZORINE", "Alpha", "yes", "no", "3 March 2021"),
    ("Velmax", "Alpha", "yes", "no", "04/03/2021"),
    ("ZORINE", "alpha", "no", "yes", "2021-03-05"),
    ("ZORINE", "Bêta", "no", "yes", "06/03/2021"),
    ("Velmax", "Bêta", "no", "yes", "06/03/2021"),
]


@pytest.fixture
def inputs(spark):
    drugs = spark.createDataFrame(DICTIONARY, DRUGS)
    pubs = publications(spark.createDataFrame(TRIALS, CLINICAL_TRIALS),
                        spark.createDataFrame(ARTICLE_ROWS, ARTICLES))
    return drugs, pubs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_edges_follow_every_rule(inputs):
    drugs, pubs = inputs
    edges = mentions.publication_graph(mention_edges(drugs, pubs))
    assert rows(edges) == Counter(EXPECTED_EDGES)


def test_top_journals_keeps_ties(inputs):
    drugs, pubs = inputs
    top = mentions.top_journals(mention_edges(drugs, pubs))
    assert rows(top) == Counter([("Alpha", 2), ("Bêta", 2)])


def test_no_edges_gives_no_top_journal(spark, inputs):
    _, pubs = inputs
    empty = spark.createDataFrame([("K9", "NOWHERE")], DRUGS)
    assert mentions.top_journals(mention_edges(empty, pubs)).count() == 0


def test_journal_cleaning_keeps_upper_hex_and_tabs(spark):
    df = spark.createDataFrame([(" A \\xc3\\xa9 ",), ("B \\xAB",), ("C\t",), ("",)], "j string")
    from linkledger.functions.text import clean_journal
    got = [r[0] for r in df.select(clean_journal("j")).collect()]
    assert got == ["A", "B \\xAB", "C\t", ""]


CORPUS = [
    ("x1", "straße and more STRASSE"),  # sharp s folds to SS
    ("x2", "the ﬁnal ﬁx"),  # ligature fi folds to FI
    ("x3", "50% off_now. a.b"),
    ("x4", "abc"),
    ("x5", "line\nbreak emoji 🙂 ok"),
    ("x6", None),
]
TERMS = [("STRASSE",), ("FINAL",), ("0%",), ("_N",), ("A.B",), ("ab",), ("b",),
         ("K E",), ("🙂 O",), ("FIX",), ("fix",), (None,), ("zzzz",)]


def brute_force(corpus, terms):
    out = Counter()
    for cid, text in corpus:
        for (term,) in terms:
            if text is not None and term is not None and term.upper() in text.upper():
                out[(cid, text, term)] += 1
    return out


@pytest.mark.parametrize("gram", [1, 2, 4, 8])
def test_anchored_join_equals_brute_force(spark, gram):
    corpus = spark.createDataFrame(CORPUS, "cid string, text string")
    terms = spark.createDataFrame(TERMS, "term string")
    got = match_terms(corpus, terms, "text", "term", gram=gram)
    assert rows(got.select("cid", "text", "term")) == brute_force(CORPUS, TERMS)


def test_anchored_join_equals_nested_loop_and_shuffled_join(spark):
    corpus = spark.createDataFrame(CORPUS, "cid string, text string")
    terms = spark.createDataFrame(TERMS + TERMS, "term string")
    anchored = match_terms(corpus, terms, "text", "term")
    shuffled = match_terms(corpus, terms, "text", "term", broadcast=False)
    nested = match_terms_nested(corpus, terms, "text", "term")
    want = rows(nested.select("cid", "text", "term"))
    assert rows(anchored.select("cid", "text", "term")) == want
    assert rows(shuffled.select("cid", "text", "term")) == want


def test_empty_term_matches_every_text(spark):
    corpus = spark.createDataFrame(CORPUS, "cid string, text string")
    terms = spark.createDataFrame([("",), ("abc",)], "term string")
    assert profile_terms(terms, "term").has_empty
    got = rows(match_terms(corpus, terms, "text", "term").select("cid", "text", "term"))
    assert got == brute_force(CORPUS, [("",), ("abc",)])


def test_matching_plan_broadcasts_the_dictionary(spark):
    corpus = spark.createDataFrame(CORPUS, "cid string, text string")
    terms = spark.createDataFrame(TERMS, "term string")
    plan = match_terms(corpus, terms, "text", "term")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_drug_title_matches_keeps_incomplete_rows(inputs):
    drugs, pubs = inputs
    got = mentions.drug_title_matches(drugs, pubs)
    ids = Counter((r["drug"], r["id"]) for r in got.collect())
    assert ids[("QUARTIN", "a1")] == 1  # null code kept here
    assert ids[("Velmax", None)] == 1  # null id kept here


def test_unmentioned_drugs_lists_null_codes(inputs):
    drugs, pubs = inputs
    got = rows(mentions.unmentioned_drugs(drugs, mention_edges(drugs, pubs)))
    assert got == Counter([("K3", "UNUSEDOL"), (None, "QUARTIN")])


def test_dictionary_overlaps_both_directions_for_case_twins(spark):
    drugs = spark.createDataFrame(
        [("1", "Zor"), ("2", "ZOR"), ("3", "zorine forte"), ("4", None)], DRUGS)
    got = rows(mentions.dictionary_overlaps(drugs))
    assert got == Counter([("Zor", "ZOR"), ("ZOR", "Zor"), ("Zor", "zorine forte"),
                           ("ZOR", "zorine forte")])


def test_cooccurrence_counts_repeated_rows(spark):
    drugs = spark.createDataFrame([("1", "AX"), ("2", "BY"), ("3", "BY")], DRUGS)
    pubs = publications(
        spark.createDataFrame([("t", "ax by", "2020-01-01", "J")] * 2, CLINICAL_TRIALS),
        spark.createDataFrame([], ARTICLES)).withColumn(
        "_pub", F.monotonically_increasing_id())
    got = rows(mentions.drug_cooccurrence_pairs(mention_edges(drugs, pubs, keep=("_pub",))))
    assert got == Counter([("AX", "BY", 2)])


def test_short_terms_get_their_own_passes(spark):
    terms = spark.createDataFrame(TERMS, "term string")
    profile = profile_terms(terms, "term")
    assert profile.short_lengths == (1, 2) and profile.shortest == 3
    corpus = spark.createDataFrame(CORPUS, "cid string, text string")
    plan = match_terms(corpus, terms, "text", "term")._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("regexp_extract_all") == 3


def test_random_texts_and_terms_match_brute_force(spark):
    import random
    rng = random.Random(20240601)
    alphabet = ["a", "b", "s", "S", "f", "I", "ß", "ﬁ", "é", "É", " ", "%", "_", ".",
                "\n", "🙂"]
    texts = [(f"x{i}", "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))))
             for i in range(300)]
    terms = [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5))),)
             for _ in range(60)]
    corpus = spark.createDataFrame(texts, "cid string, text string")
    dictionary = spark.createDataFrame(terms, "term string")
    want = brute_force(texts, terms)
    for broadcast in (None, False):
        got = match_terms(corpus, dictionary, "text", "term", broadcast=broadcast)
        assert rows(got.select("cid", "text", "term")) == want
    assert rows(match_terms_nested(corpus, dictionary, "text", "term")
                .select("cid", "text", "term")) == want


def test_large_dictionaries_meet_texts_on_their_rarest_gram(spark):
    salts = [f"SODIUM {name}" for name in ("ACETATE", "BENZOATE", "CITRATE", "LACTATE", "OXYBATE")]
    texts = [(str(i), f"sodium {'citrate' if i % 10 == 0 else 'levels'} in trial {i}") for i in range(100)]
    corpus = spark.createDataFrame(texts, "cid string, text string").withColumn("_text_key", F.upper("text"))
    terms = spark.createDataFrame([(s,) for s in salts], "term string").withColumn("_term_key", F.upper("term"))
    assert anchored_candidates(corpus, terms, 4, True).count() == 500
    assert anchored_candidates(corpus, terms, 4, False).count() == 10
    got = match_terms(corpus.drop("_text_key"), terms.drop("_term_key"), "text", "term", broadcast=False)
    assert rows(got.select("cid", "text", "term")) == brute_force(texts, [(s,) for s in salts])


def test_random_journal_cleaning(spark):
    import random
    import re

    from linkledger.functions.text import clean_journal
    rng = random.Random(3)
    pieces = ["\\x", "c3", "A9", "a9", "x", "\\", " ", "\t", "J", "é", "\\xff", "\\xG1"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))
              for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "j string")
    got = [r[0] for r in df.select(clean_journal("j")).collect()]
    want = [re.sub(r"\\x[0-9a-f]{2}", "", v).strip(" ") for v in values]
    assert got == want


def test_empty_journal_counts_and_short_leaderboard(spark):
    drugs = spark.createDataFrame([("K1", "AXO"), ("K2", "BEXO"), ("K3", "CYRO")], DRUGS)
    # Publications made up for the test; the first journal cleans to "".
    trials = spark.createDataFrame([
        ("t1", "axo bexo cyro", "2020-01-01", " \\xab "),
        ("t2", "axo", "2020-01-01", "J"),
        ("t3", "bexo", "2020-01-01", "K"),
    ], CLINICAL_TRIALS)
    edges = mention_edges(drugs, publications(trials, spark.createDataFrame([], ARTICLES)))
    assert rows(mentions.top_journals(edges)) == Counter([("", 3)])
    ranking = rows(mentions.journal_drug_ranking(edges))
    assert ranking == Counter([("", 3, 1), ("J", 1, 2), ("K", 1, 2)])


def test_dated_reports(spark):
    drugs = spark.createDataFrame([("K1", "AXO"), ("K2", "BEXO")], DRUGS)
    # Publications made up for the test.
    trials = spark.createDataFrame([
        ("t1", "axo", "3 March 2020", "J2"),
        ("t2", "axo", "03/03/2020", "J1"),
        ("t3", "axo bexo", "2021-01-09", "J1"),
        ("t4", "bexo", "31/02/2020", "J1"),
    ], CLINICAL_TRIALS)
    articles = spark.createDataFrame([("a1", "bexo", "2021-02-01", "J1")], ARTICLES)
    edges = mention_edges(drugs, publications(trials, articles))
    D = dt.date
    first = rows(mentions.drug_first_mention(edges))
    assert first == Counter([("AXO", D(2020, 3, 3), "J1", 2),
                             ("BEXO", D(2021, 1, 9), "J1", 1)])
    monthly = rows(mentions.drug_mentions_monthly(edges))
    assert monthly == Counter([("AXO", D(2020, 3, 1), 2, 2, 0), ("AXO", D(2021, 1, 1), 1, 1, 0),
                               ("BEXO", D(2021, 1, 1), 1, 1, 0),
                               ("BEXO", D(2021, 2, 1), 1, 0, 1)])
    timeline = rows(mentions.journal_drug_timeline(edges))
    assert timeline == Counter([("J1", 2020, 1, 1), ("J1", 2021, 2, 1), ("J2", 2020, 1, 1)])



def test_mentions_after_a_silent_half_year_are_a_spike(spark):
    edges = spark.createDataFrame([("z", "J", "article", d) for d in ["2019-01-05"] + ["2020-01-05"] * 50],
                                  "drug string, journal string, kind string, date string")
    got = mentions.drug_mention_spikes(edges).collect()
    assert [(r.month.isoformat(), r.edges, r.trailing_avg) for r in got] == [("2020-01-01", 50, 0.0)]


def test_steady_mentions_are_no_spike(spark):
    days = [f"2020-{month:02d}-05" for month in range(1, 10) for _ in range(5)] + ["2020-10-05"] * 15
    edges = spark.createDataFrame([("z", "J", "article", d) for d in days],
                                  "drug string, journal string, kind string, date string")
    got = mentions.drug_mention_spikes(edges).collect()
    assert [(r.month.isoformat(), r.edges, r.trailing_avg) for r in got] == [("2020-10-01", 15, 5.0)]


def test_embedded_mentions_look_at_every_place(spark):
    edges = spark.createDataFrame(
        [("ethanol", "Methanol and wine"), ("ethanol", "methanol, Ethanol"), ("ethanol", "ethanol-based"),
         ("ana", "banana"), ("é+", "xé+y"), ("+é", "x+é y"), ("", "x"), ("a\\\\Eb", "A\\\\EB")],
        "drug string, title string")
    got = {r.drug: (r.edges, r.embedded_edges) for r in mentions.embedded_mentions(edges).collect()}
    assert got == {"ethanol": (3, 1), "ana": (1, 1), "é+": (1, 1), "+é": (1, 0), "": (1, 0), "a\\\\Eb": (1, 0)}


def test_drug_links_hold_each_pair_once_in_order(spark):
    edges = spark.createDataFrame(
        [("A", "J", "trial", "2", "d"), ("A", "J", "trial", "", "d"), ("A", "J", "trial", "2", "d"),
         ("a", "K", "article", "9", "e")], "drug string, journal string, kind string, id string, date string")
    got = {r.drug: tuple([tuple(x) for x in r[c]] for c in ("trials", "articles", "journals"))
           for r in mentions.drug_links(edges).collect()}
    assert got == {"A": ([("", "d"), ("2", "d")], [], [("J", "d")]), "a": ([], [("9", "e")], [("K", "e")])}
