"""Publication quality reports on small invented rows."""

from collections import Counter

import pytest

from linkledger.operators import integrity
from linkledger.operators.publications import REQUIRED, publications
from linkledger.plans import publications as pub_plans
from linkledger.schemas import ARTICLES_STORED, CLINICAL_TRIALS_STORED

# Publication rows made up for the tests.
TRIALS = [
    ("t1", "A title", None, "Journal A", "f1.csv"),
    ("t1", "A title", None, "Journal A", "f1.csv"),
    ("t1", "Other", "2020-01-01", "Journal A", "f2.csv"),
    (None, None, "2020-01-01", "journal  a", "f1.csv"),
]
ARTICLES = [
    ("", "X", "1 May 2020", "Journal\tA", "g.json"),
    ("", "Y", "1 May 2020", "JOURNAL A ", "g.json"),
    ("9", "Z", "01/05/2020", "", "g.csv"),
]


@pytest.fixture
def pubs(spark):
    return publications(spark.createDataFrame(TRIALS, CLINICAL_TRIALS_STORED),
                        spark.createDataFrame(ARTICLES, ARTICLES_STORED), ("source_file",))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_null_violations_name_columns(pubs):
    got = rows(integrity.null_violations(pubs, list(REQUIRED)).select("kind", "id", "missing"))
    assert got == Counter([("trial", "t1", "date"), ("trial", "t1", "date"),
                           ("trial", None, "id,title")])


def test_id_conflicts_keep_the_empty_id(pubs):
    got = rows(pub_plans.publication_id_conflicts(pubs))
    assert got == Counter([("trial", "t1", 3, 2), ("article", "", 2, 2)])


def test_spelling_variants(pubs):
    got = rows(pub_plans.journal_spelling_variants(pubs))
    assert got == Counter([("journal a", 4, 6)])


def test_clean_map_keeps_the_empty_journal(pubs):
    got = {r["journal_raw"]: (r["journal_clean"], r["rows"])
           for r in pub_plans.journal_clean_map(pubs).collect()}
    assert got[""] == ("", 1) and got["JOURNAL A "] == ("JOURNAL A", 1)


def test_gaps_are_filled_from_agreeing_partners(spark):
    given = [("trial", "t1", "A", "d1", None), ("trial", None, "A", "d1", "J"), ("trial", "t1", " ", None, ""),
             ("article", "t1", "B", "d1", None), ("trial", "t2", "C", "d2", None), ("trial", "t2", "D", "d3", "J"),
             ("trial", "t2", "E", "d3", "K"), ("trial", None, None, None, None), ("trial", None, None, None, None)]
    got = rows(pub_plans.fill_gaps(spark.createDataFrame(
        given, "kind string, id string, title string, date string, journal string")))
    assert got == Counter([
        ("trial", "t1", "A", "d1", "J"), ("trial", "t1", "A", "d1", "J"), ("trial", "t1", "A", "d1", ""),
        ("article", "t1", "B", "d1", None), ("trial", "t2", "C", "d2", None), ("trial", "t2", "D", "d3", "J"),
        ("trial", "t2", "E", "d3", "K"), ("trial", None, None, None, None), ("trial", None, None, None, None)])
