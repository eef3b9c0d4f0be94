"""Misspelled drug names against a plain comparison of all words with all names."""

import os
import re
import string
from collections import Counter

import pytest

from linkledger.operators.near_miss import near_misses
from linkledger.plans import mentions


def errors(word, letters):
    """Everything that one typing error makes of a word."""
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in letters}
    made |= {a + c + b[1:] for a, b in parts if b for c in letters}
    made |= {a + b[1] + b[0] + b[2:] for a, b in parts if len(b) > 1}
    return made - {word}


def test_one_error_of_each_kind(spark):
    words = ["aspirin", "asprin", "aspirinn", "aspirim", "apsirin", "spiranin", "nspiria", "aspirin", "", "a", "É", "E"]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    got = near_misses(df.withColumnRenamed("word", "term"), df, "term", "word").collect()
    letters = string.ascii_lowercase + "ÉE"
    assert Counter(map(tuple, got)) == Counter((a, b) for a in set(words) for b in set(words) if b in errors(a, letters))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelled_mentions_in_stored_titles(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    drugs, pubs = mentions.read_mention_inputs(spark, root)
    upper = lambda df, c: [r[0] for r in df.selectExpr(f"upper({c})").collect() if r[0] is not None]
    names, titles = set(upper(drugs, "drug")), upper(pubs, "title")
    alnum = lambda text: re.findall(r"[^\W_]+", text)
    terms = {n for n in names if alnum(n) == [n] and len(n) >= 6}
    letters = sorted(set("".join(terms)))
    near = {}
    for term in terms:
        for word in errors(term, letters):
            near.setdefault(word, set()).add(term)
    # A letter that no name holds can only replace one or be too many.
    rare = re.compile(f"[^{re.escape(''.join(letters))}]")
    expected = Counter()
    for title in titles:
        for word in set(alnum(title)):
            terms_near = near.get(word, set())
            if len(rare.findall(word)) == 1:
                at = rare.search(word).start()
                terms_near = {t for t in terms if t == word[:at] + word[at + 1:]
                              or (len(t) == len(word) and t[:at] + t[at + 1:] == word[:at] + word[at + 1:])}
            expected.update((t, word, word in names) for t in terms_near if t not in title)
    got = mentions.misspelled_drug_mentions_report(spark, root).collect()
    assert {(r.drug, r.word, r.is_term): r.publications for r in got} == expected
    assert expected
