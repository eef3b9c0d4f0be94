"""Near-duplicate groups against a comparison of all shingle sets."""

import random

import pytest

from linkledger.llm import near_dedup


def _groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    home = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]) and home[i] != home[j]:
                low, high = sorted((home[i], home[j]))
                home = {k: low if h == high else h for k, h in home.items()}
    return home


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Made-up word rows: many variants of one text, a second text near to some
    of them, chains of growing distance, short and blank texts."""
    rng = random.Random(12)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows = []
    for i in range(160):
        variant = list(base)
        for _ in range(rng.randrange(1, 4)):
            variant[rng.randrange(120)] = f"v{i}"
        rows.append(variant)
    chain = list(base)
    for i in range(0, 120, 4):
        chain = list(chain)
        chain[i] = f"c{i}"
        rows.append(chain)
    rows += [[f"x{rng.randrange(9)}" for _ in range(rng.randrange(0, 9))] for _ in range(30)]
    rng.shuffle(rows)
    return {i * 3: " ".join(words) for i, words in enumerate(rows)}


@pytest.mark.parametrize("block", [2048, 20])
def test_groups_equal_a_comparison_of_all_sets(spark, monkeypatch, texts, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == _groups(texts)


def test_rows_grow_with_the_members_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    members = spark.range(20000).selectExpr(
        "id as doc_id", "1L as bucket", "10L as n_shingles", "if(id < 50, id, 7L) as component")
    assert near_dedup._with_first_block(members).count() < 4 * 20000
    assert near_dedup._across_components(members).count() < 2 * 20000
