"""Repeated lines against comparing every line with all earlier ones."""

import random

import pytest

from linkledger.llm import line_dedup


def repeats(line, other, share):
    """Whether one word at most, and at most that share of the words, parts two lines."""
    a, b = sorted((line.lower().split(), other.lower().split()), key=len)
    if a == b:
        return True
    if len(b) - len(a) > 1 or share * len(a) < 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("share", [0.125, 0.34, 0.0])
def test_repeated_lines_equal_a_plain_comparison(spark, share):
    rng = random.Random(11)
    base = [[rng.choice("abcdefghij") * 3 for _ in range(rng.randrange(1, 13))] for _ in range(12)]
    docs = []
    for doc in range(60):
        lines = []
        for words in rng.choices(base, k=3):
            words = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randrange(2)] = [f"w{rng.randrange(400)}"] * rng.randrange(2)
            lines.append(" ".join(words))
        docs.append((doc, "\n".join(lines)))
    seen, expected = [], {}
    for doc, text in docs:
        left = []
        for line in text.split("\n"):
            if not line.split() or not any(repeats(line, other, share) for other in seen):
                left.append(line)
            seen += [line] if line.split() else []
        expected[doc] = "\n".join(left)
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                           changed_share=share).collect()
    assert {r.doc_id: r.text for r in got} == expected
