"""Well-formed personal data against the plain patterns. All data here is made up."""

import random
import re
import time

from linkledger.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    for _ in range(30_000):
        text = "".join(rng.choices("ab._@@..--+ 0123456789é\n(", k=rng.randrange(40)))
        expected = sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
                          for m in re.finditer(pattern, text) if kind == "email" or personal_data._valid(kind, m[0]))
        assert personal_data.base_spans(text) == expected, text


def test_long_runs_take_no_quadratic_time():
    start = time.process_time()
    for text in ("1" * 1_000_000, "a" * 1_000_000 + "@", "a@" * 500_000, "1." * 500_000):
        personal_data.base_spans(text)
    assert time.process_time() - start < 20


def test_overlaps_equal_comparing_all():
    rng = random.Random(9)
    for _ in range(500):
        spans, others = (sorted((s := rng.randrange(60), 0, s + rng.randrange(1, 9)) for _ in range(n)) for n in (9, 4))
        assert personal_data.apart(spans, others) == [
            c for c in spans if all(c[2] <= s or e <= c[0] for s, _, e in others)]


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "mail ann@mail.example or +49 30 1234567 now", "x"), (1, None, "y"), (None, "", None)]
    got = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert list(map(tuple, got)) == [(1, "mail <email> or <phone> now", "x"), *rows[1:]]
