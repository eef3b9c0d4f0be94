"""Find personal data: e-mail and IP addresses, card and phone numbers.

Well-formed items are found by fixed patterns. High-recall generators propose
further, possibly overlapping spans: numbers in other notations and disguised
addresses. Boosted trees judge those by format and context, and a threshold
calibrated on held-out examples selects the ones to redact.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from linkledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = 6000           # generated labelled examples that the trees are fitted on
PRECISION = 0.99          # wanted of accepted spans, on held-out examples

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[+0-9][\x20().0-9+-]*")
_PATTERNS = {
    # Never tried within a number, so a long one takes no more time than others.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE_NUMBER = re.compile(r"(?<![\w.@+])[(+]?[0-9][0-9 ()./-]{5,24}[0-9](?![\w@])")
_AT = re.compile(r"[\[(] ?at ?[\])]", re.IGNORECASE)
_DISGUISED = re.compile(rf"[\w.+-]{{1,64}} ?{_AT.pattern} ?[\w-]{{1,64}}"
                        r"(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[\w-]{1,64})+", re.IGNORECASE)
# Words before a number that speak for a phone, a card, or another kind of number.
_CUES = (
    re.compile(r"(?i)\b(call|phone|tel|telephone|mobile|cell|fax|whatsapp|sms|dial|telefon|téléphone|teléfono)\b"),
    re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"),
    re.compile(r"(?i)\b(order|invoice|version|isbn|issn|no|nr|id|ref|item|page|article|code|total|price)\b"),
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed items as ``(start, kind, end)``, in order.

    Only runs of characters that an item can consist of are searched, which
    gives the same leftmost matches as searching the whole text.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() > 6:
            for kind, pattern in _PATTERNS.items():
                found += [(run.start() + m.start(), KINDS.index(kind), run.start() + m.end())
                          for m in pattern.finditer(run[0]) if _valid(kind, m[0])]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal data in another notation."""
    found = []
    if _AT.search(text):
        found += [(m.start(), 0, m.end()) for m in _DISGUISED.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        if 7 <= digits <= 19:
            found.append((m.start(), 2 if digits > 15 or (digits > 12 and m[0][0] not in "+(") else 3, m.end()))
    return found


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    cues = [m.end() / 40 if (m := next(iter(list(c.finditer(before))[-1:]), None)) else 0 for c in _CUES]
    return [kind, len(digits), len(groups), max(map(len, groups), default=0), span.count(" "),
            span.count("."), span.count("-"), span.count("/"), span.count("("), span[0] == "+",
            digits[:1] == "0", len(digits) > 11 and luhn(digits),
            bool(re.fullmatch(r"\d{1,4}[./-]\d{1,2}[./-]\d{1,4}", span)),
            before[-1:] in "#$€£=" and before != "", *cues]


class BoostedTrees:
    """Binary classifier: gradient boosting of small regression trees."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate, self.trees, self.threshold = rounds, depth, rate, [], 0.5

    def _grow(self, x, gradient, weight, depth):
        value = gradient.sum() / (weight.sum() + 1.0)
        best = (1e-6, None, None)
        for f in range(x.shape[1] if depth else 0):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 12))):
                left = x[:, f] <= cut
                if 10 <= left.sum() <= len(x) - 10:
                    g, w = gradient[left].sum(), weight[left].sum()
                    gain = (g * g / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
                            - gradient.sum() ** 2 / (weight.sum() + 1))
                    best = max(best, (gain, f, cut), key=lambda b: b[0])
        if best[1] is None:
            return value
        left = x[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x[left], gradient[left], weight[left], depth - 1),
                self._grow(x[~left], gradient[~left], weight[~left], depth - 1))

    def _value(self, tree, row):
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        return tree

    def probability(self, rows: list[list[float]]) -> np.ndarray:
        score = np.array([sum(self._value(t, row) for t in self.trees) for row in rows], float)
        return 1 / (1 + np.exp(-self.rate * score))

    def fit(self, rows: list[list[float]], labels: np.ndarray) -> BoostedTrees:
        """Fit on two thirds of the rows; set the threshold on the others to the
        lowest one that reaches the wanted precision."""
        x, held = np.array(rows, float), np.arange(len(rows)) % 3 == 2
        score = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-self.rate * score))
            self.trees.append(self._grow(x[~held], (labels - p)[~held], (p * (1 - p))[~held], self.depth))
            score += np.array([self._value(self.trees[-1], row) for row in rows])
        p, truth = 1 / (1 + np.exp(-self.rate * score[held])), labels[held]
        right = [t for t in np.unique(p) if truth[p >= t].mean() >= PRECISION]
        self.threshold = max(0.5, min(right, default=1.1))
        return self


def labelled_examples(n: int = EXAMPLES) -> tuple[list[list[float]], np.ndarray]:
    """Features and labels of candidate spans in generated sentences.

    Each sentence holds one number or address, made up at random, in the usual
    notations of personal and of other numbers.
    """
    rng = np.random.default_rng(10)
    pick = lambda *options: options[rng.integers(len(options))]
    fill = lambda form: re.sub("9", lambda _: str(rng.integers(10)), form)
    rows, labels = [], []
    while len(rows) < n:
        personal = rng.random() < 0.5
        if personal:
            lead, form = pick(
                (pick("call ", "phone: ", "tel. ", "mobile ", "fax ", "Telefon ", "my cell is "),
                 pick("(999) 999-9999", "999-999-9999", "0999 999 9999", "099/9999999", "099 99 99 99",
                      "999.999.9999", "09999 999999", "9999999999")),
                (pick("card ", "visa ", "credit card no ", "my card: "),
                 pick("9999 9999 9999 9999", "9999.9999.9999.9999", "9999-9999-9999-9999", "9999999999999999")),
                (pick("write to ", "mail ", "contact "),
                 pick("anna.k (at) mail.example", "jo [at] site [dot] example", "info(at)shop.example")))
        else:
            lead, form = pick(
                (pick("order ", "invoice ", "item no ", "ref ", "code ", "id ", "ISBN ", "total ", "the "),
                 pick("99999999", "9999999999", "999-9-99-999999-9", "9999999999999999", "99999-99999",
                      "999 999 999", "9999 9999 9999 9999")),
                (pick("on ", "from ", "since ", "", "the "),
                 pick("2099-09-09", "09.09.2099", "09/09/2099", "1999-2099", "9999999", "999999999",
                      "9999999999", "9.999.999", "99 999 999", "9999999999999999", "999.999.999.999")))
        text = pick("and then ", "we said so. ", "the ", "") + lead + fill(form) + pick(" today", ".", "", ", or")
        for span in candidates(text):
            rows.append(features(text, *span))
            labels.append(personal)
    return rows, np.array(labels, float)


def _text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


RESULT = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
          "spans string, n_added long")


def apart(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the others, which are sorted."""
    starts = [start for start, _, _ in others]
    ends = list(accumulate((end for _, _, end in others), max))
    return [s for s in spans if not (i := bisect_left(starts, s[2])) or ends[i - 1] <= s[0]]


def _accepted(model: BoostedTrees, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that the trees accept beside the well-formed ones."""
    free = apart(candidates(text), base)
    accepted = model.probability([features(text, *c) for c in free]) >= model.threshold
    return [c for c, yes in zip(free, accepted) if yes]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count well-formed items
    and ``base_sha256`` is a digest of their spans; ``spans`` adds the
    ``n_added`` spans that the trees accept and no well-formed item overlaps.
    A span is ``kind:start:end`` in code points, end exclusive. Null and empty
    texts have none. Ids may be null or repeat; other columns are ignored.
    """
    model = BoostedTrees().fit(*labelled_examples())

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                base = base_spans(text)
                added = _accepted(model, text, base)
                count = [sum(k == kind for _, k, _ in base) for kind in range(4)]
                rows.append((*count, hashlib.sha256(_text(base).encode()).hexdigest(),
                             _text(sorted(base + added)), len(added)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 [c.split()[0] for c in RESULT.split(", ")])
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(run, RESULT))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every span of personal data replaced by its
    kind, such as ``<email>``. Overlapping spans become one. A null text stays null."""
    model, schema = BoostedTrees().fit(*labelled_examples()), docs.schema

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        base = base_spans(text)
        out, done = [], 0
        for start, kind, end in sorted(base + _accepted(model, text, base)):
            if start >= done:
                out += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([redacted(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)
    return docs.mapInArrow(run, schema)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all texts of the ``documents`` table."""
    return find_personal_data(read_table(spark, root, "documents"))
