"""Publication date parsing against a plain reading of the three spellings."""

import datetime as dt
import random
import re

from linkledger.functions.dates import parse_pub_date

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def expected(text):
    if text is None:
        return None, None
    for pattern, fmt, label in ((r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y", "dmy"),
                                (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d", "iso")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).date(), label
            except ValueError:
                return None, None
    m = re.fullmatch(r"([1-9]\d?) (" + "|".join(MONTHS) + r") (\d{4})", text, re.ASCII)
    if m:
        try:
            return dt.date(int(m[3]), MONTHS.index(m[2]) + 1, int(m[1])), "long"
        except ValueError:
            return None, None
    return None, None


def test_random_date_texts(spark):
    rng = random.Random(7)
    texts = [None, "", " 2020-01-01", "2020-01-01 ", "4 april 2019", "04 April 2019",
             "4 April 2019", "31/02/2020", "29/02/2020", "29/02/2021", "n.d.",
             "2020-13-01", "1  May 2020", "0000-01-01", "01/01/0000", "1 May 0000", "0001-01-01"]
    for _ in range(600):
        y, mo, d = rng.randint(1900, 2030), rng.randint(0, 13), rng.randint(0, 32)
        kind = rng.randrange(3)
        if kind == 0:
            texts.append(f"{d:02d}/{mo:02d}/{y}")
        elif kind == 1:
            texts.append(f"{y}-{mo:02d}-{d:02d}")
        else:
            month = MONTHS[(mo - 1) % 12] if rng.random() < 0.9 else "Sept"
            texts.append(f"{d} {month} {y}")
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    day, label = parse_pub_date("date")
    got = [(r[0], r[1], r[2]) for r in df.select("date", day, label).collect()]
    for text, parsed, fmt in got:
        assert (parsed, fmt) == expected(text), text
