"""Parsing of landed raw files (all file contents made up for the test)."""

from collections import Counter

import pytest

from linkledger.plans import jobs
from linkledger.sources import landing

LINES = [
    ("in/clinical_trials_a.csv", 1, "id,scientific_title,date,journal"),
    ("in/clinical_trials_a.csv", 2, 'T1,"Zorine, with comma",2020-01-02," J1 "'),
    ("in/clinical_trials_a.csv", 3, "T2,,2020-01-03,J2,extra"),
    ("in/clinical_trials_a.csv", 4, "T3,only two"),
    ("in/clinical_trials_a.csv", 5, "\t"),
    ("in/pubmed_b.json", 1, "["),
    ("in/pubmed_b.json", 2, '  {"id": 12, "title": "Zorine \\u00e9", "journal": ""},'),
    ("in/pubmed_b.json", 3, '  {"id": "", "title": null, "date": "2020-01-01", "x": 1}'),
    ("in/pubmed_b.json", 4, "]"),
    ("in/pubmed_c.json", 1, "["),
    ("in/pubmed_c.json", 2, '  {"id": "9", "title": "Zorine"},'),
    ("in/pubmed_c.json", 3, "]"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_csv_lines(lines):
    got = Counter(tuple(r) for r in landing.parse_csv_lines(lines).collect())
    assert got == Counter([
        ("in/clinical_trials_a.csv", 2, "T1", "Zorine, with comma", "2020-01-02", " J1 "),
        ("in/clinical_trials_a.csv", 3, "T2", None, "2020-01-03", "J2"),
        ("in/clinical_trials_a.csv", 4, "T3", "only two", None, None),
    ])


def test_json_files_and_invalid_file(lines):
    got = Counter(tuple(r) for r in landing.parse_json_files(lines).collect())
    assert got == Counter([
        ("in/pubmed_b.json", 1, "12", "Zorine é", None, ""),
        ("in/pubmed_b.json", 2, "", None, "2020-01-01", None),
    ])
    parsed = landing.parse_json_documents(landing.json_documents(lines))
    assert [r[0] for r in landing.invalid_files(parsed).collect()] == ["in/pubmed_c.json"]


def test_materialised_files_read_like_the_lines(spark, lines, scratch_dir):
    landing.materialise(lines, f"{scratch_dir}/landing")
    csv = Counter(tuple(r) for r in landing.read_landed_csv(spark, f"{scratch_dir}/landing")
                  .collect())
    want = Counter(tuple(r[:1] + r[2:]) for r in landing.parse_csv_lines(lines).collect())
    assert csv == want
    parsed = landing.read_landed_json(spark, f"{scratch_dir}/landing")
    assert [r[0] for r in landing.invalid_files(parsed).collect()] == ["in/pubmed_c.json"]


def test_article_union_keeps_sources(lines):
    got = Counter(r["source"] for r in jobs.article_sources_union(lines).collect())
    assert got == Counter({"json": 2})


def brute_force_csv(rows):
    """Plain reading of the CSV rules over (file, line_no, line) rows."""
    out = Counter()
    for f, no, line in rows:
        if not f.endswith(".csv") or no == 1 or line.strip("".join(map(chr, range(33)))) == "":
            continue
        fields, cur, quoted = [], "", False
        for ch in line:
            if ch == '"':
                quoted = not quoted
                cur += ch
            elif ch == "," and not quoted:
                fields.append(cur)
                cur = ""
            else:
                cur += ch
        fields.append(cur)
        vals = [x[1:-1] if len(x) >= 2 and x[0] == x[-1] == '"' else x for x in fields]
        vals = ([v if v != "" else None for v in vals] + [None] * 4)[:4]
        out[(f, no, *vals)] += 1
    return out


def test_csv_lines_on_the_landing_table(spark):
    import os

    from tests.conftest import data_root
    df = spark.read.parquet(os.path.join(data_root(), "odd", "landing_lines.parquet"))
    rows = [tuple(r) for r in df.collect()]
    got = Counter(tuple(r) for r in landing.parse_csv_lines(df).collect())
    assert got == brute_force_csv(rows)


def test_json_scan_job_lists_invalid_files(spark, lines, scratch_dir):
    records = jobs.landing_json_scan_job(spark, lines, f"{scratch_dir}/invalid")
    assert records.count() == 2
    names = [r["file_name"] for r in spark.read.json(f"{scratch_dir}/invalid").collect()]
    assert names == ["in/pubmed_c.json"]


def brute_force_json(rows):
    import json
    files = {}
    for f, no, line in rows:
        if f.endswith(".json"):
            files.setdefault(f, []).append((no, line))
    out = Counter()
    for f, lines in files.items():
        try:
            objects = json.loads("\n".join(line for _, line in sorted(lines)))
        except ValueError:
            continue
        for obj in objects:
            vals = [obj.get(k) for k in ("id", "title", "date", "journal")]
            out[(f, *[v if v is None or isinstance(v, str) else json.dumps(v)
                      for v in vals])] += 1
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_article_union_on_the_landing_table(spark, scale):
    import os

    from tests.conftest import data_root
    df = spark.read.parquet(os.path.join(data_root(), scale, "landing_lines.parquet"))
    rows = [tuple(r) for r in df.collect()]
    article = [r for r in rows if os.path.basename(r[0]).startswith("pubmed_")]
    want = Counter()
    for (f, _, *vals), n in brute_force_csv(article).items():
        want[(*vals, "csv")] += n
    for (f, *vals), n in brute_force_json(article).items():
        want[(*vals, "json")] += n
    got = Counter(tuple(r) for r in jobs.article_sources_union(df).collect())
    assert got == want and sum(want.values()) > 0


# Documents made up for the test; None marks those that are not one array of objects.
DOCUMENTS = {
    '[{"id": 1.10, "title": 1e3, "date": -0, "journal": true}]': [("1.10", "1e3", "-0", "true")],
    '[{"id": "a\\ud800", "title": {"x": [1]}}]': [("a?", '{"x": ["1"]}', None, None)],
    "[]": [], '{"id": "1"}': None, '[{"id": "1"}] junk': None, '[{"id": "1"}][{"id": "2"}]': None,
    "[{'id': '1'}]": None, '[null, {"id": "1"}]': None, '[{"id": 012}]': None, '[{"id": NaN}]': None,
    '[{"id": "1"}, ]': None, '[{"id": "1"': None, "": None,
}
CSV_FIELDS = {
    r'"a \xe9\",2020,J': (r"a \xe9" + "\\", "2020", "J", None),
    '"say ""hi"" now",b': ('say ""hi"" now', "b", None, None),
    r"a\\b,,c": (r"a\\b", None, "c", None),
    ',x, y ,"",z': (None, "x", " y ", None),
    'a,"open, to the end': ("a", '"open, to the end', None, None),
    "x" * 50_000 + ",y": ("x" * 50_000, "y", None, None),
}


def test_strict_documents_and_exact_fields(spark, scratch_dir):
    docs = list(DOCUMENTS)
    rows = [(f"in/pubmed_{i}.json", 1, d) for i, d in enumerate(docs)]
    rows += [("in/pubmed_x.csv", i + 1, line) for i, line in enumerate(["id", *CSV_FIELDS])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    landing.materialise(lines, f"{scratch_dir}/landing")
    for parsed in (landing.parse_json_documents(landing.json_documents(lines)),
                   landing.read_landed_json(spark, f"{scratch_dir}/landing")):
        got = {r[0]: None if r[1] is None else [tuple(x) for x in r[1]] for r in parsed.collect()}
        assert got == {f"in/pubmed_{i}.json": DOCUMENTS[d] for i, d in enumerate(docs)}
    for records in (landing.parse_csv_lines(lines).drop("line_no"),
                    landing.read_landed_csv(spark, f"{scratch_dir}/landing")):
        assert Counter(tuple(r)[1:] for r in records.collect()) == Counter(CSV_FIELDS.values())


def test_landing_zone_with_one_format_or_none(spark, lines, scratch_dir):
    for name, part in (("csv", lines.where("file_name like '%.csv'")), ("none", lines.limit(0))):
        root = f"{scratch_dir}/{name}"
        landing.materialise(part, root)
        assert landing.read_landed_json(spark, root).count() == 0
        assert landing.read_landed_csv(spark, root).count() == (3 if name == "csv" else 0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_file_audit_matches_the_parsed_records(spark, scale):
    import json
    import os

    from tests.conftest import data_root
    root = os.path.join(data_root(), scale)
    want = {}
    for table, delivery in (("landing_lines", "first"), ("landing_resends", "resend")):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/{table}.parquet").collect()]
        csv = Counter(f for f, *_ in brute_force_csv(rows).elements())
        for name in {r[0] for r in rows}:
            lines = [line for _, _, line in sorted(r for r in rows if r[0] == name)]
            records, invalid = csv[name], False
            if name.endswith(".json"):
                try:
                    found = json.loads("\n".join(lines))
                    invalid = not isinstance(found, list) or any(not isinstance(x, dict) for x in found)
                except ValueError:
                    invalid = True
                records = 0 if invalid else len(found)
            want[(delivery, name)] = (name.rsplit(".", 1)[-1], len(lines), records, invalid)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.landing_file_report(spark, root).collect()}
    assert got == want


def test_line_ends_and_a_blank_first_line_read_alike(spark, scratch_dir):
    from linkledger.streaming.mentions import landed_file_stream
    texts = {"pubmed_a.csv": ["", "1,On zorine,2020-01-01,J\r", "2,a\rb,2020-01-02,J", " ", "3,c,2020-01-03,K"],
             "pubmed_b.csv": ["id,title,date,journal\r", "4,d,2020-01-04,K"], "pubmed_c.csv": ["id,title"]}
    rows = [(name, k, line) for name, own in texts.items() for k, line in enumerate(own, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    fields = ["id", "title", "date", "journal"]
    expected = Counter(tuple(r) for r in landing.parse_csv_lines(lines).select(*fields).collect())
    assert sum(expected.values()) == 4 and ("1", "On zorine", "2020-01-01", "J\r") in expected
    landing.materialise(lines, f"{scratch_dir}/zone")
    got = landing.read_landed_csv(spark, f"{scratch_dir}/zone").select(*fields)
    assert Counter(map(tuple, got.collect())) == expected
    # The same texts as plain files, read as a stream.
    import os
    os.makedirs(f"{scratch_dir}/csv")
    for name, own in texts.items():
        with open(f"{scratch_dir}/csv/{name}", "w", newline="") as f:
            f.write("\n".join(own) + "\n")
    stream, _ = landed_file_stream(spark, f"{scratch_dir}/csv", f"{scratch_dir}/json", files_per_batch=2)
    (stream.select(*fields).writeStream.format("parquet").option("path", f"{scratch_dir}/out")
     .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert Counter(map(tuple, spark.read.parquet(f"{scratch_dir}/out").select(*fields).collect())) == expected
