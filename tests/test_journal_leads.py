"""Journals that lead by distinct drugs, against counting day by day."""

import datetime as dt
import os
import random
from collections import defaultdict

from linkledger.operators.publications import mention_edges
from linkledger.plans import mentions
from linkledger.sources.tables import committed_log
from linkledger.streaming import leads

TRIAL = "id string, scientific_title string, date string, journal string, source_file string"
ARTICLE = "id string, title string, date string, journal string, source_file string"


def by_day(first):
    """first: {(journal, drug): day}. Leads found by counting again on each day."""
    days, out, open_runs = sorted(set(first.values())), [], {}
    for day in days:
        counts = defaultdict(int)
        for (journal, _), since in first.items():
            counts[journal] += since <= day
        now = {j for j, n in counts.items() if n == max(counts.values())}
        for journal in set(open_runs) - now:
            out.append((journal, open_runs[journal][0], day, open_runs.pop(journal)[1]))
        for journal in now - set(open_runs):
            open_runs[journal] = day, counts[journal]
    return sorted(out + [(j, d, None, n) for j, (d, n) in open_runs.items()], key=str)


def test_leads_equal_counting_by_day(spark):
    rng, start = random.Random(6), dt.date(2020, 1, 1)
    first = {(f"j{rng.randrange(5)}", f"d{rng.randrange(60)}"): start + dt.timedelta(rng.randrange(50))
             for _ in range(160)}
    df = spark.createDataFrame([(*k, d) for k, d in first.items()], "journal string, drug string, day date")
    expected = by_day(first)
    assert len(expected) > 8
    assert sorted(map(tuple, leads.journal_leads(df).collect()), key=str) == expected
    assert leads.journal_leads(df.where("false")).collect() == []


def test_stream_equals_batch_after_restarts_in_any_order(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    drugs, pubs = mentions.read_mention_inputs(spark, root)
    expected = leads.journal_leads(leads.first_mentions(mention_edges(drugs, pubs))).collect()
    trials = spark.read.parquet(f"{root}/clinical_trials.parquet").select(*[c.split()[0] for c in TRIAL.split(", ")])
    articles = spark.read.parquet(f"{root}/articles.parquet").select(*[c.split()[0] for c in ARTICLE.split(", ")])
    for part in (2, 0, 1):       # the last part brings rows that were there before
        for df, name in ((trials, "t"), (articles, "a")):
            chosen = df.where(f"pmod(hash(id), 3) = {part} or {part} = 1")
            chosen.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
        got = leads.run_journal_lead_stream(spark, drugs, f"{scratch_dir}/t", f"{scratch_dir}/a",
                                            f"{scratch_dir}/leads", f"{scratch_dir}/checkpoint")
    assert expected and sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected), key=str)


def test_small_files_share_a_batch(spark, scratch_dir):
    drugs = spark.createDataFrame([("K1", "ZORINE")], "atccode string, drug string")
    # Publications made up for the test, each in a file of its own.
    for name, title in (("t", "scientific_title"), ("a", "title")):
        (spark.range(12).selectExpr("string(id) id", f"'zorine' {title}", "'2020-01-01' date", "'J' journal",
                                    "'f' source_file").repartitionByRange(12, "id").write.parquet(f"{scratch_dir}/{name}"))
    got = leads.run_journal_lead_stream(spark, drugs, f"{scratch_dir}/t", f"{scratch_dir}/a",
                                        f"{scratch_dir}/leads", f"{scratch_dir}/checkpoint")
    assert [tuple(r) for r in got.collect()] == [("J", dt.date(2020, 1, 1), None, 1)]
    assert committed_log(spark, f"{scratch_dir}/leads").count() == 1
