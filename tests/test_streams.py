"""Streaming jobs give the batch answer however the input is split and
however often they stop and restart."""

import os
from collections import Counter

from pyspark.sql import functions as F

from linkledger.operators.publications import mention_edges, publications
from linkledger.plans import mentions, sales
from linkledger.schemas import TRANSACTIONS
from linkledger.sources.tables import read_table
from linkledger.streaming import mentions as mention_streams
from linkledger.streaming import revenue
from tests.conftest import data_root

ROOT_NAME = "sf0.001"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _feed(tx, source, months):
    for m in months:
        (tx.where(F.date_format("ingested_at", "yyyy-MM") == m).coalesce(1)
         .write.mode("append").parquet(source))


def test_daily_revenue_stream_survives_restarts(spark, scratch_dir):
    root = os.path.join(data_root(), ROOT_NAME)
    tx = read_table(spark, root, "transactions").select(*[f.name for f in TRANSACTIONS.fields])
    months = [r[0] for r in tx.select(F.date_format("ingested_at", "yyyy-MM")).distinct()
              .orderBy(1).collect()]
    src, out, ck = (f"{scratch_dir}/{p}" for p in ("src", "out", "ck"))
    thirds = [months[: len(months) // 3], months[len(months) // 3: 2 * len(months) // 3],
              months[2 * len(months) // 3:]]
    for part, batch in enumerate(thirds):
        _feed(tx, src, batch)
        result = revenue.run_daily_revenue_stream(spark, src, out, ck,
                                                  files_per_batch=1 + part)
    want = tx.groupBy("date").agg(sales.revenue().alias("ventes"),
                                  F.count(F.lit(1)).alias("rows"))
    got = {r["date"]: (round(r["ventes"], 6) if r["ventes"] is not None else None, r["rows"])
           for r in result.collect()}
    exp = {r["date"]: (round(r["ventes"], 6) if r["ventes"] is not None else None, r["rows"])
           for r in want.collect()}
    assert got == exp


def test_publication_stream_yields_each_edge_once(spark, scratch_dir):
    root = os.path.join(data_root(), ROOT_NAME)
    drugs = read_table(spark, root, "drugs")
    trials = read_table(spark, root, "clinical_trials")
    articles = read_table(spark, root, "articles")
    files = [r[0] for r in articles.select("source_file").distinct().orderBy(1).collect()]
    trials.write.parquet(f"{scratch_dir}/trials")
    args = (f"{scratch_dir}/trials", f"{scratch_dir}/articles", f"{scratch_dir}/edges",
            f"{scratch_dir}/ck")
    for batch in (files[: len(files) // 2], files[len(files) // 2:]):
        for f in batch:
            articles.where(F.col("source_file") == f).write.mode("append").parquet(args[1])
        mention_streams.run_publication_stream(spark, drugs, *args).awaitTermination()
    # Restarting with nothing new adds nothing.
    mention_streams.run_publication_stream(spark, drugs, *args).awaitTermination()
    want = mentions.publication_graph(mention_edges(drugs, publications(trials, articles)))
    assert rows(spark.read.parquet(args[2])) == rows(want)


def test_small_publication_files_share_a_batch(spark, scratch_dir):
    drugs = spark.createDataFrame([("K1", "ZORINE")], "atccode string, drug string")
    trials, articles = f"{scratch_dir}/trials", f"{scratch_dir}/articles"
    # Publications made up for the test, each in a file of its own.
    for path, title in ((trials, "scientific_title"), (articles, "title")):
        (spark.range(12).selectExpr("string(id) id", f"'zorine' {title}", "'2020-01-01' date", "'J' journal",
                                    "'f' source_file").repartitionByRange(12, "id").write.parquet(path))
        assert len([f for f in os.listdir(path) if f.startswith("part-")]) >= 10
    query = mention_streams.run_publication_stream(spark, drugs, trials, articles, f"{scratch_dir}/edges",
                                                   f"{scratch_dir}/ck")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/edges").count() == 24
    assert query.lastProgress["batchId"] == 0


def test_watermarked_daily_revenue_drops_rows_past_the_allowance(spark, scratch_dir):
    import datetime as dt
    d, ts = dt.date, dt.datetime
    # Transaction rows made up for the test, landed in three files.
    landings = [
        [(d(2020, 1, 1), 1, 1, 1, 10.0, 1, ts(2020, 1, 1, 9)),
         (d(2020, 1, 2), 2, 1, 1, 20.0, 1, ts(2020, 1, 2, 9))],
        [(d(2020, 1, 10), 3, 1, 1, 30.0, 1, ts(2020, 1, 10, 9)),
         (d(2020, 1, 5), 4, 1, 1, 5.0, 1, ts(2020, 1, 10, 9))],
        [(d(2020, 1, 2), 5, 1, 1, 99.0, 1, ts(2020, 1, 11, 9))],
    ]
    src, out, ck = (f"{scratch_dir}/{p}" for p in ("src", "out", "ck"))
    for rows in landings:
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(src)
        result = revenue.run_finalised_daily_revenue(spark, src, out, ck, "3 days")
    got = {r["date"]: (r["ventes"], r["rows"]) for r in result.collect()}
    # 2020-01-10 is still open; the second 2020-01-02 row arrived after the
    # day was final and is dropped.
    assert got == {d(2020, 1, 1): (10.0, 1), d(2020, 1, 2): (20.0, 1),
                   d(2020, 1, 5): (5.0, 1)}


def test_revenue_stream_without_files_is_empty(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/src")
    # An empty Parquet file with the table schema, so the source has a schema.
    spark.createDataFrame([], TRANSACTIONS).write.parquet(f"{scratch_dir}/src/empty")
    out = revenue.run_daily_revenue_stream(spark, f"{scratch_dir}/src/empty",
                                           f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert out.count() == 0 and out.columns == ["date", "ventes", "rows"]


def test_landing_stream_reports_invalid_files(spark, scratch_dir):
    from linkledger.schemas import DRUGS
    drugs = spark.createDataFrame([("K1", "ZORINE")], DRUGS)
    csv_dir, json_dir = f"{scratch_dir}/csv", f"{scratch_dir}/json"
    os.makedirs(f"{csv_dir}/day1")
    os.makedirs(f"{json_dir}/day1")
    # Landed files made up for the test; the second JSON file is invalid.
    with open(f"{csv_dir}/day1/clinical_trials_a.csv", "w") as f:
        f.write("id,scientific_title,date,journal\nt1,Zorine trial,2020-01-01,J1\n")
    with open(f"{json_dir}/day1/pubmed_b.json", "w") as f:
        f.write('[\n {"id": 7, "title": "zorine", "date": "2020-01-02", "journal": "J2"}\n]\n')
    with open(f"{json_dir}/day1/pubmed_c.json", "w") as f:
        f.write('[\n {"id": "8", "title": "zorine", "date": "x", "journal": "J3"},\n]\n')
    args = (csv_dir, json_dir, f"{scratch_dir}/edges", f"{scratch_dir}/invalid",
            f"{scratch_dir}/ck")
    for _ in range(2):  # the second run finds nothing new
        for q in mention_streams.run_landing_stream(spark, drugs, *args):
            q.awaitTermination()
    edges = rows(spark.read.parquet(args[2]))
    assert edges == Counter([("ZORINE", "J1", "yes", "no", "2020-01-01"),
                             ("ZORINE", "J2", "no", "yes", "2020-01-02")])
    invalid = [r["file_name"] for r in spark.read.parquet(args[3]).collect()]
    assert len(invalid) == 1 and invalid[0].endswith("day1/pubmed_c.json")


def test_small_landed_files_share_a_batch(spark, scratch_dir):
    drugs = spark.createDataFrame([("K1", "ZORINE")], "atccode string, drug string")
    csv_dir, json_dir = f"{scratch_dir}/csv", f"{scratch_dir}/json"
    os.makedirs(csv_dir)
    os.makedirs(json_dir)
    for i in range(6):   # landed files made up for the test
        with open(f"{csv_dir}/clinical_trials_{i}.csv", "w") as f:
            f.write(f"id,scientific_title,date,journal\nt{i},Zorine trial,2020-01-01,J1\n")
        with open(f"{json_dir}/pubmed_{i}.json", "w") as f:
            f.write(f'[{{"id": "{i}", "title": "zorine", "date": "2020-01-02", "journal": "J2"}}]')
    queries = mention_streams.run_landing_stream(spark, drugs, csv_dir, json_dir, f"{scratch_dir}/edges",
                                                 f"{scratch_dir}/invalid", f"{scratch_dir}/ck")
    for q in queries:
        q.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/edges").count() == 12
    assert [q.lastProgress["batchId"] for q in queries] == [0, 0]
