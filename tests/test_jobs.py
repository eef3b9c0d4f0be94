"""Jobs that write tables: reruns, replacement of output, idempotent merges."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkledger.operators import changelog
from linkledger.plans import jobs, loads
from linkledger.schemas import EDGES
from linkledger.sources.files import read_json_lines, write_json_lines
from linkledger.sources.tables import read_table
from tests.conftest import data_root
from tests.plain_replay import replay


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_change_log_replay_matches_plain_replay(spark, root):
    products = [tuple(r.values()) for r in
                pq.read_table(f"{root}/product_nomenclature.parquet").to_pylist()]
    changes = pq.read_table(f"{root}/nomenclature_changes.parquet").to_pylist()
    final, history = replay(products, changes)
    got_history = changelog.product_history(read_table(spark, root, "product_nomenclature"),
                                            read_table(spark, root, "nomenclature_changes"))
    assert rows(got_history) == Counter(history)
    assert rows(loads.nomenclature_merge_report(spark, root)) == Counter(final)


def test_merge_job_applies_only_newer_changes(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    changes = read_table(spark, root, "nomenclature_changes")
    seed = read_table(spark, root, "product_nomenclature")
    first_half = changes.where(F.col("changed_at") < "2020-10-01")
    table = f"{scratch_dir}/catalogue"
    loads.nomenclature_merge_job(spark, table, first_half, seed=seed)
    once = rows(loads.nomenclature_merge_job(spark, table, changes))
    again = rows(loads.nomenclature_merge_job(spark, table, changes))
    assert once == again == rows(changelog.apply_changes(seed, changes))


def test_product_load_rerun_adds_nothing(spark, scratch_dir):
    products = read_table(spark, os.path.join(data_root(), "odd"), "product_nomenclature")
    args = (f"{scratch_dir}/products", f"{scratch_dir}/quarantine")
    first = rows(loads.product_load_job(spark, products, *args))
    quarantined = spark.read.parquet(args[1]).count()
    second = rows(loads.product_load_job(spark, products, *args))
    assert first == second
    reasons = Counter(r["reason"] for r in spark.read.parquet(args[1]).collect())
    assert reasons and "duplicate_key" not in reasons
    assert sum(reasons.values()) == quarantined


def test_transaction_load_quarantines_with_reasons_and_reruns_add_nothing(
        spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    products = read_table(spark, root, "product_nomenclature")
    tx = read_table(spark, root, "transactions")
    p = f"{scratch_dir}/products"
    loads.product_load_job(spark, products, p, f"{scratch_dir}/pq")
    args = (p, f"{scratch_dir}/tx", f"{scratch_dir}/tq")
    first = rows(loads.transaction_load_job(spark, tx, *args))
    quarantined = spark.read.parquet(args[2]).count()
    second = rows(loads.transaction_load_job(spark, tx, *args))
    assert first == second
    assert sum(first.values()) == len({(r[1], r[3]) for r in first})
    reasons = Counter(r["reason"] for r in spark.read.parquet(args[2]).collect())
    assert set(reasons) == {"null", "orphan", "duplicate_key"}
    assert sum(reasons.values()) == quarantined


def test_upsert_resumes_and_ignores_repeated_loads(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    tx = read_table(spark, root, "transactions")
    batches = loads.loads_by_quarter(tx)
    target = f"{scratch_dir}/current"
    loads.transactions_upsert_job(spark, target, batches[:3])
    resumed = rows(loads.transactions_upsert_job(spark, target, batches))
    assert resumed == rows(loads.latest_versions(tx))


def test_json_lines_rerun_replaces_output(spark, scratch_dir):
    df = spark.createDataFrame([("a", "b", "yes", "no", "x")], EDGES)
    path = f"{scratch_dir}/edges"
    write_json_lines(df, path)
    write_json_lines(df, path, single_file=True)
    assert read_json_lines(spark, path, EDGES).count() == 1
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1


def test_json_export_is_lossless(spark):
    root = os.path.join(data_root(), "odd")
    back = jobs.publication_json_export_report(spark, root)
    assert rows(back) == rows(read_table(spark, root, "articles"))


def test_partitioned_export_prunes_to_the_period(spark, scratch_dir):
    import datetime as dt
    root = os.path.join(data_root(), "sf0.01")
    path = f"{scratch_dir}/by_date"
    loads.export_by_date(read_table(spark, root, "transactions").select(
        *[f for f in loads.TX_COLUMNS]), path)
    period = loads.read_exported(spark, path, dt.date(2020, 1, 1), dt.date(2020, 1, 31))
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan
    assert len([d for d in os.listdir(path) if d.startswith("date=")]) == 731


def test_command_line_job_writes_both_outputs(spark, scratch_dir):
    # Input files made up for the test.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/drugs.csv", "w") as f:
        f.write("atccode,drug\nK1,ZORINE\nK2,Velmax\n")
    with open(f"{scratch_dir}/in/trials.csv", "w") as f:
        f.write("id,scientific_title,date,journal\nt1,Zorine and velmax,1 May 2020,J1\n")
    with open(f"{scratch_dir}/in/pubmed.csv", "w") as f:
        f.write("id,title,date,journal\na1,More zorine,2020-05-02,J2\n\t\n")
    with open(f"{scratch_dir}/in/pubmed.json", "w") as f:
        f.write('[\n {"id": 5, "title": "velmax", "date": "02/05/2020", "journal": "J1"}\n]\n')
    from linkledger import cli
    cli.main([f"{scratch_dir}/in/drugs.csv", f"{scratch_dir}/in/trials.csv",
              f"{scratch_dir}/in/pubmed.csv", f"{scratch_dir}/in/pubmed.json",
              f"{scratch_dir}/out", "--single-file"])
    edges = read_json_lines(spark, f"{scratch_dir}/out/publication", EDGES)
    assert rows(edges) == Counter([
        ("ZORINE", "J1", "yes", "no", "1 May 2020"), ("Velmax", "J1", "yes", "no", "1 May 2020"),
        ("ZORINE", "J2", "no", "yes", "2020-05-02"), ("Velmax", "J1", "no", "yes", "02/05/2020")])
    top = spark.read.json(f"{scratch_dir}/out/top_journals").collect()
    assert [(r["journal"], r["drugs_count"]) for r in top] == [("J1", 2)]


def test_quarantine_with_no_rejects_is_empty(spark, scratch_dir):
    from linkledger.plans import publications
    pubs = spark.createDataFrame(
        [("trial", "t", "Zorine", "2020-01-02", "J", "f.csv")],
        "kind string, id string, title string, date string, journal string, "
        "source_file string")
    clean, quarantine = publications.publication_quarantine_job(pubs, f"{scratch_dir}/q")
    assert spark.read.parquet(clean).count() == 1
    assert not os.path.exists(quarantine)


def test_command_line_job_with_empty_inputs(spark, scratch_dir):
    # Header-only input files made up for the test.
    os.makedirs(f"{scratch_dir}/in")
    for name, header in [("drugs.csv", "atccode,drug"),
                         ("trials.csv", "id,scientific_title,date,journal"),
                         ("pubmed.csv", "id,title,date,journal")]:
        with open(f"{scratch_dir}/in/{name}", "w") as f:
            f.write(header + "\n")
    with open(f"{scratch_dir}/in/pubmed.json", "w") as f:
        f.write("[]\n")
    from linkledger import cli
    cli.main([f"{scratch_dir}/in/drugs.csv", f"{scratch_dir}/in/trials.csv",
              f"{scratch_dir}/in/pubmed.csv", f"{scratch_dir}/in/pubmed.json",
              f"{scratch_dir}/out"])
    assert read_json_lines(spark, f"{scratch_dir}/out/publication", EDGES).count() == 0
    from linkledger.schemas import TOP_JOURNALS
    assert read_json_lines(spark, f"{scratch_dir}/out/top_journals", TOP_JOURNALS).count() == 0


def test_change_log_edge_cases(spark):
    import datetime as dt

    from linkledger.schemas import NOMENCLATURE_CHANGES, PRODUCTS
    t = [dt.datetime(2020, 1, d) for d in range(1, 8)]
    # Catalogue rows and changes made up for the test.
    products = [(1, "DECO", "Vase"), (2, "MEUBLE", "Desk"), (3, "LINGE", "Towel")]
    changes = [
        (10, t[0], "update", 1, 1, None, None),       # nothing new: no version
        (11, t[1], "UPDATE", 1, 4, None, "Big vase"),  # renumber 1 -> 4
        (12, t[2], "UPDATE", 4, 5, "DECO", None),      # chain 4 -> 5
        (13, t[3], "INSERT", 2, 2, "MEUBLE", "Desk"),  # insert over id 2
        (14, t[4], "DELETE", 3, None, None, None),
        (15, t[5], "UPDATE", 3, 3, "X", None),         # absent: ignored
        (16, t[6], "UPDATE", 5, 5, None, "A"),         # two changes at
        (17, t[6], "UPDATE", 5, 5, None, "B"),         # the same instant
    ]
    cols = [f.name for f in NOMENCLATURE_CHANGES.fields]
    change_rows = [dict(zip(cols, c)) for c in changes]
    change_df = spark.createDataFrame(changes, NOMENCLATURE_CHANGES)
    product_df = spark.createDataFrame(products, PRODUCTS)
    final, history = replay(products, change_rows)
    got = rows(changelog.product_history(product_df, change_df))
    assert got == Counter(history)
    assert rows(changelog.apply_changes(product_df, change_df)) == Counter(final)
    assert Counter((p, n) for p, _, n in final) == Counter([(2, "Desk"), (5, "B")])
    # The version opened and closed at the same instant is not listed.
    assert not any(h[2] == "A" for h in history)


def test_product_load_rejects_conflicting_rows_of_one_batch(spark, scratch_dir):
    from linkledger.schemas import PRODUCTS
    # Catalogue rows made up for the test.
    batch = spark.createDataFrame(
        [(1, "DECO", "Vase"), (1, "DECO", "Vase"), (2, "DECO", "A"), (2, "DECO", "B"),
         (3, "MEUBLE", None), (4, "DECORATION_X", "Long type")], PRODUCTS)
    loaded = rows(loads.product_load_job(spark, batch, f"{scratch_dir}/p", f"{scratch_dir}/q"))
    assert loaded == Counter([(1, "DECO", "Vase")])
    reasons = Counter((r["product_id"], r["reason"])
                      for r in spark.read.parquet(f"{scratch_dir}/q").collect())
    assert reasons == Counter([(2, "duplicate_key"), (2, "duplicate_key"),
                               (3, "null_product_name"), (4, "product_type_too_long")])


def test_strict_json_fails_on_a_trailing_comma(spark, scratch_dir):
    # Input files made up for the test; the JSON array has a trailing comma.
    os.makedirs(f"{scratch_dir}/in")
    for name, text in [("drugs.csv", "atccode,drug\nK1,ZORINE\n"),
                       ("trials.csv", "id,scientific_title,date,journal\n"),
                       ("pubmed.csv", "id,title,date,journal\n"),
                       ("pubmed.json", '[\n {"id": "1", "title": "zorine"},\n]\n')]:
        with open(f"{scratch_dir}/in/{name}", "w") as f:
            f.write(text)
    from linkledger import cli
    args = [f"{scratch_dir}/in/{n}" for n in ("drugs.csv", "trials.csv", "pubmed.csv",
                                              "pubmed.json")] + [f"{scratch_dir}/out"]
    cli.main(args)  # lenient: the broken file yields no edge
    assert read_json_lines(spark, f"{scratch_dir}/out/publication", EDGES).count() == 0
    with pytest.raises(Exception):
        cli.main(args + ["--strict-json"])


def test_loaded_table_is_queryable_by_name(spark, scratch_dir):
    from linkledger.sources.tables import register_table
    products = read_table(spark, os.path.join(data_root(), "sf0.001"), "product_nomenclature")
    loaded = loads.product_load_job(spark, products, f"{scratch_dir}/p", f"{scratch_dir}/q")
    name = "loaded_products_" + os.path.basename(scratch_dir).replace("-", "_")
    register_table(spark, name, f"{scratch_dir}/p")
    register_table(spark, name, f"{scratch_dir}/p")  # a second call changes nothing
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == loaded.count()


def test_report_command_line(spark, scratch_dir):
    from linkledger import report_cli
    root = os.path.join(data_root(), "sf0.001")
    report_cli.main(["mentions.journal_drug_counts", root, f"{scratch_dir}/out"])
    from linkledger.plans import mentions
    assert (rows(spark.read.parquet(f"{scratch_dir}/out"))
            == rows(mentions.journal_drug_counts_report(spark, root)))
    with pytest.raises(SystemExit):
        report_cli.main(["nowhere.thing", root, f"{scratch_dir}/x"])


def test_upsert_catch_up_in_larger_commits_gives_the_same_table(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    tx = read_table(spark, root, "transactions")
    batches = loads.loads_by_quarter(tx)
    one = rows(loads.transactions_upsert_job(spark, f"{scratch_dir}/a", batches))
    three = rows(loads.transactions_upsert_job(spark, f"{scratch_dir}/b", batches,
                                               loads_per_commit=3))
    assert one == three == rows(loads.latest_versions(tx))


def test_transaction_load_rules_on_invented_rows(spark, scratch_dir):
    import datetime as dt

    from linkledger.schemas import PRODUCTS, TRANSACTIONS
    d, t = dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 12)
    later = t + dt.timedelta(hours=1)
    # Catalogue and transaction rows made up for the test.
    products = spark.createDataFrame([(1, "DECO", "Vase"), (2, "DECO", "Cup")], PRODUCTS)
    tx = spark.createDataFrame([
        (d, 10, 5, 1, 2.0, 1, t), (d, 10, 5, 1, 2.0, 1, t),      # copies: load once
        (d, 10, 5, 1, 2.0, 3, later),                            # later version
        (d, 11, 5, 1, 2.0, 1, t), (d, 11, 5, 1, 2.5, 1, t),      # tie: key rejected
        (d, 12, 5, 9, 2.0, 1, t),                                # orphan
        (d, 13, None, 2, 2.0, 1, t),                             # null client
    ], TRANSACTIONS)
    loads.product_load_job(spark, products, f"{scratch_dir}/p", f"{scratch_dir}/pq")
    loaded = rows(loads.transaction_load_job(spark, tx, f"{scratch_dir}/p",
                                             f"{scratch_dir}/t", f"{scratch_dir}/tq"))
    assert loaded == Counter([(d, 10, 5, 1, 2.0, 1)])
    reasons = Counter((r["order_id"], r["reason"])
                      for r in spark.read.parquet(f"{scratch_dir}/tq").collect())
    assert reasons == Counter([(10, "duplicate_key"), (11, "duplicate_key"),
                               (11, "duplicate_key"), (12, "orphan"), (13, "null")])


def test_report_command_line_json(spark, scratch_dir):
    from linkledger import report_cli
    from linkledger.plans import sales
    root = os.path.join(data_root(), "sf0.001")
    report_cli.main(["sales.daily_revenue", root, f"{scratch_dir}/out", "--format", "json"])
    back = spark.read.schema("date date, ventes double").json(f"{scratch_dir}/out")
    assert rows(back) == rows(sales.daily_revenue_report(spark, root))


def test_register_table_rejects_odd_names(spark, scratch_dir):
    from linkledger.sources.tables import register_table
    for bad in ("x; DROP TABLE y", "1abc", "a.b.c", ""):
        with pytest.raises(ValueError):
            register_table(spark, bad, scratch_dir)


def test_change_log_keeps_ids_above_two_to_the_53(spark):
    import datetime as dt

    from linkledger.schemas import NOMENCLATURE_CHANGES, PRODUCTS
    big, at = 2**53 + 1, dt.datetime(2020, 1, 1)
    # Catalogue and changes made up for the test.
    products = spark.createDataFrame([(big, "DECO", "Vase"), (7, "DECO", "Lamp")], PRODUCTS)
    changes = spark.createDataFrame([
        (big, at, "UPDATE", big, big, None, "Tall vase"),
        (big + 1, at, "UPDATE", big, None, None, "Small vase"),
        (big + 2, at, "DELETE", 7, None, None, None)], NOMENCLATURE_CHANGES)
    assert rows(changelog.apply_changes(products, changes)) == Counter([(big, "DECO", "Small vase")])
