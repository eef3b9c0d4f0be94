"""Every report with a reference SQL statement returns exactly what DuckDB
returns over the same tables (multisets, floats to 9 significant digits)."""

import os

import pytest

from linkledger.plans import graph, jobs, loads, mentions, publications, quality, sales
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    (mentions.journal_drug_counts_report, mentions.JOURNAL_DRUG_COUNTS_SQL),
    (mentions.top_journals_report, mentions.TOP_JOURNALS_SQL),
    (mentions.top_journals_by_source_report, mentions.TOP_JOURNALS_BY_SOURCE_SQL),
    (mentions.journal_drug_ranking_report, mentions.JOURNAL_DRUG_RANKING_SQL),
    (mentions.drug_journal_pairs_report, mentions.DRUG_JOURNAL_PAIRS_SQL),
    (mentions.drug_journal_degrees_report, mentions.DRUG_JOURNAL_DEGREES_SQL),
    (mentions.unmentioned_drugs_report, mentions.UNMENTIONED_DRUGS_SQL),
    (mentions.drug_cooccurrence_pairs_report, mentions.DRUG_COOCCURRENCE_PAIRS_SQL),
    (mentions.drug_first_mention_report, mentions.DRUG_FIRST_MENTION_SQL),
    (mentions.drug_mentions_monthly_report, mentions.DRUG_MENTIONS_MONTHLY_SQL),
    (mentions.journal_drug_timeline_report, mentions.JOURNAL_DRUG_TIMELINE_SQL),
    (mentions.drug_title_matches_report, mentions.DRUG_TITLE_MATCHES_SQL),
    (mentions.dictionary_overlaps_report, mentions.DICTIONARY_OVERLAPS_SQL),
    (mentions.publication_graph_report, mentions.PUBLICATION_GRAPH_SQL),
    (mentions.journal_counts_after_merge_report, mentions.JOURNAL_COUNTS_AFTER_MERGE_SQL),
    (mentions.drug_mention_spikes_report, mentions.DRUG_MENTION_SPIKES_SQL),
    (mentions.drug_class_mentions_report, mentions.DRUG_CLASS_MENTIONS_SQL),
    (sales.client_cohort_retention_report, sales.CLIENT_COHORT_RETENTION_SQL),
    (loads.sales_tables_report, loads.SALES_TABLES_SQL),
    (graph.journal_similarity_report, graph.JOURNAL_SIMILARITY_SQL),
    (sales.daily_revenue_report, sales.DAILY_REVENUE_SQL),
    (sales.cumulative_daily_revenue_report, sales.CUMULATIVE_DAILY_REVENUE_SQL),
    (sales.revenue_as_of_report, sales.REVENUE_AS_OF_SQL),
    (sales.late_arrivals_report, sales.LATE_ARRIVALS_SQL),
    (sales.daily_distinct_clients_report, sales.DAILY_DISTINCT_CLIENTS_SQL),
    (sales.order_totals_report, sales.ORDER_TOTALS_SQL),
    (sales.basket_product_pairs_report, sales.BASKET_PRODUCT_PAIRS_SQL),
    (sales.category_client_revenue_report, sales.CATEGORY_CLIENT_REVENUE_SQL),
    (sales.client_category_revenue_report, sales.CLIENT_CATEGORY_REVENUE_SQL),
    (sales.furniture_decor_left_merge_report, sales.FURNITURE_DECOR_LEFT_MERGE_SQL),
    (sales.furniture_decor_right_merge_report, sales.FURNITURE_DECOR_RIGHT_MERGE_SQL),
    (sales.client_category_share_report, sales.CLIENT_CATEGORY_SHARE_SQL),
    (sales.revenue_by_category_day_report, sales.REVENUE_BY_CATEGORY_DAY_SQL),
    (sales.monthly_category_rollup_report, sales.MONTHLY_CATEGORY_ROLLUP_SQL),
    (sales.product_sales_summary_report, sales.PRODUCT_SALES_SUMMARY_SQL),
    (sales.client_revenue_top_k_report, sales.CLIENT_REVENUE_TOP_K_SQL),
    (quality.transaction_duplicate_keys_report, quality.TRANSACTION_DUPLICATE_KEYS_SQL),
    (quality.transaction_null_violations_report, quality.TRANSACTION_NULL_VIOLATIONS_SQL),
    (quality.product_length_violations_report, quality.PRODUCT_LENGTH_VIOLATIONS_SQL),
    (quality.transaction_orphans_report, quality.TRANSACTION_ORPHANS_SQL),
    (quality.cascade_delete_transactions_report, quality.CASCADE_DELETE_TRANSACTIONS_SQL),
    (quality.restricted_product_updates_report, quality.RESTRICTED_PRODUCT_UPDATES_SQL),
    (quality.drug_code_duplicates_report, quality.DRUG_CODE_DUPLICATES_SQL),
    (quality.transactions_exact_dedup_report, quality.TRANSACTIONS_EXACT_DEDUP_SQL),
    (publications.conform_publications_report, publications.CONFORM_PUBLICATIONS_SQL),
    (publications.complete_publications_report, publications.COMPLETE_PUBLICATIONS_SQL),
    (publications.journal_clean_map_report, publications.JOURNAL_CLEAN_MAP_SQL),
    (publications.journal_spelling_variants_report,
     publications.JOURNAL_SPELLING_VARIANTS_SQL),
    (publications.publication_null_violations_report,
     publications.PUBLICATION_NULL_VIOLATIONS_SQL),
    (publications.publication_id_conflicts_report, publications.PUBLICATION_ID_CONFLICTS_SQL),
    (publications.publication_date_normalize_report,
     publications.PUBLICATION_DATE_NORMALIZE_SQL),
    (publications.publication_quarantine_report, publications.PUBLICATION_QUARANTINE_SQL),
    (publications.publications_exact_dedup_report, publications.PUBLICATIONS_EXACT_DEDUP_SQL),
    (loads.product_load_report, loads.PRODUCT_LOAD_SQL),
    (loads.transaction_load_report, loads.TRANSACTION_LOAD_SQL),
    (loads.transactions_upsert_report, loads.TRANSACTIONS_UPSERT_SQL),
    (loads.transaction_load_impact_report, loads.TRANSACTION_LOAD_IMPACT_SQL),
    (loads.transactions_partitioned_export_report, loads.TRANSACTIONS_PARTITIONED_EXPORT_SQL),
    (jobs.publication_json_export_report, jobs.PUBLICATION_JSON_EXPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, report, sql):
    root, con = tables
    assert_same_rows(report(spark, root), con, sql)


def test_daily_revenue_is_in_date_order(spark):
    root = os.path.join(data_root(), "sf0.01")
    dates = [r["date"] for r in sales.daily_revenue_report(spark, root).collect()]
    assert dates == sorted(dates) and len(dates) > 300


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_load_times_do_not_shift_with_the_session_zone(spark, zone):
    root = os.path.join(data_root(), "sf0.01")
    con = duck(root)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for report, sql in [(sales.revenue_as_of_report, sales.REVENUE_AS_OF_SQL),
                            (sales.late_arrivals_report, sales.LATE_ARRIVALS_SQL),
                            (quality.transaction_duplicate_keys_report,
                             quality.TRANSACTION_DUPLICATE_KEYS_SQL)]:
            assert_same_rows(report(spark, root), con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
