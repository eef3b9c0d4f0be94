"""Shape of the physical plans: pushdown, pruning, broadcast, no Python."""

import os

from linkledger.plans import mentions, sales
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = plan_of(sales.daily_revenue_report(spark, root))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01)" in plan
    assert "ReadSchema: struct<date:date,prod_price:double,prod_qty:int>" in plan


def test_category_pivot_scans_transactions_once(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = plan_of(sales.client_category_revenue_report(spark, root))
    assert plan.count("transactions.parquet") == 1


def test_mention_reports_stay_in_the_jvm(spark):
    root = os.path.join(data_root(), "sf0.01")
    for report in (mentions.journal_drug_counts_report, mentions.top_journals_report,
                   mentions.drug_first_mention_report):
        plan = plan_of(report(spark, root))
        assert "BroadcastHashJoin" in plan
        assert "NestedLoop" not in plan and "Python" not in plan


def test_top_journals_takes_its_cut_off_from_the_best_counts_only(spark):
    root = os.path.join(data_root(), "sf0.01")
    plan = plan_of(mentions.top_journals_report(spark, root))
    assert "TakeOrderedAndProject(limit=1" in plan


def test_spread_only_repartitions_narrow_inputs(spark):
    from linkledger.config import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert "RoundRobinPartitioning" in plan_of(spread(narrow))
    assert spread(wide) is wide
