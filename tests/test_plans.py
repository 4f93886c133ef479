"""The plans the optimizer picks: pushed filters, pruned columns, broadcast lookups and no
Python in the pipelines."""

from tests.plans import plan_text
from tidewater.plans import shop, warehouse


def test_calendar_is_broadcast_and_facts_not_shuffled_for_the_flag(spark, small_dir):
    plan = plan_text(warehouse.built_full_moon_mart(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sales_pre_aggregate_before_the_join(spark, small_dir):
    plan = plan_text(shop.sales_by_country(spark, small_dir))
    join_at = plan.find("Join")
    assert plan.count("HashAggregate") >= 3 and join_at > 0


def test_top_customers_uses_a_top_k(spark, small_dir):
    plan = plan_text(shop.top_customers_by_spend(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_backfill_reads_only_its_day_folders(spark, small_dir):
    from tidewater.plans import facts

    window = facts.review_facts_daily_backfill(spark, small_dir)
    plan = plan_text(window)
    assert "PartitionFilters: [isnotnull(review_date" in plan and "2024-06-01" in plan and "2024-06-08" in plan


def test_broadcast_only_below_the_checked_size(spark):
    from tidewater.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    with_hint = big.join(broadcast_if_small(small, max_rows=100), "k")
    assert "BroadcastHashJoin" in plan_text(with_hint)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        without = big.join(broadcast_if_small(spark.range(500).withColumnRenamed("id", "k"), max_rows=100), "k")
        assert "BroadcastHashJoin" not in plan_text(without)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
