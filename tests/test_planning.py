import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.operators import migration, repair
from tillroll.plans import product_jobs
from tillroll.sources.sales_view import sales_detail
from tillroll.sources.tables import read_star


def test_latest_month_holds_the_current_segments(spark, sf_small):
    moves = product_jobs.segment_migration(spark, sf_small)
    latest = moves.where(F.col("month") == moves.select(F.max("month")).scalar())
    found = {r.to_segment: r.n for r in latest.groupBy("to_segment").agg(F.sum("customers").alias("n")).collect()}
    assert found == {r.segment: r.customers for r in product_jobs.segment_counts(spark, sf_small).collect()}


def test_customers_are_moved_by_nothing_but_their_id(spark, sf_small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        state = migration.monthly_state(sales_detail(spark, sf_small)).localCheckpoint()
        ranked = migration.with_monthly_rank(state, state, F.col("monetary"), "rank")
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin [month#" in plan and "SortMergeJoin" not in plan


def test_months_without_purchases_and_without_known_values(spark):
    day = dt.date
    sales = spark.createDataFrame(
        [("a", "t1", day(2024, 1, 31), 5.0), ("a", "t1", day(2024, 2, 1), 1.0), ("a", "t2", day(2024, 4, 9), 2.0), ("b", "t3", day(2024, 3, 5), None),
         ("c", "t4", None, 3.0), ("d", None, day(2024, 4, 1), 4.0)],
        "customer_id string, transaction_id string, date date, revenue double")
    state = migration.monthly_state(sales)
    found = {(r.customer_id, r.month.month): (r.recency, r.frequency, r.monetary) for r in state.collect()}
    assert found == {("a", 1): (1, 1, 5.0), ("a", 2): (1, 1, 6.0), ("a", 3): (34, 1, 6.0), ("a", 4): (1, 2, 8.0),
                     ("b", 3): (1, 1, None), ("b", 4): (36, 1, None), ("d", 4): (9, 0, 4.0)}
    ranked = migration.with_monthly_rank(state, state, F.col("monetary"), "rank")
    assert {(r.customer_id, r.month.month) for r in ranked.collect()} == {key for key in found if key[0] != "b"}


def test_repair_leaves_lines_where_they_are(spark, sf_small):
    tables = read_star(spark, sf_small)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        lines = repair.judged_lines(tables["fact_sales"].withColumn("copies", F.lit(1)), tables)
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    for key in ("line_id", "transaction_id"):
        assert f"BroadcastHashJoin [{key}#" in plan and f"SortMergeJoin [{key}#" not in plan
