import pytest

from tillroll.operators import sales as ops
from tillroll.plans import sales_jobs as jobs
from tests.oracle import assert_same
from tillroll.sources.sales_view import SALES_DETAIL_SQL

CASES = [
    (jobs.sales_detail_view, SALES_DETAIL_SQL, False),
    (jobs.overview, ops.OVERVIEW_SQL, False),
    (jobs.kpis_from_fact, ops.KPIS_FROM_FACT_SQL, False),
    (jobs.revenue_by_region, ops.REVENUE_BY_REGION_SQL, True),
    (jobs.revenue_by_category, ops.REVENUE_BY_CATEGORY_SQL, True),
    (jobs.revenue_by_state, ops.REVENUE_BY_STATE_SQL, True),
    (jobs.revenue_by_product, ops.REVENUE_BY_PRODUCT_SQL, True),
    (jobs.category_totals, ops.CATEGORY_TOTALS_SQL, False),
    (jobs.region_city_totals, ops.REGION_CITY_TOTALS_SQL, False),
    (jobs.customer_value, ops.CUSTOMER_VALUE_SQL, False),
    (jobs.repeat_purchase_rate, ops.REPEAT_PURCHASE_RATE_SQL, False),
    (jobs.promotion_performance, ops.PROMOTION_PERFORMANCE_SQL, True),
    (jobs.product_coverage, ops.PRODUCT_COVERAGE_SQL, False),
    (jobs.filter_options, ops.FILTER_OPTIONS_SQL, False),
    (jobs.monthly_trend, ops.MONTHLY_TREND_SQL, True),
    (jobs.monthly_trend_calendar, ops.MONTHLY_TREND_CALENDAR_SQL, True),
    (jobs.region_month_revenue, ops.REGION_MONTH_REVENUE_SQL, False),
    (jobs.product_period_growth, ops.PRODUCT_PERIOD_GROWTH_SQL, False),
    (jobs.monthly_comparison, ops.MONTHLY_COMPARISON_SQL, False),
    (jobs.monthly_change_by_dimension, ops.MONTHLY_CHANGE_BY_DIMENSION_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql, ordered):
    assert_same(job(spark, sf_small), sf_small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_overview_empty_selection_is_zeros(spark, sf_small):
    from tillroll.sources.sales_view import sales_detail
    empty = sales_detail(spark, sf_small).where("region = 'no such region'")
    row = ops.overview(empty).collect()[0]
    assert float(row.revenue) == 0 and row.orders == 0 and row.customers == 0
    assert row.average_order_value == 0.0 and row.repeat_purchase_pct == 0.0


def test_rollup_reconciles_with_overview(spark, sf_small):
    from tillroll.sources.sales_view import sales_detail
    s = sales_detail(spark, sf_small)
    total = ops.overview(s).collect()[0].revenue
    by_region = ops.rollup(s, "region").collect()
    assert sum(r.revenue for r in by_region) == total
    assert sum(r.orders for r in by_region) >= ops.overview(s).collect()[0].orders


def test_views_hold_their_tables(spark, sf_small):
    from tillroll.plans import sales_jobs
    for row in sales_jobs.registered_views(spark, sf_small).collect():
        table = spark.table(row.view_name)
        assert (table.columns, table.count()) == (row["columns"], row.rows)
