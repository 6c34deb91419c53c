import pytest
from tillroll.operators import forecast as forecast_ops
from tillroll.plans import product_jobs as jobs


def test_health_score_bounds_and_revenue(spark, sf_small):
    perf = jobs.product_performance(spark, sf_small).collect()
    assert all(0 <= r.health_score <= 100 for r in perf)
    from tillroll.plans import sales_jobs
    total = sales_jobs.overview(spark, sf_small).collect()[0].revenue
    assert sum(r.revenue for r in perf) == total


def test_rfm_reconciles(spark, sf_small):
    from tillroll.plans import sales_jobs
    rows = jobs.rfm(spark, sf_small).collect()
    ov = sales_jobs.overview(spark, sf_small).collect()[0]
    assert min(r.recency for r in rows) == 1
    assert sum(r.monetary for r in rows) == ov.revenue
    assert len(rows) == ov.customers
