"""Runnable product, customer, weekly-series and forecasting jobs over the
whole sales view of a folder of star tables: ``(spark, base_dir) ->
DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import anomalies as anomaly_ops
from tillroll.operators import customers as customer_ops
from tillroll.operators import forecast as forecast_ops
from tillroll.operators import migration as migration_ops
from tillroll.operators import planning as planning_ops
from tillroll.operators import products as product_ops
from tillroll.operators import segments as segment_ops
from tillroll.operators import weekly as weekly_ops
from tillroll.sources.sales_view import sales_detail


def product_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.product_growth(sales_detail(spark, base_dir))


def product_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.product_consistency(sales_detail(spark, base_dir))


def product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.product_demand(sales_detail(spark, base_dir))


def approx_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.approx_product_demand(sales_detail(spark, base_dir))


def discount_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.discount_revenue_share(sales_detail(spark, base_dir))


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.product_performance(sales_detail(spark, base_dir))


def declining_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.declining_products(product_performance(spark, base_dir))


def paged_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.paged_products(product_performance(spark, base_dir))


def product_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.product_rank(sales_detail(spark, base_dir))


def rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ops.rfm(sales_detail(spark, base_dir))


def segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ops.segment_counts(rfm(spark, base_dir))


def top_decile_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ops.top_decile_share(customer_ops.customer_monetary(sales_detail(spark, base_dir)))


def histogram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ops.histogram_lines(sales_detail(spark, base_dir))


def histogram_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ops.histogram_rfm(rfm(spark, base_dir))


def weekly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ops.weekly_units(sales_detail(spark, base_dir))


def weekly_revenue_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ops.weekly_revenue_by_entity(sales_detail(spark, base_dir))


def trailing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ops.trailing_stats(weekly_revenue_by_entity(spark, base_dir))


def anomaly_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ops.anomaly_candidates(trailing_stats(spark, base_dir))


def sales_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly_ops.sales_anomalies(trailing_stats(spark, base_dir))


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly_ops.anomaly_summary(sales_anomalies(spark, base_dir))


def forecast_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.forecast_features(weekly_units(spark, base_dir))


def baseline_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.baseline_forecast(weekly_units(spark, base_dir))


def _weekly_units_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_ops.weekly_series(sales_detail(spark, base_dir), "quantity", "units",
                                    keys=["category"], bound_keys=["category"])


def baseline_forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.baseline_forecast(_weekly_units_by_category(spark, base_dir), keys=["category"])


def demand_forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand forecast of every category, each from its own sales alone."""
    return forecast_ops.demand_forecast(_weekly_units_by_category(spark, base_dir), keys=["category"])


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far both forecast models were off, one to four weeks ahead, over the whole history."""
    return forecast_ops.forecast_backtest(weekly_units(spark, base_dir))


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.forecast_metrics(baseline_forecast(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_ops.demand_forecast(weekly_units(spark, base_dir))


def segment_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_ops.segment_evaluation(sales_detail(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_ops.customer_segments(sales_detail(spark, base_dir))


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_ops.cluster_profiles(customer_segments(spark, base_dir))


def weekly_units_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete-week unit series of every region, each within its own dates."""
    return weekly_ops.weekly_series(sales_detail(spark, base_dir), "quantity", "units",
                                    keys=["region"], bound_keys=["region"])


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_ops.products_bought_together(sales_detail(spark, base_dir))


def product_demand_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning_ops.product_demand_ranges(sales_detail(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return migration_ops.segment_migration(sales_detail(spark, base_dir))
