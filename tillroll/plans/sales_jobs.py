"""Runnable sales jobs: each reads the star tables of a folder and returns the
result DataFrame of one operator over the whole sales view.

Every function has the signature ``(spark, base_dir) -> DataFrame`` so it can
be scheduled as a job, timed, or compared with its SQL statement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators import cube as cube_ops
from tillroll.operators import planning as planning_ops
from tillroll.operators import sales as ops
from tillroll.session import fresh_folder
from tillroll.sources.sales_view import sales_detail
from tillroll.sources.tables import read_star, read_table


def sales_detail_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined sales view itself."""
    return sales_detail(spark, base_dir)


def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.overview(sales_detail(spark, base_dir))


def kpis_from_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.kpis_from_fact(read_table(spark, base_dir, "fact_sales"))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rollup(sales_detail(spark, base_dir), "region")


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rollup(sales_detail(spark, base_dir), "category")


def revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rollup(sales_detail(spark, base_dir), "state")


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rollup(sales_detail(spark, base_dir), "product_id")


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.category_totals(sales_detail(spark, base_dir))


def region_city_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.region_city_totals(sales_detail(spark, base_dir))


def customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.customer_value(read_table(spark, base_dir, "fact_sales"))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.repeat_purchase_rate(read_table(spark, base_dir, "fact_sales"))


def promotion_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.promotion_performance(sales_detail(spark, base_dir))


def product_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.product_coverage(sales_detail(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.filter_options(sales_detail(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.monthly_trend(sales_detail(spark, base_dir))


def monthly_trend_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.monthly_trend_calendar(read_table(spark, base_dir, "fact_sales"),
                                      read_table(spark, base_dir, "dim_date"))


def region_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.region_month_revenue(sales_detail(spark, base_dir))


def product_period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.product_period_growth(sales_detail(spark, base_dir))


def monthly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.monthly_comparison(sales_detail(spark, base_dir))


def monthly_change_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.monthly_change_by_dimension(sales_detail(spark, base_dir))


def registered_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers the star tables and the sales view for SQL users and lists
    them with their columns and rows."""
    views = {**read_star(spark, base_dir), "sales_detail": sales_detail(spark, base_dir)}
    listed = []
    for name, table in views.items():
        table.createOrReplaceTempView(name)
        listed.append(table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("view_name"), F.array(*(F.lit(c) for c in table.columns)).alias("columns"), "rows"))
    return reduce(DataFrame.unionByName, listed)


def promotion_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning_ops.promotion_effect(sales_detail(spark, base_dir))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cube to a new folder below the checkpoint root, where dashboards can read it, and returns it."""
    target = fresh_folder(spark, "sales-cube")
    cube_ops.sales_cube(sales_detail(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)
