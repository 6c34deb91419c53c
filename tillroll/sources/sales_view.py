"""The joined sales view every analytical operator reads.

Each fact line is joined to its date, product, location and campaign
attributes; the customer dimension only decides whether the line is kept.
Spark broadcasts the dimensions as long as their size in bytes is below the
session's threshold, so the fact table, by far the largest and skewed towards
one hot SKU, is then not shuffled for this join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_star

SALES_DETAIL_COLUMNS = [
    "line_id", "transaction_id", "date_id", "customer_id", "product_id",
    "location_id", "promotion_id", "quantity", "unit_price", "unit_cost",
    "discount", "revenue", "cost", "profit", "source", "date", "product_name",
    "brand", "category", "store", "city", "state", "region", "campaign",
]

# The same view in SQL, for checking the DataFrame plans with another engine.
SALES_DETAIL_SQL = """
SELECT f.line_id, f.transaction_id, f.date_id, f.customer_id, f.product_id,
       f.location_id, f.promotion_id, f.quantity, f.unit_price, f.unit_cost,
       f.discount, f.revenue, f.cost, f.profit, f.source, d.date,
       p.product_name, p.brand, p.category, l.store, l.city, l.state, l.region,
       m.campaign
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_promotion m ON f.promotion_id = m.promotion_id
"""


def build_sales_detail(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                       dim_product: DataFrame, dim_location: DataFrame,
                       dim_promotion: DataFrame) -> DataFrame:
    """Inner star join; a fact row survives only if all five keys match.

    Null keys match nothing.  Repeated fact rows stay repeated.  Dimension
    keys are unique, so the customer join is written as a semi join: it
    filters and adds no column.
    """
    detail = (
        fact
        .join(dim_date.select("date_id", "date"), "date_id")
        .join(dim_customer.select("customer_id"), "customer_id", "left_semi")
        .join(dim_product.select("product_id", "product_name", "brand", "category"), "product_id")
        .join(dim_location.select("location_id", "store", "city", "state", "region"), "location_id")
        .join(dim_promotion.select("promotion_id", "campaign"), "promotion_id")
    )
    return detail.select(*SALES_DETAIL_COLUMNS)


def sales_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales view over the star tables stored in ``base_dir``."""
    t = read_star(spark, base_dir)
    return build_sales_detail(t["fact_sales"], t["dim_date"], t["dim_customer"],
                              t["dim_product"], t["dim_location"], t["dim_promotion"])


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Select only the columns an operator needs, so the scan reads no more."""
    return df.select(*[F.col(c) for c in cols])
