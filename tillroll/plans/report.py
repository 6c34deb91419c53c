"""The analysis registry, the published evaluation report and batch answers.

``analyze`` is the single entry point of the analytical operations: it
validates the filters, restricts the sales view and dispatches by name.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.filters import Filters, apply_filters
from tillroll.operators import anomalies as anomaly_ops
from tillroll.operators import answers as answer_ops
from tillroll.operators import customers as customer_ops
from tillroll.operators import forecast as forecast_ops
from tillroll.operators import products as product_ops
from tillroll.operators import sales as sales_ops
from tillroll.operators import segments as segment_ops
from tillroll.operators import weekly as weekly_ops
from tillroll.sources.sales_view import sales_detail
from tillroll.sources.tables import read_table


def _anomalies(sales: DataFrame) -> DataFrame:
    return anomaly_ops.sales_anomalies(
        weekly_ops.trailing_stats(weekly_ops.weekly_revenue_by_entity(sales)))


# Operation name -> operator over a selection of the sales view.
OPERATIONS = {
    "overview": sales_ops.overview,
    "trend": sales_ops.monthly_trend,
    "regions": lambda s: sales_ops.rollup(s, "region"),
    "categories": lambda s: sales_ops.rollup(s, "category"),
    "products": product_ops.product_performance,
    "rfm": customer_ops.rfm,
    "segments": segment_ops.customer_segments,
    "promotions": sales_ops.promotion_performance,
    "forecast": lambda s: forecast_ops.demand_forecast(weekly_ops.weekly_units(s)),
    "anomalies": _anomalies,
}


def analyze(sales: DataFrame, operation: str, filters: Filters | dict | None = None) -> DataFrame:
    """Run the named operation over the filtered sales view."""
    if operation not in OPERATIONS:
        raise ValueError(f"Unsupported operation: {operation}")
    return OPERATIONS[operation](apply_filters(sales, filters))


def analyze_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product scorecard through the registry, unfiltered."""
    return analyze(sales_detail(spark, base_dir), "products", Filters())


def evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One evaluation document as (section, content JSON) rows: provenance,
    rows, overview KPIs, segmentation, forecast and anomaly summary.

    A section is one JSON array, except for the anomalies: they grow with
    products, places and weeks, so each is a row with its own JSON object.
    """
    sales = sales_detail(spark, base_dir)

    def section(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.to_json(F.collect_list(F.struct("*")), {"ignoreNullFields": "false"}).alias("content")) \
            .select(F.lit(name).alias("section"), "content")

    provenance = sales.agg(F.array_sort(F.collect_set("source")).alias("sources"),
                           F.count(F.lit(1)).alias("rows"),
                           F.lit(dt.date.today().isoformat()).alias("generated_on"))
    features = segment_ops.customer_features(sales)
    evaluation, models = segment_ops.fit_candidates(features)
    evaluation = evaluation.persist()
    k = segment_ops._best_k(evaluation)
    if k is not None:
        segments = models[k].transform(features).select(
            "customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"))
        profiles = segment_ops.cluster_profiles(segments)
    else:
        profiles = spark.createDataFrame([], "cluster int, customers bigint")
    forecast = forecast_ops.demand_forecast(weekly_ops.weekly_units(sales))
    errors = []
    for model in ["baseline", "boosted"]:
        miss = F.abs(F.col("actual") - F.col(model))
        errors += [F.avg(miss).alias(f"{model}_mae"), F.sqrt(F.avg(miss * miss)).alias(f"{model}_rmse"),
                   (100 * F.avg(F.try_divide(miss, F.abs(F.col("actual"))))).alias(f"{model}_mape")]
    metrics = forecast.where("kind = 'holdout'").groupBy("selected_model").agg(*errors)
    anomalies = _anomalies(sales).persist()
    parts = [
        section("provenance", provenance),
        section("overview", sales_ops.overview(sales)),
        section("segment_evaluation", evaluation),
        section("cluster_profiles", profiles),
        section("forecast_metrics", metrics),
        section("forecast_future", forecast.where("kind = 'future'")),
        section("anomaly_summary", anomaly_ops.anomaly_summary(anomalies)),
        anomalies.select(F.lit("anomalies").alias("section"),
                         F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("content")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(report: DataFrame, path: str) -> None:
    """Write the report's rows as JSON lines."""
    report.coalesce(1).write.mode("overwrite").json(os.path.join(path))


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return answer_ops.answer_questions(read_table(spark, base_dir, "questions"),
                                       sales_detail(spark, base_dir))
