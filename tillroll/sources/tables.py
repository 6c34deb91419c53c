"""Typed readers for the star-schema tables, the landed point-of-sale lines and
the question tables.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with an explicit schema, so a change in the stored
types fails at read time instead of silently changing sums or comparisons.
Parquet keeps filters and column pruning inside the scan: callers select and
filter, and Catalyst pushes both into the reader.
"""

from __future__ import annotations

import csv
import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
MEASURE = T.DecimalType(16, 2)
RATE = T.DecimalType(5, 4)

FACT_SALES = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("promotion_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("unit_cost", MONEY),
    T.StructField("discount", RATE),
    T.StructField("revenue", MEASURE),
    T.StructField("cost", MEASURE),
    T.StructField("profit", MEASURE),
    T.StructField("source", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
])

DIM_CUSTOMER = T.StructType([T.StructField("customer_id", T.StringType())])

DIM_LOCATION = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

DIM_PROMOTION = T.StructType([
    T.StructField("promotion_id", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

# The 20 columns every landed point-of-sale file must carry, in contract order.
REQUIRED_LINE_COLUMNS = [
    "line_id", "transaction_id", "date", "customer_id", "product_id",
    "product_name", "brand", "category", "location_id", "store", "city",
    "state", "region", "promotion_id", "campaign", "quantity", "unit_price",
    "unit_cost", "discount", "source",
]
# Measures a landed file may supply; they are reconciled, then replaced.
SUPPLIED_MEASURES = ["revenue", "cost", "profit"]

POS_LINES = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REQUIRED_LINE_COLUMNS + SUPPLIED_MEASURES]
)

QUESTIONS = T.StructType([
    T.StructField("question_id", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("promotion_id", T.StringType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("rec_id", T.StringType()),
    T.StructField("question_id", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "fact_sales": FACT_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_location": DIM_LOCATION,
    "dim_promotion": DIM_PROMOTION,
    "dim_date": DIM_DATE,
    "pos_lines": POS_LINES,
    "questions": QUESTIONS,
    "recommendations": RECOMMENDATIONS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The fact table and its five dimensions, keyed by table name."""
    names = ["fact_sales", "dim_date", "dim_customer", "dim_product",
             "dim_location", "dim_promotion"]
    return {n: read_table(spark, base_dir, n) for n in names}


def _csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Column names of CSV files, each with the files that have them in this order.

    The files' first lines are found by a scan of the text.  What reaches the
    driver is a line per file, as Spark's own file listing does.
    """
    lines = spark.read.text(path, pathGlobFilter="*.csv").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in first.orderBy("file").collect():
        names = tuple(name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), []))
        layouts.setdefault(names, []).append(unquote(file))
    return layouts


def _as_landed(raw: DataFrame) -> DataFrame:
    missing = sorted(set(REQUIRED_LINE_COLUMNS) - set(raw.columns))
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return raw.select(*((F.col(name) if name in raw.columns else F.lit(None)).cast("string").alias(name)
                        for name in POS_LINES.names))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed point-of-sale lines with every column read as text.

    ``path`` may be a Parquet table or a folder of CSV drops (``*.csv`` with a
    header).  All columns are text so identifiers keep leading zeros and a
    malformed number is judged by the validation rules, not by the reader.
    A missing required column fails the run and names every missing column.
    Each CSV file's columns are found by name, whatever their order.
    """
    if path.endswith(".parquet"):
        return _as_landed(spark.read.parquet(path))
    parts = []
    for names, files in _csv_layouts(spark, path).items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        part = spark.read.option("header", "true").schema(schema).csv(files)
        parts.append(_as_landed(part if "file_name" in names else part.selectExpr("*", "_metadata.file_path AS file_name")))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], POS_LINES)
