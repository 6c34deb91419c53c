"""Repair of an exported fact table: repeated rows are dropped, and lines that break a rule of the star schema are set aside
with their reasons.

Every rule looks at all distinct rows, whatever the other rules say, so the order of the rules does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ingest import MEASURE_ABS_TOLERANCE, MEASURE_REL_TOLERANCE, derived_measures
from tillroll.operators.ranges import handed_out
from tillroll.operators.star import FACT_COLUMNS, FACT_KEYS, OUT_OF_RANGE, orphan_keys
from tillroll.sources.publish import published, stored

ORDER_HEADER = ["date_id", "customer_id", "location_id"]


def distinct_rows(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def judged_lines(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a fact table with ``copies`` and ``reasons``, the broken rules in alphabetical order.

    Offending keys are found by aggregation first.  They are few in a usable table, and then sent to all
    rows, which stay where they are.
    """
    clashing = handed_out(rows.where("line_id IS NOT NULL").groupBy("line_id").agg(F.count(F.lit(1)).alias("_n"))
                          .where("_n > 1").select("line_id", F.lit(True).alias("_clash")))
    varied = " OR ".join(f"min({c}) <> max({c})" for c in ORDER_HEADER)
    mixed = handed_out(rows.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.expr(varied).alias("_mixed")).where("_mixed"))
    marked = rows.join(clashing, "line_id", "left").join(mixed, "transaction_id", "left")
    orphans = handed_out(orphan_keys(rows, dims).where("key_value IS NOT NULL"))
    for key in FACT_KEYS:
        lost = orphans.where(F.col("key_column") == key).select(F.col("key_value").alias(f"_{key}"))
        marked = marked.join(lost, F.col(key).cast("string") == F.col(f"_{key}"), "left")

    def off(measure: str):
        exact = derived[measure].cast("double")
        return F.abs(F.col(measure).cast("double") - exact) > MEASURE_ABS_TOLERANCE + MEASURE_REL_TOLERANCE * F.abs(exact)

    derived = derived_measures(*(F.col(c) for c in ("quantity", "unit_price", "unit_cost", "discount")))
    any_of = lambda rules: F.exists(F.array(*(F.coalesce(rule, F.lit(False)) for rule in rules)), lambda broken: broken)
    rules = {
        "conflicting_line_id": F.col("_clash"),
        "inconsistent_order": F.col("_mixed"),
        "missing_value": any_of(F.col(c).isNull() for c in FACT_COLUMNS),
        "out_of_range": any_of(F.expr(rule) for rule in OUT_OF_RANGE.values()),
        "unknown_key": any_of(F.col(f"_{key}").isNotNull() for key in FACT_KEYS),
        "wrong_measure": any_of(off(measure) for measure in derived),
    }
    reasons = F.array_compact(F.array(*(F.when(broken, name) for name, broken in rules.items())))
    return marked.select(*FACT_COLUMNS, "copies", reasons.alias("reasons"))


def write_repaired(fact: DataFrame, dims: dict[str, DataFrame], target: str) -> DataFrame:
    """Writes ``fact_sales`` (kept lines) and ``quarantine`` (the others) into the new folder ``target``; returns both as one.

    The distinct rows are stored first, as several rules read them: each would otherwise shuffle the whole table again.
    """
    spark = fact.sparkSession
    with stored(distinct_rows(fact), "distinct-lines") as distinct, published(spark, target) as folder:
        rows = judged_lines(distinct, dims)
        rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{folder}/fact_sales")
        rows.where(F.size("reasons") > 0).write.parquet(f"{folder}/quarantine")
        schema = rows.schema
    kept = spark.read.parquet(f"{target}/fact_sales").withColumn("reasons", F.array().cast("array<string>"))
    return kept.unionByName(spark.read.schema(schema).parquet(f"{target}/quarantine"))


def _off_sql(measure: str, derived: str) -> str:
    return f"abs({measure}::DOUBLE - ({derived})::DOUBLE) > {MEASURE_ABS_TOLERANCE} + {MEASURE_REL_TOLERANCE} * abs(({derived})::DOUBLE)"


_REVENUE = "round_even(quantity::DECIMAL(10,0) * unit_price * (1 - discount), 2)::DECIMAL(16,2)"
_COST = "round_even(quantity::DECIMAL(10,0) * unit_cost, 2)::DECIMAL(16,2)"
_RULES_SQL = {
    "conflicting_line_id": "line_id IN (SELECT line_id FROM d WHERE line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    "inconsistent_order": "transaction_id IN (SELECT transaction_id FROM d WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING "
                          + " OR ".join(f"count(DISTINCT {c}) > 1" for c in ORDER_HEADER) + ")",
    "missing_value": " OR ".join(f"{c} IS NULL" for c in FACT_COLUMNS),
    "out_of_range": " OR ".join(OUT_OF_RANGE.values()),
    "unknown_key": " OR ".join(f"{k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)" for k, d in FACT_KEYS.items()),
    "wrong_measure": " OR ".join([_off_sql("revenue", _REVENUE), _off_sql("cost", _COST), _off_sql("profit", f"{_REVENUE} - {_COST}")]),
}
REPAIR_FACT_SALES_SQL = f"""
WITH d AS (SELECT {', '.join(FACT_COLUMNS)}, count(*) AS copies FROM fact_sales GROUP BY ALL),
r AS (SELECT *, concat_ws(',', {', '.join(f"CASE WHEN {rule} THEN '{name}' END" for name, rule in _RULES_SQL.items())}) AS broken FROM d)
SELECT * EXCLUDE (broken), CASE WHEN broken = '' THEN []::VARCHAR[] ELSE string_split(broken, ',') END AS reasons FROM r
"""
