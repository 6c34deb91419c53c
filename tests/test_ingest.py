import os

import pytest
from pyspark.sql import functions as F
from tillroll.functions.columns import clean_place, title_case
from tillroll.functions.ranks import exact_quantiles
from tillroll.operators import ingest as ops
from tillroll.plans import ingest_jobs as jobs
from tillroll.sources.tables import POS_LINES, REQUIRED_LINE_COLUMNS, read_landed_lines


def test_harmonised_orders_have_one_header(spark, odd_dir):
    out = jobs.harmonise_order_headers(spark, odd_dir)
    raw_rows = jobs._landed(spark, odd_dir).count()
    assert out.count() == raw_rows
    multi = out.groupBy("transaction_id").agg(
        *[F.count_distinct(F.coalesce(F.col(c), F.lit("<null>"))).alias(c) for c in ops.HEADER_COLUMNS])
    assert multi.where(" OR ".join(f"{c} > 1" for c in ops.HEADER_COLUMNS)).count() == 0


# ---------------------------------------------------------------------------
# Hand-made landed lines (invented values, made up for these tests).

GOOD = {
    "file_name": "landing/2024-01-02/a.csv", "line_id": "L1", "transaction_id": "T1",
    "date": "2024-01-02", "customer_id": "C1", "product_id": "P1", "product_name": "Tea 100g",
    "brand": "Leaf", "category": "beverages", "location_id": "S1", "store": "Main Street",
    "city": "  north   town ", "state": "east land", "region": "EAST", "promotion_id": "D0",
    "campaign": "No promotion", "quantity": "3", "unit_price": "10.00", "unit_cost": "6.50",
    "discount": "0.1000", "source": " POS ", "revenue": None, "cost": None, "profit": None,
}


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in POS_LINES.fields) for r in rows], POS_LINES)


def _line(**changes):
    row = dict(GOOD)
    row.update(changes)
    return row


def _reason(spark, rows):
    return {r.file_name: r.reason for r in ops.file_verdicts(_frame(spark, rows)).collect()}


def test_clean_file_is_accepted_and_cleaned(spark):
    out = ops.accepted_lines(_frame(spark, [_line(), _line(line_id="L2")])).orderBy("line_id").collect()
    assert len(out) == 2
    row = out[0]
    assert (row.city, row.state, row.region, row.category, row.source) == (
        "North Town", "East Land", "East", "Beverages", "pos")
    assert float(row.revenue) == 27.0 and float(row.cost) == 19.5 and float(row.profit) == 7.5


@pytest.mark.parametrize("change", [
    {"quantity": "-1"}, {"quantity": "1.2"}, {"discount": "2"}, {"date": "bad"},
    {"unit_price": "inf"}, {"date": "2023-02-30"}, {"date": " 2024-01-02"}, {"unit_cost": "-1"},
    {"quantity": "1,000"}, {"unit_price": "NaN"},
])
def test_row_rules_reject_the_file(spark, change):
    assert _reason(spark, [_line(), _line(line_id="L2", **change)]) == {GOOD["file_name"]: "invalid_row"}


def test_exact_repeat_is_removed_not_rejected(spark):
    raw = _frame(spark, [_line(), _line(), _line(line_id="L2")])
    audit = ops.ingest_audit(raw).collect()[0]
    assert audit.accepted and audit.input_rows == 3 and audit.output_rows == 2
    assert audit.exact_duplicates_removed == 1 and audit.sources == ["pos"]
    dup = ops.exact_duplicate_lines(raw).collect()
    assert [(d.line_id, d.copies, d.removed) for d in dup] == [("L1", 2, 1)]


def test_case_only_copy_conflicts(spark):
    rows = [_line(), _line(city="NORTH TOWN")]
    assert _reason(spark, rows) == {GOOD["file_name"]: "conflicting_line_id"}


def test_blank_value_comes_first(spark):
    rows = [_line(customer_id=" "), _line(line_id="L2", quantity="-1")]
    assert _reason(spark, rows) == {GOOD["file_name"]: "blank_value"}
    blanks = ops.blank_required_values(_frame(spark, rows)).collect()
    assert [(b.line_id, b.column_name) for b in blanks] == [("L1", "customer_id")]


def test_dependency_on_product_name(spark):
    rows = [_line(), _line(line_id="L2", product_name="Tea 200g")]
    assert _reason(spark, rows) == {GOOD["file_name"]: "inconsistent_attributes"}
    # Case and spacing of title-cased columns do not count as a difference.
    rows = [_line(), _line(line_id="L2", city="North Town")]
    assert _reason(spark, rows) == {GOOD["file_name"]: None}


def test_supplied_measures_tolerance(spark):
    one_paisa = [_line(revenue="27.01", cost="19.50", profit="7.50")]
    assert _reason(spark, one_paisa) == {GOOD["file_name"]: None}
    two_paise = [_line(revenue="27.02", cost="19.50", profit="7.50")]
    assert _reason(spark, two_paise) == {GOOD["file_name"]: "inconsistent_measure"}
    mm = ops.measure_mismatches(_frame(spark, two_paise)).collect()
    assert [(m.measure, m.supplied, float(m.derived)) for m in mm] == [("revenue", "27.02", 27.0)]


def test_rejected_file_writes_nothing(spark):
    rows = [_line(), _line(file_name="landing/2024-01-03/b.csv", quantity="0")]
    out = ops.accepted_lines(_frame(spark, rows)).collect()
    assert [r.file_name for r in out] == [GOOD["file_name"]]


def test_missing_required_column_is_named(spark, tmp_path):
    path = os.path.join(tmp_path, "only_date.parquet")
    spark.createDataFrame([("2024-01-01",)], "date string").write.parquet(path)
    with pytest.raises(ValueError, match="Missing required columns: brand"):
        read_landed_lines(spark, path)


def test_title_case_after_every_non_letter(spark):
    row = spark.createDataFrame([("o'neil 3rd tamil-nadu",), ("ÉCOLE du nord",)], "v string") \
        .select(title_case(F.col("v")).alias("t")).collect()
    assert [r.t for r in row] == ["O'Neil 3Rd Tamil-Nadu", "École Du Nord"]


def test_quantiles_count_values_once(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("b", 5.0), ("c", None)], "part string, x double")
    found = exact_quantiles(values, "part", "x", [0.5])
    assert {tuple(r) for r in found.collect()} == {("a", 3, 2.0), ("b", 1, 5.0)}
    # The plan has two branches that need the histogram and its bounds, and nothing else reads the values.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 4


def test_csv_columns_are_found_by_name(spark, tmp_path):
    columns = list(REQUIRED_LINE_COLUMNS)
    swapped = [columns[1], columns[0], "revenue", *columns[2:]]
    for name, header in (("a b.csv", columns), ("b.csv", swapped)):
        values = [f"{column} of {name}" for column in header]
        (tmp_path / name).write_text(",".join(header) + "\n" + ",".join(values) + "\n")
    lines = read_landed_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.line_id, r.transaction_id, r.source, r.revenue) for r in lines] == [
        ("line_id of a b.csv", "transaction_id of a b.csv", "source of a b.csv", None),
        ("line_id of b.csv", "transaction_id of b.csv", "source of b.csv", "revenue of b.csv")]
    (tmp_path / "c.csv").write_text(",".join(columns[2:]) + "\n")
    with pytest.raises(ValueError, match="Missing required columns: line_id, transaction_id"):
        read_landed_lines(spark, str(tmp_path))


def test_readers_of_accepted_lines_do_not_judge_files_again(spark):
    lines = ops.accepted_lines(_frame(spark, [_line(), _line(line_id="L2")]))
    assert lines.count() == 2
    assert "Aggregate" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_landed_text_is_parsed_once(spark):
    raw = _frame(spark, [_line(), _line(line_id="L2", revenue="1")])
    lines = ops.settled_lines(raw)
    for later in (ops.file_verdicts(raw, lines), ops.accepted_lines(raw, ops.file_verdicts(raw, lines), lines)):
        assert "RLIKE" not in later._jdf.queryExecution().optimizedPlan().toString()
    assert [r.reason for r in ops.file_verdicts(raw, lines).collect()] == ["inconsistent_measure"]


def test_clean_places_are_left_alone(spark):
    places = {"North": "North", "Fresh Produce": "Fresh Produce", "North\n": "North", "Fresh  Produce": "Fresh Produce",
              " north": "North", "NORTH": "North", "O'neil": "O'Neil", "A B": "A B", "\u00c9ast": "\u00c9ast", "": ""}
    rows = spark.createDataFrame([(p,) for p in places], "place string").select("place", clean_place(F.col("place")).alias("clean"))
    assert {r.place: r.clean for r in rows.collect()} == places
