"""Strict, audited ingestion of landed point-of-sale files.

Every landed file is one unit: it is cleaned and written whole, or rejected
whole and nothing of it is written.  The rules, in the order a rejection
names them:

1. ``blank_value``: a required text value is null or blank after stripping;
2. ``invalid_row``: a bad date, quantity, price, cost or discount;
3. ``conflicting_line_id``: one line key carries two different rows;
4. ``inconsistent_attributes``: an order, product, location or promotion key
   carries two values of one of its attributes;
5. ``inconsistent_measure``: a supplied revenue, cost or profit disagrees with
   the value derived from quantity, price, cost and discount.

Exact repeated rows (every column equal, before any cleaning) are removed
first and counted; they do not by themselves reject a file.

Spark design: the landed rows are reduced once to distinct rows per file (a
shuffle on all columns with map-side partial counting, so a row delivered a
thousand times is one row after the map side).  In the same pass their texts
are cleaned and parsed and judged by the rules on single rows (1, 2, 5), so no
later step handles landed text.  Rules 3 and 4 are one aggregation each, keyed by
(file, key), and the per-file verdict is an aggregation keyed by file.  Nothing is collected to the driver and no file is ever processed by a
single task as a whole unless it is a single key of an aggregation with
partial aggregation in front of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_place, is_blank, strip_ws
from tillroll.sources.tables import REQUIRED_LINE_COLUMNS, SUPPLIED_MEASURES

LANDED_COLUMNS = ["file_name"] + REQUIRED_LINE_COLUMNS + SUPPLIED_MEASURES
# Required text values that may not be null or blank, in contract order.
REQUIRED_TEXT = [
    "line_id", "transaction_id", "customer_id", "product_id", "product_name", "brand",
    "category", "location_id", "store", "city", "state", "region", "promotion_id",
    "campaign", "source",
]
NUMERIC_INPUTS = ["quantity", "unit_price", "unit_cost", "discount"]
PLACE_COLUMNS = ["region", "state", "city", "category"]
# Functional dependencies a file must satisfy: key -> attributes.
DEPENDENCIES = {
    "transaction_id": ["date", "customer_id", "location_id"],
    "product_id": ["product_name", "brand", "category"],
    "location_id": ["store", "city", "state", "region"],
    "promotion_id": ["campaign"],
}
# Rejection reasons, in the order they are checked.
REASONS = ["blank_value", "invalid_row", "conflicting_line_id", "inconsistent_attributes",
           "inconsistent_measure"]

# A plain decimal number: optional sign, digits with an optional point, an
# optional exponent.  Thousands separators, words and percent signs fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Supplied measures may differ from derived ones by one paisa plus a relative
# float tolerance.
MEASURE_ABS_TOLERANCE = 0.011
MEASURE_REL_TOLERANCE = 0.00001

CLEAN_COLUMNS = [
    "file_name", "line_id", "transaction_id", "date", "customer_id", "product_id",
    "product_name", "brand", "category", "location_id", "store", "city", "state", "region",
    "promotion_id", "campaign", "quantity", "unit_price", "unit_cost", "discount", "source",
    "revenue", "cost", "profit",
]


# --------------------------------------------------------------------------
# Column expressions


def plain_number(c: Column) -> Column:
    """The stripped text when it is a plain decimal number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s)


def parse_number(c: Column) -> Column:
    """The value as double when it is a plain decimal number (surrounding
    white space ignored), else null.  Infinity can still result from an
    exponent overflow; callers check finiteness."""
    return plain_number(c).try_cast("double")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_date(c: Column) -> Column:
    """Strict YYYY-MM-DD naming a real calendar day, else null."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def row_is_valid(df: DataFrame) -> Column:
    """True when the row passes every row rule on date and numerics."""
    return _is_valid(parse_date(F.col("date")), *(parse_number(F.col(c)) for c in NUMERIC_INPUTS))


def _is_valid(date: Column, q: Column, p: Column, uc: Column, d: Column) -> Column:
    ok = (
        date.isNotNull()
        & is_finite(q) & (q > 0) & (q == F.floor(q))
        & is_finite(p) & (p >= 0)
        & is_finite(uc) & (uc >= 0)
        & is_finite(d) & (d >= 0) & (d <= 1)
    )
    return F.coalesce(ok, F.lit(False))


def derived_measures(quantity: Column, unit_price: Column, unit_cost: Column,
                     discount: Column) -> dict[str, Column]:
    """revenue = round half-even(q x price x (1 - discount), 2), cost = round
    half-even(q x unit cost, 2), profit = revenue - cost, all in decimals."""
    q = quantity.cast("decimal(10,0)")
    revenue = F.bround(q * unit_price * (F.lit(1).cast("decimal(1,0)") - discount), 2) \
        .cast("decimal(16,2)")
    cost = F.bround(q * unit_cost, 2).cast("decimal(16,2)")
    return {"revenue": revenue, "cost": cost, "profit": (revenue - cost).cast("decimal(16,2)")}


def typed_inputs(df: DataFrame) -> DataFrame:
    """Add typed quantity, prices and discount (``_q``, ``_p``, ``_uc``,
    ``_d``) parsed from the landed text, null where the text is invalid, and
    each as the double that the row rules judge (``_x_`` and its name)."""
    plain = df.withColumns({f"_n_{c}": plain_number(F.col(c)) for c in NUMERIC_INPUTS})
    numbers = plain.withColumns({f"_x_{c}": F.col(f"_n_{c}").try_cast("double") for c in NUMERIC_INPUTS})
    return numbers.withColumns({
        "_q": F.col("_x_quantity").try_cast("int"),
        "_p": F.col("_n_unit_price").try_cast("decimal(14,2)"),
        "_uc": F.col("_n_unit_cost").try_cast("decimal(14,2)"),
        "_d": F.col("_n_discount").try_cast("decimal(5,4)"),
    }).drop(*(f"_n_{c}" for c in NUMERIC_INPUTS))


# --------------------------------------------------------------------------
# Row reductions


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct landed row (all columns compared, nulls equal to
    nulls, text exact) with ``copies`` = how often it landed."""
    return raw.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of identical rows within a file that landed more than once."""
    return distinct_lines(raw).where(F.col("copies") > 1).select(
        "file_name", "line_id", F.col("copies").cast("bigint").alias("copies"),
        (F.col("copies") - 1).cast("bigint").alias("removed"))


def cleaned_text(df: DataFrame) -> DataFrame:
    """Strip every text column; collapse and title-case places and category;
    lower-case the source.  Date, numerics and file name are left as landed."""
    changes = {c: strip_ws(F.col(c)) for c in REQUIRED_TEXT}
    changes.update({c: clean_place(F.col(c)) for c in PLACE_COLUMNS})
    changes["source"] = F.lower(strip_ws(F.col("source")))
    return df.withColumns(changes)


def blank_required_values(raw: DataFrame) -> DataFrame:
    """(file, raw line id, column) for every distinct row whose required text
    value is null or blank."""
    rows = distinct_lines(raw)
    flags = F.array(*[F.when(is_blank(F.col(c)), F.lit(c)) for c in REQUIRED_TEXT])
    return rows.select("file_name", "line_id", F.explode(F.array_compact(flags)).alias("column_name"))


def invalid_lines(raw: DataFrame) -> DataFrame:
    """Distinct rows breaking a row rule, with their raw values."""
    rows = distinct_lines(raw)
    return rows.where(~row_is_valid(rows)).select(
        "file_name", "line_id", "date", "quantity", "unit_price", "unit_cost", "discount")


def conflicting_line_ids(raw: DataFrame) -> DataFrame:
    """(file, stripped line id) held by two or more distinct rows."""
    return _conflicting_line_ids_of(distinct_lines(raw)).select(
        "file_name", "line_id", F.col("rows").cast("bigint"))


def dependency_violations(raw: DataFrame) -> DataFrame:
    """(file, key column, key value, attribute) with more than one distinct
    non-null attribute value after cleaning."""
    return _dependency_violations_of(distinct_lines(raw)).withColumn(
        "distinct_values", F.col("distinct_values").cast("bigint"))


def _is_wrong(supplied: Column, derived: Column) -> Column:
    """True when a supplied measure is missing, unparsable or off by more than the tolerance."""
    value, derived = parse_number(supplied), derived.cast("double")
    close = F.abs(value - derived) <= F.lit(MEASURE_ABS_TOLERANCE) + F.lit(MEASURE_REL_TOLERANCE) * F.abs(derived)
    return ~F.coalesce(is_finite(value) & close, F.lit(False))


def _measure_mismatch_rows(rows: DataFrame) -> DataFrame:
    """(file, raw line id, measure, supplied, derived) over distinct rows."""
    supplied_files = rows.groupBy("file_name").agg(
        *[F.max(F.col(m).isNotNull()).alias(f"_has_{m}") for m in SUPPLIED_MEASURES])
    valid = typed_inputs(rows.where(row_is_valid(rows)))
    derived = derived_measures(F.col("_q"), F.col("_p"), F.col("_uc"), F.col("_d"))
    judged = valid.join(supplied_files, "file_name").withColumns(
        {f"_der_{m}": derived[m] for m in SUPPLIED_MEASURES})
    stacked = judged.select(
        "file_name", "line_id",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("supplied"),
                     F.col(f"_der_{m}").alias("derived"), F.col(f"_has_{m}").alias("judged"))
            for m in SUPPLIED_MEASURES])).alias("m"))
    return stacked.where(F.col("m.judged") & _is_wrong(F.col("m.supplied"), F.col("m.derived"))).select(
        "file_name", "line_id", F.col("m.measure").alias("measure"),
        F.col("m.supplied").alias("supplied"), F.col("m.derived").alias("derived"))


def measure_mismatches(raw: DataFrame) -> DataFrame:
    """Supplied measures that are missing, unparsable or off by more than the
    tolerance, in files that supply that measure, over valid rows only."""
    return _measure_mismatch_rows(distinct_lines(raw))


# --------------------------------------------------------------------------
# Per-file verdicts and the cleaned snapshot


def judged_lines(raw: DataFrame) -> DataFrame:
    """The distinct landed rows as cleaned, typed lines with derived measures, ``copies``, and what the rules on single
    rows find: ``blank_value``, ``invalid_row`` and, by measure, whether one is supplied (``has_``) and ``wrong_``."""
    lines = typed_inputs(cleaned_text(distinct_lines(raw))).withColumn("_date", parse_date(F.col("date")))
    lines = lines.withColumn("invalid_row", ~_is_valid(F.col("_date"), *(F.col(f"_x_{c}") for c in NUMERIC_INPUTS)))
    blank = reduce(lambda a, b: a | b, [F.col(c).isNull() | (F.col(c) == "") for c in REQUIRED_TEXT])
    derived = derived_measures(F.when(~F.col("invalid_row"), F.col("_q")), F.col("_p"), F.col("_uc"), F.col("_d"))
    values = {"date": F.col("_date"), "quantity": F.col("_q"), "unit_price": F.col("_p"),
              "unit_cost": F.col("_uc"), "discount": F.col("_d")} | derived
    return lines.select(
        *[values.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], "copies", blank.alias("blank_value"), "invalid_row",
        *[F.col(m).isNotNull().alias(f"has_{m}") for m in SUPPLIED_MEASURES],
        *[_is_wrong(F.col(m), derived[m]).alias(f"wrong_{m}") for m in SUPPLIED_MEASURES])


def settled_lines(raw: DataFrame) -> DataFrame:
    """The judged lines, written once below the shared checkpoint folder: the
    verdicts and the snapshot read this table instead of cleaning the landed
    rows again, and the written copy survives the loss of an executor."""
    from tillroll.session import checkpoint_root
    checkpoint_root(raw.sparkSession)
    return judged_lines(raw).checkpoint(eager=True)


def file_verdicts(raw: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per landed file: input and distinct row counts, and the first
    failing rule (null when the file is accepted).  ``lines`` may be the
    already judged lines of ``raw``."""
    if lines is None:
        lines = judged_lines(raw)
    wrong = reduce(lambda a, b: a | b, [F.max(f"has_{m}") & F.max(f"wrong_{m}") for m in SUPPLIED_MEASURES])
    per_file = lines.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.max("blank_value").alias("blank_value"),
        F.max("invalid_row").alias("invalid_row"),
        wrong.alias("inconsistent_measure"),
    )
    flagged = [
        _conflicting_line_ids_of(lines).select("file_name").distinct()
        .withColumn("conflicting_line_id", F.lit(True)),
        _inconsistent_files(lines).withColumn("inconsistent_attributes", F.lit(True)),
    ]
    verdicts = reduce(lambda a, b: a.join(b, "file_name", "left"), flagged, per_file)
    reason = reduce(
        lambda acc, r: acc.when(F.coalesce(F.col(r), F.lit(False)), F.lit(r)),
        REASONS[1:], F.when(F.coalesce(F.col(REASONS[0]), F.lit(False)), F.lit(REASONS[0])),
    )
    return verdicts.select("file_name", "input_rows", "distinct_rows", reason.alias("reason"))


def settled_verdicts(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """The verdicts, a row per file, stored: otherwise every reader of the
    accepted lines would judge all files again."""
    from tillroll.session import checkpoint_root
    checkpoint_root(raw.sparkSession)
    return file_verdicts(raw, lines).checkpoint()


def _conflicting_line_ids_of(rows: DataFrame) -> DataFrame:
    lid = strip_ws(F.col("line_id"))
    return rows.where(lid.isNotNull()).groupBy("file_name", lid.alias("line_id")).agg(
        F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _inconsistent_files(lines: DataFrame) -> DataFrame:
    """Files in which a key has more than one set of attributes.  A missing attribute counts as a value of its own here;
    files with one are rejected before this rule."""
    widest = max(len(attributes) for attributes in DEPENDENCIES.values())
    missing = F.lit(None).cast("string")
    keys = [x for key, attributes in DEPENDENCIES.items() for x in (
        F.lit(key), F.col(key), *(F.col(a).cast("string") for a in attributes), *[missing] * (widest - len(attributes)))]
    stacked = lines.select("file_name", F.stack(F.lit(len(DEPENDENCIES)), *keys).alias(
        "key_column", "key_value", *(f"attribute_{i}" for i in range(widest))))
    return stacked.distinct().groupBy("file_name", "key_column", "key_value").count().where("count > 1") \
        .select("file_name").distinct()


def _dependency_violations_of(rows: DataFrame) -> DataFrame:
    """All eleven (key, attribute) pairs are unpivoted into one long table so
    a single aggregation checks every dependency; map-side partial
    aggregation pre-reduces a hot key before the shuffle."""
    clean = cleaned_text(rows)
    pairs = [(k, a) for k, attrs in DEPENDENCIES.items() for a in attrs]
    stacked = clean.select("file_name", F.stack(
        F.lit(len(pairs)),
        *[x for k, a in pairs for x in (F.lit(k), F.col(k), F.lit(a), F.col(a))],
    ).alias("key_column", "key_value", "attribute", "value"))
    return stacked.where(F.col("key_value").isNotNull() & F.col("value").isNotNull()) \
        .groupBy("file_name", "key_column", "key_value", "attribute") \
        .agg(F.count_distinct("value").alias("distinct_values")) \
        .where(F.col("distinct_values") > 1)


def accepted_lines(raw: DataFrame, verdicts: DataFrame | None = None,
                   lines: DataFrame | None = None) -> DataFrame:
    """The cleaned snapshot: one row per distinct row of every accepted file."""
    if lines is None:
        lines = settled_lines(raw)
    if verdicts is None:
        verdicts = settled_verdicts(raw, lines)
    accepted = verdicts.where(F.col("reason").isNull()).select("file_name")
    return lines.join(accepted, "file_name", "left_semi").select(*CLEAN_COLUMNS)


def ingest_audit(raw: DataFrame, lines: DataFrame | None = None, verdicts: DataFrame | None = None,
                 snapshot: DataFrame | None = None) -> DataFrame:
    """One audit record per landed file.  Verdicts and snapshot are worked out
    here unless they are at hand."""
    if lines is None:
        lines = settled_lines(raw)
    if verdicts is None:
        verdicts = settled_verdicts(raw, lines)
    if snapshot is None:
        snapshot = accepted_lines(raw, verdicts, lines)
    sources = snapshot.groupBy("file_name").agg(
        F.array_sort(F.collect_set("source")).alias("_sources"))
    accepted = F.col("reason").isNull()
    return verdicts.join(sources, "file_name", "left").select(
        "file_name", "input_rows",
        F.when(accepted, F.col("distinct_rows")).otherwise(F.lit(0)).cast("bigint").alias("output_rows"),
        (F.col("input_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_duplicates_removed"),
        F.lit(0).cast("bigint").alias("rejected_rows"),
        accepted.alias("accepted"),
        "reason",
        F.when(accepted, F.coalesce(F.col("_sources"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("sources"),
    )


# --------------------------------------------------------------------------
# Order headers


HEADER_COLUMNS = ["date", "customer_id", "location_id", "store", "city", "state", "region"]


def harmonise_order_headers(raw: DataFrame) -> DataFrame:
    """Give every line of an order the header values of the order's first
    line (smallest line id in byte order, nulls last).

    The first line is found by an aggregation keyed by order (``min_by``
    with partial aggregation), and joined back with a null-safe equi-join,
    so a null order id is its own group and no order is sorted as a whole.
    """
    first = raw.groupBy("transaction_id").agg(
        F.min_by(F.struct(*HEADER_COLUMNS),
                 F.struct(F.col("line_id").isNull(), F.col("line_id"))).alias("_h"))
    first = first.select(F.col("transaction_id").alias("_t"), "_h")
    joined = raw.join(first, raw["transaction_id"].eqNullSafe(first["_t"]))
    return joined.select("file_name", "line_id", "transaction_id",
                         *[F.col(f"_h.{c}").alias(c) for c in HEADER_COLUMNS])


# --------------------------------------------------------------------------
# The same rules as SQL statements over the landed table ``pos_lines``, for
# checking the DataFrame plans with another engine.

# White space as Python's str.strip() understands it, in RE2 syntax.
_SQL_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_blank(x: str) -> str:
    return f"({x} IS NULL OR {_sql_strip(x)} = '')"


def _sql_title(x: str) -> str:
    return (f"CASE WHEN {x} = '' THEN '' ELSE list_aggr(list_transform(range(1, length({x}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_full_match(substr({x}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), 'string_agg', '') END")


def _sql_place(x: str) -> str:
    collapsed = f"regexp_replace({_sql_strip(x)}, '{_SQL_WS}+', ' ', 'g')"
    return _sql_title(collapsed)


def _sql_number(x: str) -> str:
    s = _sql_strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{PLAIN_NUMBER[1:-1]}') THEN TRY_CAST({s} AS DOUBLE) END"


def _sql_money(x: str, t: str) -> str:
    s = _sql_strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '{PLAIN_NUMBER[1:-1]}') "
            f"THEN coalesce(TRY_CAST({s} AS {t}), TRY_CAST(TRY_CAST({s} AS DOUBLE) AS {t})) END")


def _sql_finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


_SQL_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END")

_SQL_VALID = f"""coalesce(({_SQL_DATE}) IS NOT NULL
  AND {_sql_finite(_sql_number('quantity'))} AND {_sql_number('quantity')} > 0
  AND {_sql_number('quantity')} = floor({_sql_number('quantity')})
  AND {_sql_finite(_sql_number('unit_price'))} AND {_sql_number('unit_price')} >= 0
  AND {_sql_finite(_sql_number('unit_cost'))} AND {_sql_number('unit_cost')} >= 0
  AND {_sql_finite(_sql_number('discount'))} AND {_sql_number('discount')} BETWEEN 0 AND 1, false)"""

_SQL_COLS = ", ".join(LANDED_COLUMNS)
_SQL_DISTINCT = f"d AS (SELECT {_SQL_COLS}, count(*) AS copies FROM pos_lines GROUP BY ALL)"

EXACT_DUPLICATE_LINES_SQL = f"""
WITH {_SQL_DISTINCT}
SELECT file_name, line_id, copies::BIGINT AS copies, (copies - 1)::BIGINT AS removed FROM d WHERE copies > 1
"""

BLANK_REQUIRED_VALUES_SQL = f"""
WITH {_SQL_DISTINCT}
""" + "\nUNION ALL\n".join(
    f"SELECT file_name, line_id, '{c}' AS column_name FROM d WHERE {_sql_blank(c)}"
    for c in REQUIRED_TEXT)

INVALID_LINES_SQL = f"""
WITH {_SQL_DISTINCT}
SELECT file_name, line_id, date, quantity, unit_price, unit_cost, discount FROM d WHERE NOT {_SQL_VALID}
"""

CONFLICTING_LINE_IDS_SQL = f"""
WITH {_SQL_DISTINCT}
SELECT file_name, {_sql_strip('line_id')} AS line_id, count(*)::BIGINT AS rows FROM d
WHERE line_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

_SQL_CLEAN_TEXT = ", ".join(
    [f"{_sql_place(c)} AS {c}" if c in PLACE_COLUMNS
     else f"lower({_sql_strip(c)}) AS {c}" if c == "source"
     else f"{_sql_strip(c)} AS {c}" for c in REQUIRED_TEXT])
_SQL_CLEAN = f"c AS (SELECT file_name, date, quantity, unit_price, unit_cost, discount, revenue, cost, profit, copies, {_SQL_CLEAN_TEXT} FROM d)"

DEPENDENCY_VIOLATIONS_SQL = f"""
WITH {_SQL_DISTINCT}, {_SQL_CLEAN},
l AS (""" + "\nUNION ALL\n".join(
    f"SELECT file_name, '{k}' AS key_column, {k} AS key_value, '{a}' AS attribute, {a} AS value FROM c"
    for k, attrs in DEPENDENCIES.items() for a in attrs) + """)
SELECT file_name, key_column, key_value, attribute, count(DISTINCT value)::BIGINT AS distinct_values
FROM l WHERE key_value IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

_SQL_DERIVED = f"""
  round_even(CAST({_sql_number('quantity')} AS DECIMAL(10,0)) * {_sql_money('unit_price', 'DECIMAL(14,2)')}
             * (1 - {_sql_money('discount', 'DECIMAL(5,4)')}), 2)::DECIMAL(16,2) AS der_revenue,
  round_even(CAST({_sql_number('quantity')} AS DECIMAL(10,0)) * {_sql_money('unit_cost', 'DECIMAL(14,2)')}, 2)::DECIMAL(16,2)
    AS der_cost"""

MEASURE_MISMATCHES_SQL = f"""
WITH {_SQL_DISTINCT},
f AS (SELECT file_name, bool_or(revenue IS NOT NULL) AS has_revenue, bool_or(cost IS NOT NULL) AS has_cost,
             bool_or(profit IS NOT NULL) AS has_profit FROM d GROUP BY file_name),
v AS (SELECT d.*, f.has_revenue, f.has_cost, f.has_profit, {_SQL_DERIVED}
      FROM d JOIN f USING (file_name) WHERE {_SQL_VALID}),
m AS (SELECT file_name, line_id, 'revenue' AS measure, revenue AS supplied, der_revenue AS derived, has_revenue AS judged FROM v
      UNION ALL SELECT file_name, line_id, 'cost', cost, der_cost, has_cost FROM v
      UNION ALL SELECT file_name, line_id, 'profit', profit, (der_revenue - der_cost)::DECIMAL(16,2), has_profit FROM v)
SELECT file_name, line_id, measure, supplied, derived FROM m
WHERE judged AND NOT coalesce({_sql_finite(_sql_number('supplied'))}
  AND abs({_sql_number('supplied')} - derived::DOUBLE) <= {MEASURE_ABS_TOLERANCE} + {MEASURE_REL_TOLERANCE} * abs(derived::DOUBLE), false)
"""

_SQL_VERDICTS = f"""
bad AS (
  SELECT file_name, 1 AS rule FROM ({BLANK_REQUIRED_VALUES_SQL})
  UNION ALL SELECT file_name, 2 FROM ({INVALID_LINES_SQL})
  UNION ALL SELECT file_name, 3 FROM ({CONFLICTING_LINE_IDS_SQL})
  UNION ALL SELECT file_name, 4 FROM ({DEPENDENCY_VIOLATIONS_SQL})
  UNION ALL SELECT file_name, 5 FROM ({MEASURE_MISMATCHES_SQL})),
first_bad AS (SELECT file_name, min(rule) AS rule FROM bad GROUP BY file_name),
files AS (SELECT file_name, count(*) AS input_rows, count(DISTINCT ({_SQL_COLS})) AS distinct_rows
          FROM pos_lines GROUP BY file_name)"""

INGEST_POS_FILES_SQL = f"""
WITH {_SQL_VERDICTS}, {_SQL_DISTINCT}, {_SQL_CLEAN},
t AS (SELECT c.*, {_SQL_DERIVED} FROM c WHERE file_name NOT IN (SELECT file_name FROM first_bad))
SELECT file_name, line_id, transaction_id, ({_SQL_DATE}) AS date, customer_id, product_id, product_name, brand,
       category, location_id, store, city, state, region, promotion_id, campaign,
       TRY_CAST({_sql_number('quantity')} AS INTEGER) AS quantity,
       {_sql_money('unit_price', 'DECIMAL(14,2)')} AS unit_price, {_sql_money('unit_cost', 'DECIMAL(14,2)')} AS unit_cost,
       {_sql_money('discount', 'DECIMAL(5,4)')} AS discount, source,
       der_revenue AS revenue, der_cost AS cost, (der_revenue - der_cost)::DECIMAL(16,2) AS profit
FROM t
"""

DAILY_SALES_SQL = f"""
SELECT date, region, category, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(26,2) AS revenue,
       sum(cost)::DECIMAL(26,2) AS cost, sum(profit)::DECIMAL(26,2) AS profit
FROM ({INGEST_POS_FILES_SQL}) GROUP BY ALL
"""

INGEST_AUDIT_SQL = f"""
WITH {_SQL_VERDICTS},
ok AS ({INGEST_POS_FILES_SQL}),
src AS (SELECT file_name, list_sort(list_distinct(list(source))) AS sources FROM ok GROUP BY file_name)
SELECT files.file_name, files.input_rows::BIGINT AS input_rows,
       (CASE WHEN first_bad.rule IS NULL THEN files.distinct_rows ELSE 0 END)::BIGINT AS output_rows,
       (files.input_rows - files.distinct_rows)::BIGINT AS exact_duplicates_removed, 0::BIGINT AS rejected_rows,
       first_bad.rule IS NULL AS accepted,
       ['blank_value', 'invalid_row', 'conflicting_line_id', 'inconsistent_attributes', 'inconsistent_measure'][first_bad.rule]
         AS reason,
       CASE WHEN first_bad.rule IS NULL THEN coalesce(src.sources, []) ELSE [] END AS sources
FROM files LEFT JOIN first_bad USING (file_name) LEFT JOIN src USING (file_name)
"""

HARMONISE_ORDER_HEADERS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM pos_lines),
f AS (SELECT DISTINCT ON (transaction_id) transaction_id, date, customer_id, location_id, store, city, state, region
      FROM r ORDER BY transaction_id, line_id NULLS LAST, rid)
SELECT r.file_name, r.line_id, r.transaction_id, f.date, f.customer_id, f.location_id, f.store, f.city, f.state, f.region
FROM r JOIN f ON r.transaction_id IS NOT DISTINCT FROM f.transaction_id
"""
