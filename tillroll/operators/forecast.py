"""Weekly unit demand forecasting: leak-free lag features, the recursive
four-week moving-average baseline, holdout metrics and boosted trees.

A weekly series has one row per week (bounded by the calendar), so a whole
series fits in one row: the baseline recursion folds over the series as an
array with the ``aggregate`` higher-order function, entirely inside Catalyst,
and many series (one per category, say) are forecast in parallel, one group
per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.boosting import BoostedTrees

LAGS = [1, 2, 4, 8]
MIN_FEATURE_ROWS = 40
MAX_HOLDOUT = 12
HORIZON = 4

FEATURE_COLUMNS = ["lag_1", "lag_2", "lag_4", "lag_8", "rolling_4", "month", "week"]
FORECAST_ROW = "struct<week_end:date,kind:string,actual:double,prediction:double>"


def forecast_features(units: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lag features of the weekly unit series with a chronological holdout.

    Rows start at the 9th week of a series (the first 8 have no lag_8);
    lag_k is y k rows earlier, rolling_4 the mean of the 4 previous rows, so a
    week's own y never enters its features.  The last min(12, rows div 4)
    rows are the holdout.
    """
    keys = list(keys or [])
    w = Window.partitionBy(*keys).orderBy("week_end")
    y = F.col("units").cast("double")
    df = units.withColumn("y", y).withColumn("_i", F.row_number().over(w))
    for k in LAGS:
        df = df.withColumn(f"lag_{k}", F.lag("y", k).over(w))
    df = df.withColumn("rolling_4", F.avg("y").over(w.rowsBetween(-4, -1)))
    df = df.withColumn("month", F.month("week_end")).withColumn("week", F.weekofyear("week_end"))
    feats = df.where(F.col("_i") > max(LAGS))
    per_series = Window.partitionBy(*keys)
    feats = feats.withColumn("_n", F.count(F.lit(1)).over(per_series))
    feats = feats.withColumn("_h", F.least(F.lit(MAX_HOLDOUT), F.floor(F.col("_n") / 4)))
    feats = feats.withColumn("is_holdout", (F.col("_i") - max(LAGS)) > (F.col("_n") - F.col("_h")))
    return feats.select(*keys, "week_end", "y", "lag_1", "lag_2", "lag_4", "lag_8", "rolling_4",
                        "month", "week", "is_holdout")


def _mean(arr: str) -> str:
    return f"(aggregate({arr}, 0D, (a, v) -> a + v) / size({arr}))"


def baseline_forecast(units: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Recursive 4-week moving average over the holdout and 4 weeks ahead.

    Holdout: the history starts as the weeks before the first holdout week;
    each prediction is the mean of the last 4 history values and is then
    appended in place of the actual.  Future: the same from the whole series,
    for the 4 Sundays after the last week.  Series with fewer than 40 feature
    rows give no rows.
    """
    keys = list(keys or [])
    series = units.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("week_end"), F.col("units").cast("double").alias("y")))).alias("s"))
    n = F.size("s")
    h = F.least(F.lit(MAX_HOLDOUT), F.floor((n - max(LAGS)) / 4)).cast("int")
    series = series.where(n - max(LAGS) >= MIN_FEATURE_ROWS).select(
        *keys, "s", h.alias("h"))
    step = _mean("acc.w")
    holdout = F.expr(f"""
        aggregate(
          slice(s, size(s) - h + 1, h),
          named_struct('w', slice(transform(slice(s, 1, size(s) - h), x -> x.y), -4, 4),
                       'o', cast(array() as array<{FORECAST_ROW}>)),
          (acc, x) -> named_struct(
              'w', slice(concat(acc.w, array({step})), 2, 4),
              'o', concat(acc.o, array(named_struct('week_end', x.week_end, 'kind', 'holdout',
                                                    'actual', x.y, 'prediction', {step})))),
          acc -> acc.o)""")
    future = F.expr(f"""
        aggregate(
          sequence(1, {HORIZON}),
          named_struct('w', slice(transform(s, x -> x.y), -4, 4),
                       'o', cast(array() as array<{FORECAST_ROW}>)),
          (acc, k) -> named_struct(
              'w', slice(concat(acc.w, array({step})), 2, 4),
              'o', concat(acc.o, array(named_struct(
                  'week_end', date_add(element_at(s, -1).week_end, 7 * k), 'kind', 'future',
                  'actual', cast(null as double), 'prediction', {step})))),
          acc -> acc.o)""")
    rows = series.select(*keys, F.explode(F.concat(holdout, future)).alias("r"))
    return rows.select(*keys, "r.week_end", "r.kind", "r.actual", "r.prediction") \
        .orderBy(*keys, "kind", "week_end")


def errors(prediction: str, prefix: str = "") -> list[Column]:
    """MAE, RMSE and MAPE % of a prediction (MAPE over non-zero actuals, null when every actual is 0)."""
    err = F.col("actual") - F.col(prediction)
    return [F.avg(F.abs(err)).alias(f"{prefix}mae"), F.sqrt(F.avg(err * err)).alias(f"{prefix}rmse"),
            (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs("actual")))).alias(f"{prefix}mape_pct")]


def forecast_metrics(forecast: DataFrame, model: str = "baseline",
                     prediction: str = "prediction") -> DataFrame:
    """Errors over the holdout rows; no holdout rows give no row."""
    return forecast.where(F.col("kind") == "holdout").agg(
        F.count(F.lit(1)).cast("int").alias("holdout_weeks"), *errors(prediction)).where(F.col("holdout_weeks") > 0).select(F.lit(model).alias("model"), "*")


# --------------------------------------------------------------------------
# Boosted regression trees against the moving-average baseline.  A series is
# bounded by the calendar, so each is fitted and forecast in one task, and
# many series are forecast side by side.

# The trees are chosen only when their holdout MAE beats the baseline's by 2 %.
SELECTION_MARGIN = 0.98
BACKTEST_HISTORY = 47

FORECAST_COLUMNS = ("week_end date, kind string, actual double, baseline double, "
                    "boosted double, selected_model string")


def _features_of(history: list[float], week_end: dt.date) -> list[float]:
    """The feature vector of the week after ``history``: lags 1, 2, 4, 8,
    the mean of the last 4 values, month and ISO week of ``week_end``."""
    return [*(history[-lag] for lag in LAGS), sum(history[-4:]) / 4.0,
            float(week_end.month), float(week_end.isocalendar()[1])]


def _trees_of(weeks: list[dt.date], units: list[float]) -> BoostedTrees:
    rows = range(max(LAGS), len(units))
    return BoostedTrees([_features_of(units[:i], weeks[i]) for i in rows], [units[i] for i in rows])


def _ahead(predict: Callable[[list[float], dt.date], float], history: list[float], weeks: list[dt.date]) -> list[float]:
    """Predicts ``weeks`` one after another, each from the history extended by the predictions before it."""
    history = list(history)
    for week in weeks:
        history.append(predict(history, week))
    return history[len(history) - len(weeks):]


def _by_mean(history: list[float], week: dt.date) -> float:
    return sum(history[-4:]) / 4.0


def _by_trees(trees: BoostedTrees) -> Callable[[list[float], dt.date], float]:
    return lambda history, week: max(0.0, trees.predict(_features_of(history, week)))


def _weeks_after(week: dt.date, count: int) -> list[dt.date]:
    return [week + dt.timedelta(days=7 * k) for k in range(1, count + 1)]


def _forecast_series(weeks: list[dt.date], units: list[float], horizon: int) -> list[tuple]:
    features = len(units) - max(LAGS)
    if features < MIN_FEATURE_ROWS:
        return []
    known = len(units) - min(MAX_HOLDOUT, features // 4)
    held, actual = weeks[known:], units[known:]
    baseline = _ahead(_by_mean, units[:known], held)
    boosted = _ahead(_by_trees(_trees_of(weeks[:known], units[:known])), units[:known], held)
    errors = [sum(abs(a - p) for a, p in zip(actual, predicted)) for predicted in (boosted, baseline)]
    trees_win = errors[0] < SELECTION_MARGIN * errors[1]
    selected = "boosted_trees" if trees_win else "baseline"
    coming = _weeks_after(weeks[-1], horizon)
    later = _ahead(_by_trees(_trees_of(weeks, units)), units, coming) if trees_win else [None] * horizon
    return [(week, "holdout", a, b, t, selected) for week, a, b, t in zip(held, actual, baseline, boosted)] + [
        (week, "future", None, b, t, selected) for week, b, t in zip(coming, _ahead(_by_mean, units, coming), later)]


def _spread_over_tasks(table: DataFrame, keys: list[str]) -> DataFrame:
    """Series are small but take long, so their number decides on the tasks, not their size in bytes."""
    return table.repartition(2 * table.sparkSession.sparkContext.defaultParallelism, *keys) if keys else table


def demand_forecast(units: DataFrame, keys: list[str] | None = None, horizon: int = HORIZON) -> DataFrame:
    """Baseline and boosted-tree forecasts of weekly unit series over the
    chronological holdout and ``horizon`` weeks ahead, with the selected model.

    There is one series for each value of ``keys``, which no other series
    influences.  Series with fewer than 40 feature rows give no rows.
    """
    keys = list(keys or [])
    types = [units.schema[key] for key in keys]
    schema = ", ".join([*(f"`{t.name}` {t.dataType.simpleString()}" for t in types), FORECAST_COLUMNS])

    def forecast(series: pa.Table) -> pa.Table:
        ordered = series.sort_by("week_end")
        rows = _forecast_series(ordered["week_end"].to_pylist(), ordered["units"].cast(pa.float64()).to_pylist(), horizon)
        names = [column.split()[0] for column in FORECAST_COLUMNS.split(", ")]
        kinds = [pa.date32(), pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.string()]
        found = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(names), kinds)]
        own = [pa.array([series[key][0].as_py()] * len(rows), series[key].type) for key in keys]
        return pa.table([*own, *found], names=[*keys, *names])

    return _spread_over_tasks(units, keys).groupBy(*keys).applyInArrow(forecast, schema).orderBy(*keys, "kind", "week_end")


def forecast_backtest(units: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Errors of both models one to ``horizon`` weeks ahead, over every week of the series at which a forecast could have
    been made: with ``BACKTEST_HISTORY`` weeks before it and ``horizon`` weeks after it.

    Each such week is a task of its own, which gets the history up to that week only.
    """
    series = units.agg(F.array_sort(F.collect_list(F.struct("week_end", F.col("units").cast("double").alias("y")))).alias("s"))
    origins = series.where(F.size("s") > BACKTEST_HISTORY + horizon).select(
        "s", F.explode(F.sequence(F.lit(BACKTEST_HISTORY + 1), F.size("s") - horizon)).alias("known")).select(
        "known", F.slice("s", F.lit(1), F.col("known")).alias("history"),
        F.slice("s", F.col("known") + 1, F.lit(horizon)).alias("coming"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                weeks, known = [r["week_end"] for r in row["history"]], [r["y"] for r in row["history"]]
                coming = _weeks_after(weeks[-1], horizon)
                yield pa.RecordBatch.from_pydict({
                    "horizon": pa.array(range(1, horizon + 1), pa.int32()), "actual": [r["y"] for r in row["coming"]],
                    "baseline": _ahead(_by_mean, known, coming),
                    "boosted": _ahead(_by_trees(_trees_of(weeks, known)), known, coming)})

    predicted = _spread_over_tasks(origins, ["known"]).mapInArrow(
        predict, "horizon int, actual double, baseline double, boosted double")
    return predicted.groupBy("horizon").agg(
        F.count("*").alias("origins"), *errors("baseline", "baseline_"), *errors("boosted", "boosted_")).orderBy("horizon")


def _forecast_features_sql() -> str:
    from tillroll.operators.weekly import WEEKLY_UNITS_SQL
    return f"""
WITH u AS ({WEEKLY_UNITS_SQL}),
f AS (SELECT week_end, units::DOUBLE AS y, row_number() OVER w AS i,
             lag(units::DOUBLE, 1) OVER w AS lag_1, lag(units::DOUBLE, 2) OVER w AS lag_2,
             lag(units::DOUBLE, 4) OVER w AS lag_4, lag(units::DOUBLE, 8) OVER w AS lag_8,
             avg(units::DOUBLE) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_4
      FROM u WINDOW w AS (ORDER BY week_end)),
k AS (SELECT *, count(*) OVER () AS n FROM f WHERE i > {max(LAGS)})
SELECT week_end, y, lag_1, lag_2, lag_4, lag_8, rolling_4, month(week_end)::INT AS month,
       weekofyear(week_end)::INT AS week,
       (i - {max(LAGS)}) > n - least({MAX_HOLDOUT}, n // 4) AS is_holdout
FROM k ORDER BY week_end
"""


FORECAST_FEATURES_SQL = _forecast_features_sql()


def _baseline_forecast_sql() -> str:
    from tillroll.operators.weekly import WEEKLY_UNITS_SQL
    return f"""
WITH RECURSIVE u AS ({WEEKLY_UNITS_SQL}),
s AS (SELECT list(units::DOUBLE ORDER BY week_end) AS ys, list(week_end ORDER BY week_end) AS ws,
             count(*) AS n FROM u),
p AS (SELECT ys, ws, n, least({MAX_HOLDOUT}, (n - {max(LAGS)}) // 4) AS h FROM s
      WHERE n - {max(LAGS)} >= {MIN_FEATURE_ROWS}),
hold(step, w, pred) AS (
  SELECT 1, ys[n - h - 3:n - h], list_avg(ys[n - h - 3:n - h]) FROM p
  UNION ALL
  SELECT step + 1, list_append(w[2:4], pred), list_avg(list_append(w[2:4], pred))
  FROM hold, p WHERE step < h),
fut(step, w, pred) AS (
  SELECT 1, ys[n - 3:n], list_avg(ys[n - 3:n]) FROM p
  UNION ALL
  SELECT step + 1, list_append(w[2:4], pred), list_avg(list_append(w[2:4], pred))
  FROM fut WHERE step < {HORIZON})
SELECT ws[n - h + step] AS week_end, 'holdout' AS kind, ys[n - h + step] AS actual, pred AS prediction
FROM hold, p
UNION ALL
SELECT (ws[n] + 7 * step)::DATE, 'future', NULL::DOUBLE, pred FROM fut, p
ORDER BY kind, week_end
"""


BASELINE_FORECAST_SQL = _baseline_forecast_sql()

FORECAST_METRICS_SQL = f"""
SELECT 'baseline' AS model, count(*)::INT AS holdout_weeks, avg(abs(actual - prediction)) AS mae,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
       100.0 * avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape_pct
FROM ({BASELINE_FORECAST_SQL}) WHERE kind = 'holdout' HAVING count(*) > 0
"""


def _baseline_forecast_by_category_sql() -> str:
    from tillroll.sources.sales_view import SALES_DETAIL_SQL
    return f"""
WITH RECURSIVE s0 AS ({SALES_DETAIL_SQL}),
b AS (SELECT category, min(date) AS lo, max(date) AS hi FROM s0 GROUP BY category),
w AS (SELECT category, (date + (7 - isodow(date))::INT)::DATE AS week_end, sum(quantity) AS units
      FROM s0 GROUP BY 1, 2),
sp AS (SELECT category, g::DATE AS week_end
       FROM (SELECT category, min(week_end) AS a, max(week_end) AS z FROM w GROUP BY 1),
       generate_series(a, z, INTERVAL 7 DAY) t(g)),
u AS (SELECT sp.category, sp.week_end, coalesce(w.units, 0) AS units
      FROM sp LEFT JOIN w USING (category, week_end) JOIN b USING (category)
      WHERE sp.week_end - 6 >= b.lo AND sp.week_end <= b.hi),
s AS (SELECT category, list(units::DOUBLE ORDER BY week_end) AS ys, list(week_end ORDER BY week_end) AS ws,
             count(*) AS n FROM u GROUP BY category),
p AS (SELECT category, ys, ws, n, least({MAX_HOLDOUT}, (n - {max(LAGS)}) // 4) AS h FROM s
      WHERE n - {max(LAGS)} >= {MIN_FEATURE_ROWS}),
hold(category, step, w, pred) AS (
  SELECT category, 1, ys[n - h - 3:n - h], list_avg(ys[n - h - 3:n - h]) FROM p
  UNION ALL
  SELECT hold.category, step + 1, list_append(w[2:4], pred), list_avg(list_append(w[2:4], pred))
  FROM hold JOIN p ON hold.category = p.category WHERE step < p.h),
fut(category, step, w, pred) AS (
  SELECT category, 1, ys[n - 3:n], list_avg(ys[n - 3:n]) FROM p
  UNION ALL
  SELECT category, step + 1, list_append(w[2:4], pred), list_avg(list_append(w[2:4], pred))
  FROM fut WHERE step < {HORIZON})
SELECT p.category, ws[n - h + step] AS week_end, 'holdout' AS kind, ys[n - h + step] AS actual, pred AS prediction
FROM hold JOIN p ON hold.category = p.category
UNION ALL
SELECT p.category, (ws[n] + 7 * step)::DATE, 'future', NULL::DOUBLE, pred
FROM fut JOIN p ON fut.category = p.category
ORDER BY category, kind, week_end
"""


BASELINE_FORECAST_BY_CATEGORY_SQL = _baseline_forecast_by_category_sql()
