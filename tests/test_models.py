import datetime as dt
import json

from pyspark.sql import functions as F

from tillroll.operators import anomalies as anomaly_ops
from tillroll.operators import forecast as forecast_ops
from tillroll.operators import segments as segment_ops
from tillroll.operators import weekly as weekly_ops
from tillroll.plans import product_jobs as jobs
from tillroll.plans import report
from tillroll.sources.sales_view import sales_detail


def _daily_sales(spark, days, value, spikes=()):
    # An invented daily revenue series for one product and one region.
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), float(10_000 if i in spikes else value), "Widget", "North")
            for i in range(days)]
    return spark.createDataFrame(rows, "date date, revenue double, product_name string, region string")


def test_constant_series_has_no_anomaly(spark):
    stats = weekly_ops.trailing_stats(weekly_ops.weekly_revenue_by_entity(_daily_sales(spark, 365, 100)))
    assert weekly_ops.anomaly_candidates(stats).count() == 0
    assert anomaly_ops.sales_anomalies(stats).count() == 0


def test_hundredfold_week_is_a_high_spike(spark):
    sales = _daily_sales(spark, 700, 100, spikes=range(500, 507))
    stats = weekly_ops.trailing_stats(weekly_ops.weekly_revenue_by_entity(sales))
    cands = weekly_ops.anomaly_candidates(stats).collect()
    assert any(c.severity == "High" and c.direction == "spike" for c in cands)
    scored = anomaly_ops.sales_anomalies(stats).collect()
    assert scored and all(0 < r.anomaly_score < 0.5 for r in scored)
    keys = {(c.dimension, c.entity, c.week_end) for c in cands}
    assert all((r.dimension, r.entity, r.date) in keys for r in scored)


def test_isolation_scores_rank_outlier_first():
    import numpy as np
    values = np.concatenate([np.zeros(50), [25.0]])
    scores = anomaly_ops.isolation_scores(values)
    assert scores.argmax() == 50 and scores[50] > 0


def _units(spark, n, last=None):
    start = dt.date(2024, 1, 7)
    ys = list(range(n))
    if last is not None:
        ys[-1] = last
    return spark.createDataFrame([(start + dt.timedelta(days=7 * i), y) for i, y in enumerate(ys)],
                                 "week_end date, units bigint")


def test_features_do_not_leak_the_target(spark):
    a = forecast_ops.forecast_features(_units(spark, 60)).orderBy("week_end").collect()
    b = forecast_ops.forecast_features(_units(spark, 60, last=99999)).orderBy("week_end").collect()
    cols = forecast_ops.FEATURE_COLUMNS
    assert [getattr(a[-1], c) for c in cols] == [getattr(b[-1], c) for c in cols]
    assert sum(r.is_holdout for r in a) == min(12, len(a) // 4)


def test_baseline_matches_a_plain_recursion(spark):
    units = _units(spark, 60)
    got = forecast_ops.baseline_forecast(units).orderBy("kind", "week_end").collect()
    ys = [float(y) for y in range(60)]
    n_feat = 60 - 8
    h = min(12, n_feat // 4)
    history, expected = ys[:60 - h], []
    for _ in range(h):
        p = sum(history[-4:]) / 4
        expected.append(p)
        history.append(p)
    history = list(ys)
    for _ in range(4):
        p = sum(history[-4:]) / 4
        expected.append(p)
        history.append(p)
    holdout = [r.prediction for r in got if r.kind == "holdout"]
    future = [r.prediction for r in got if r.kind == "future"]
    assert holdout + future == expected


def test_too_few_weeks_give_no_forecast(spark):
    assert forecast_ops.baseline_forecast(_units(spark, 47)).count() == 0
    assert forecast_ops.baseline_forecast(_units(spark, 48)).count() > 0


def test_segmentation_needs_ten_customers(spark):
    rows = [(f"c{i}", 1 + i, 1 + i % 2, 10.0 * (i + 1)) for i in range(9)]
    rfm_df = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary double")
    evaluation, models = segment_ops.fit_candidates(segment_ops.rfm_features(rfm_df), n_init=2)
    assert evaluation.count() == 0 and not models


def test_clusters_are_nearest_means_and_never_empty(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    # Invented customers: five tight groups and one that is far away and small.
    middles = rng.normal(size=(5, 3)) * 3
    points = np.concatenate([middles[i % 5] + rng.normal(size=3) * 0.1 for i in range(400)] + [[40.0, 0, 0]] * 2).reshape(-1, 3)
    rows = [(f"c{i}", *map(float, p)) for i, p in enumerate(points)]
    features = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double")
    evaluation, models = segment_ops.fit_candidates(features, n_init=4)
    inertia = {r.k: r.inertia for r in evaluation.collect()}
    assert sorted(inertia) == sorted(models) == [2, 3, 4, 5, 6]
    for k, model in models.items():
        labels = np.array([r.cluster for r in model.transform(features).orderBy(F.expr("int(substr(customer_id, 2))")).collect()])
        means = np.array([points[labels == c].mean(0) for c in range(k)])
        distance = ((points[:, None] - means[None]) ** 2).sum(2)
        assert (distance[np.arange(len(points)), labels] <= distance.min(1) + 0.05).all()
        assert abs(inertia[k] - distance.min(1).sum()) <= 0.01 * inertia[k] + 0.1
    assert inertia[6] < 400 * 3 * 0.02


def test_an_empty_cluster_starts_again(spark):
    import numpy as np
    rows = [(f"c{i}", float(i % 4), 0.0, 0.0, i) for i in range(40)]
    features = spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, _hash long")
    away = np.array([[0.0, 0, 0], [900.0, 0, 0], [901.0, 0, 0], [902.0, 0, 0]])
    cost, centers = segment_ops._lloyd(features, {(4, 0): away})[4, 0]
    assert cost == 0 and sorted(centers[:, 0]) == [0, 1, 2, 3]


def test_demand_forecast_laws(spark, sf_small):
    out = jobs.demand_forecast(spark, sf_small).collect()
    assert {r.selected_model for r in out} in ({"baseline"}, {"boosted_trees"})
    hold = [r for r in out if r.kind == "holdout"]
    assert all(r.boosted >= 0 for r in hold)
    mae_b = sum(abs(r.actual - r.baseline) for r in hold) / len(hold)
    mae_t = sum(abs(r.actual - r.boosted) for r in hold) / len(hold)
    assert (out[0].selected_model == "boosted_trees") == (mae_t < 0.98 * mae_b)
    assert len([r for r in out if r.kind == "future"]) == 4


def _wavy_units(spark, weeks, keys=("a",), changed=None):
    # Invented weekly units with a yearly swing, which trees can learn and a moving average cannot.
    start = dt.date(2022, 1, 2)
    rows = [(key, start + dt.timedelta(days=7 * i), 9000 if (key, i) == changed else 100 * (k + 1) + 90 * (i % 8 < 4))
            for k, key in enumerate(keys) for i in range(weeks)]
    return spark.createDataFrame(rows, "category string, week_end date, units bigint")


def test_each_category_is_forecast_from_its_own_sales(spark):
    forecast = lambda units: {(r.category, r.kind, r.week_end): tuple(r)
                              for r in forecast_ops.demand_forecast(units, ["category"]).collect()}
    plain = forecast(_wavy_units(spark, 120, "abc"))
    other = forecast(_wavy_units(spark, 120, "abc", changed=("b", 100)))
    own = lambda rows, *keys: {k: v for k, v in rows.items() if k[0] in keys}
    assert own(plain, "a", "c") == own(other, "a", "c") and own(plain, "b") != own(other, "b")
    alone = forecast_ops.demand_forecast(_wavy_units(spark, 120).drop("category")).collect()
    assert sorted(map(tuple, alone)) == sorted(row[1:] for row in own(plain, "a").values())
    baseline = forecast_ops.baseline_forecast(_wavy_units(spark, 120, "abc"), ["category"]).collect()
    assert {(r.category, r.kind, r.week_end): (r.actual, r.prediction) for r in baseline} == {k: v[3:5] for k, v in plain.items()}
    assert {row[6] for row in own(plain, "a").values()} == {"boosted_trees"}
    assert len([k for k in own(plain, "a") if k[1] == "future"]) == 4
    assert forecast_ops.demand_forecast(_wavy_units(spark, 47), ["category"]).count() == 0
    longer = forecast_ops.demand_forecast(_wavy_units(spark, 120), ["category"], horizon=7)
    assert longer.where("kind = 'future' and boosted is not null").count() == 7


def test_backtest_knows_no_later_week(spark, monkeypatch):
    weeks = 60
    found = {r.horizon: r for r in forecast_ops.forecast_backtest(_wavy_units(spark, weeks)).collect()}
    units = [float(r.units) for r in _wavy_units(spark, weeks).orderBy("week_end").collect()]
    for horizon, row in found.items():
        errors = []
        for known in range(48, weeks - 3):
            history = units[:known]
            for _ in range(horizon):
                history.append(sum(history[-4:]) / 4)
            errors.append(abs(units[known + horizon - 1] - history[-1]))
        assert row.origins == len(errors) == 9
        assert abs(row.baseline_mae - sum(errors) / len(errors)) < 1e-9
        assert row.boosted_mae <= row.boosted_rmse
    assert sorted(found) == [1, 2, 3, 4]
    # Only the last origin's forecasts meet the last week, and only as their fourth week.
    changed = {r.horizon: r for r in forecast_ops.forecast_backtest(_wavy_units(spark, weeks, changed=("a", weeks - 1))).collect()}
    assert [changed[h] == found[h] for h in (1, 2, 3, 4)] == [True, True, True, False]
    assert forecast_ops.forecast_backtest(_wavy_units(spark, 51)).count() == 0
    assert forecast_ops.forecast_backtest(_wavy_units(spark, 52)).count() == 4


def test_boosted_trees_learn_steps_and_cope_with_ties():
    from tillroll.functions.boosting import BoostedTrees
    x = [[i, i % 2, 7] for i in range(80)]
    trees = BoostedTrees(x, [10.0 * (row[0] >= 40) + row[1] for row in x])
    assert abs(trees.predict([10, 1, 7]) - 1) < 0.3 and abs(trees.predict([70, 0, 7]) - 10) < 0.3
    assert BoostedTrees([[1, 1]] * 5, [2.0] * 5).predict([1, 1]) == 2.0


def test_report_has_a_row_for_each_anomaly(spark, sf_small, monkeypatch):
    found = spark.createDataFrame([("P1", 1.5), ("P2", None), ("P3", 2.0)], "entity string, anomaly_score double")
    forecast = spark.createDataFrame(
        [], "kind string, actual double, baseline double, boosted double, selected_model string")
    monkeypatch.setattr(report, "_anomalies", lambda sales: found)
    monkeypatch.setattr(report.anomaly_ops, "anomaly_summary", lambda anomalies: anomalies)
    monkeypatch.setattr(report.segment_ops, "fit_candidates", lambda features: (found, {}))
    monkeypatch.setattr(report.segment_ops, "_best_k", lambda evaluation: None)
    monkeypatch.setattr(report.forecast_ops, "demand_forecast", lambda weekly: forecast)
    rows = report.evaluation_report(spark, sf_small).where("section = 'anomalies'").collect()
    assert sorted((json.loads(r.content) for r in rows), key=lambda r: r["entity"]) == [r.asDict() for r in found.collect()]


def test_customer_features_are_worked_out_once(spark, sf_small):
    plan = segment_ops.customer_features(sales_detail(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "Exchange" not in plan
