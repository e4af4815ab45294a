"""Window features, preparation steps and models on small series with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from tests.conftest import data_dir
from tillcast.operators import  preparation, series, statistical
from tillcast.plans import forecasting


def one_series(spark, values, region="R", category="C", start=dt.date(2020, 1, 1)):
    rows = [(region, category, start + dt.timedelta(days=i), None if v is None else float(v), 1, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region string, category string, date date, daily_revenue double, daily_quantity bigint, nr_orders bigint")


def test_window_features_on_one_to_eight(spark):
    s = one_series(spark, range(1, 9))
    fm = series.feature_matrix(s).orderBy("date").collect()
    last = fm[-1]
    assert last["daily_revenue_lag_7"] == 1.0
    assert last["daily_revenue_ma_7"] == 5.0
    assert abs(last["daily_revenue_std_7"] - 2.160247) < 1e-6
    assert last["daily_revenue_roc_7"] == 7.0
    assert [r["daily_revenue_ma_7"] for r in fm[:6]] == [0.0] * 6
    ref = pd.Series(np.arange(1.0, 9.0))
    for r, e7, e30 in zip(fm, ref.ewm(span=7).mean(), ref.ewm(span=30).mean()):
        assert abs(r["daily_revenue_ewma_7"] - e7) < 1e-12 and abs(r["daily_revenue_ewma_30"] - e30) < 1e-12


def test_ewma_example_and_long_history(spark):
    got = [r[0] for r in series.with_ewma(one_series(spark, [10, 20, 30]), "daily_revenue").orderBy("date").select("daily_revenue_ewma_7").collect()]
    assert np.allclose(got, [10, 15.714286, 21.891892], atol=1e-6)
    rng = np.random.default_rng(3)
    values = rng.normal(100, 20, 1500)
    s = one_series(spark, values)
    out = series.with_ewma(s, "daily_revenue").orderBy("date").toPandas()
    ref = pd.Series(values)
    assert np.allclose(out["daily_revenue_ewma_7"], ref.ewm(span=7).mean(), rtol=1e-12)
    assert np.allclose(out["daily_revenue_ewma_30"], ref.ewm(span=30).mean(), rtol=1e-12)


def long_frame(spark, values):
    rows = [("R", "C", "f", dt.date(2020, 1, 1) + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region string, category string, feature string, date date, value double")


def test_interpolate_impute_clip(spark):
    lf = long_frame(spark, [None, 2.0, None, None, 8.0, None])
    assert [r["value"] for r in preparation.interpolate_linear(lf).orderBy("date").collect()] == [2, 2, 4, 6, 8, 8]
    med = [r["value"] for r in preparation.impute_median(long_frame(spark, [None, 1.0, 3.0, None, 10.0, 4.0])).orderBy("date").collect()]
    assert med == [3.5, 1, 3, 3.5, 10, 4]
    clipped = [r["value"] for r in preparation.clip_outliers_iqr(long_frame(spark, [1, 2, 3, 4, 100.0])).orderBy("date").collect()]
    assert clipped == [1, 2, 3, 4, 10]
    empty = [r["value"] for r in preparation.impute_median(long_frame(spark, [None, None])).collect()]
    assert empty == [0.0, 0.0]


def test_splits_and_folds(spark):
    split = preparation.chronological_split(one_series(spark, range(11))).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 8, "test": 3}
    folds = preparation.expanding_cv_folds(one_series(spark, range(10))).where("role = 'test'").collect()
    pos = {}
    for r in folds:
        pos.setdefault(r["fold"], []).append((r["date"] - dt.date(2020, 1, 1)).days)
    assert {k: sorted(v) for k, v in pos.items()} == {0: [4, 5], 1: [6, 7], 2: [8, 9]}
    assert preparation.expanding_cv_folds(one_series(spark, range(3))).count() == 0


def test_statistical_models_recover_known_series():
    rng = np.random.default_rng(5)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert statistical.adf_test(noise)["is_stationary"] is True
    assert statistical.adf_test(walk)["is_stationary"] is False
    assert statistical.adf_test(np.ones(50))["status"] == "constant_series"
    assert statistical.adf_test(np.arange(3.0))["status"] == "short_series"
    line = 5.0 + 2.0 * np.arange(100)
    holt = statistical.holt_fit(line)
    assert holt["status"] == "ok" and holt["test_r2"] > 0.999
    ar = np.zeros(600)
    for t in range(1, 600):
        ar[t] = 0.7 * ar[t - 1] + rng.normal()
    order = statistical.search_order(ar)
    assert order["status"] == "ok" and order["d"] == 0
    bt = statistical.backtest(line + rng.normal(scale=0.5, size=100))
    assert bt["status"] == "ok" and bt["test_r2"] > 0.9


def test_ewma_keeps_the_place_of_missing_days(spark):
    def means(values):
        out = series.with_ewma(one_series(spark, values), "daily_revenue").orderBy("date").collect()
        return [r["daily_revenue_ewma_7"] for r in out]

    middle = means([10.0, None, 30.0])
    assert middle[:2] == [10.0, 10.0] and abs(middle[2] - 22.8) < 1e-12
    assert means([None, 4.0]) == [None, 4.0]


def test_forecasts_of_every_level(spark):
    rows = forecasting.level_forecasts(spark, data_dir("sf0.001")).toPandas()
    found = rows.groupby(["level", "region", "category", "metric"], dropna=False)
    assert set(rows["level"]) == {"all", "region", "category"} and set(rows["metric"]) == set(series.METRICS)
    assert (found["date"].nunique() == 30).all() and (found.size() == 30).all()
    assert (found["forecast"].nunique() == 1).all() and (rows["rf_forecast"] == rows["gb_forecast"]).all()
