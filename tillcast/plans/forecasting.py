"""Forecasting jobs over a folder of warehouse tables.

The daily cube is built from the star join; the region-category series, features,
preparation steps, models and forecasts follow.  ``<query>(spark, tables_dir)`` returns
one step; ``run_revenue_forecast`` is the whole job, writing its side tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.operators import models, preparation, series, stationarity, statistical, stored_models
from tillcast.session import checkpoint_root, group_partitions, scratch_path
from tillcast.sources.warehouse import Warehouse
from tillcast.tables import read_table

KEYS = series.SERIES_KEYS
X = "daily_revenue"
HORIZON_DAYS = 30
BACKTEST_DAYS = (30, 60, 90)
TEST_SIZE = 0.2
LEVEL_KEYS = ("level", *KEYS)


def _cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_sales_cube(
        read_table(spark, tables_dir, "fact_sales"),
        read_table(spark, tables_dir, "dim_date"),
        read_table(spark, tables_dir, "dim_region"),
        read_table(spark, tables_dir, "dim_product"),
    )


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.region_category_series(_cube(spark, tables_dir))


def _kept_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series, at most a row a day each, written once for jobs that read them several times."""
    return _spread(_series(spark, tables_dir), KEYS)


def _spread(rows: DataFrame, keys) -> DataFrame:
    """The rows, written once, with their series dealt out to all cores.

    Adaptive execution would merge so few bytes into one task, but each series is long work.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True).repartition(group_partitions(rows), *keys)


def _raw_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = series.raw_features(_series(spark, tables_dir), X)
    return preparation.to_long(raw, series.window_feature_names(X))


def _clipped_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    fm = series.feature_matrix(_series(spark, tables_dir), X)
    return preparation.clip_outliers_iqr(preparation.to_long(fm, series.model_feature_names(X)))


# ---------------------------------------------------------------- series and features


def daily_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cube(spark, tables_dir)


def daily_series_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_series_slices(_cube(spark, tables_dir))


def sales_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which revenue left its recent range, for every series of every level."""
    return series.sales_alerts(series.daily_series_slices(_cube(spark, tables_dir)), X)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    return s.select(*KEYS, "date", X, *series.lag_columns(X))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir).select(*KEYS, "date", *series.moving_average_columns(X))


def ewma_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.with_ewma(_series(spark, tables_dir), X).select(*KEYS, "date", *[f"{X}_ewma_{s}" for s in series.EWMA_SPANS])


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir).select(*KEYS, "date", *series.rolling_std_columns(X))


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir).select(*KEYS, "date", *series.rate_of_change_columns(X))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir).select(*KEYS, "date", *series.calendar_columns())


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.feature_matrix(_series(spark, tables_dir), X)


def forecast_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.forecast_horizon(_series(spark, tables_dir), HORIZON_DAYS)


# ---------------------------------------------------------------- preparation


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.missing_value_profile(_raw_long(spark, tables_dir))


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.interpolate_linear(_raw_long(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.impute_median(_raw_long(spark, tables_dir))


def clip_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clipped_long(spark, tables_dir)


def finite_feature_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.finite_feature_guard(_clipped_long(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.standardize(_clipped_long(spark, tables_dir))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.chronological_split(_series(spark, tables_dir), TEST_SIZE)


def expanding_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.expanding_cv_folds(_series(spark, tables_dir))


# ---------------------------------------------------------------- models


def _inputs(spark: SparkSession, tables_dir: str, x: str = X) -> DataFrame:
    return models.model_input(_series(spark, tables_dir), x, KEYS, TEST_SIZE)


def _fitted(spark: SparkSession, tables_dir: str, which=(models.GBT, models.RIDGE), x: str = X) -> DataFrame:
    return models.fit_series_models(_inputs(spark, tables_dir, x), series.model_feature_names(x), KEYS, which)


def _model_predictions(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    pred = models.predictions(_fitted(spark, tables_dir, (model,)))
    return pred.select(*KEYS, "date", "split", "actual", "prediction")


def ridge_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, models.RIDGE)


def gbt_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, models.GBT)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the seven-observations-back predictor (a naive seasonal baseline)."""
    fm = series.feature_matrix(_series(spark, tables_dir), X)
    split = preparation.chronological_split(fm, TEST_SIZE, keep=(X, f"{X}_lag_7"))
    scored = split.select(*KEYS, "split", F.col(X).alias("actual"), F.col(f"{X}_lag_7").alias("prediction"))
    return models.regression_metrics(scored, [*KEYS, "split"])


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cross_validate(_inputs(spark, tables_dir), series.model_feature_names(X), KEYS)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.feature_importance(_fitted(spark, tables_dir, (models.GBT,)), series.model_feature_names(X))


def ensemble_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ensemble(_kept_series(spark, tables_dir))


def _ensemble(s: DataFrame) -> DataFrame:
    fitted = models.fit_series_models(models.model_input(s, X, KEYS, TEST_SIZE), series.model_feature_names(X), KEYS)
    return models.ensemble_forecast(fitted, s, series.forecast_horizon(s, HORIZON_DAYS), X)


def clipped_features(s: DataFrame, keys=KEYS) -> DataFrame:
    """The features of every series row as the models get them, before scaling."""
    feats = series.model_feature_names(X)
    return preparation.clip_wide(series.feature_matrix(s, X, keys), feats, keys)


def series_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both models of every series and store them as rows, from which later runs can score."""
    s, feats = _kept_series(spark, tables_dir), series.model_feature_names(X)
    fitted = models.fit_series_models(models.model_input(s, X, KEYS, TEST_SIZE), feats, KEYS)
    scaling = stored_models.feature_scaling(clipped_features(s), feats, KEYS)
    out = Warehouse(spark, scratch_path(spark, "series-models"))
    fitted = fitted.select(*KEYS, "model", "status", "params").checkpoint(eager=True)
    out.append("series_models", stored_models.model_rows(fitted, scaling, feats, KEYS))
    return out.appended("series_models")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts as they would have been made 30, 60 and 90 days before each series' end, and their errors."""
    return backtest(_series(spark, tables_dir))


def backtest(s: DataFrame, days_back=BACKTEST_DAYS) -> DataFrame:
    """Per series and cut-off: the flat forecast from earlier rows only, against the days that followed.

    A copy of each series up to each cut-off is a series of its own, so one pass makes all
    forecasts and none can see later sales.  Days without a value count as 0.
    """
    keys = [*KEYS, "cutoff"]
    s = _spread(s.select(*KEYS, "date", *[F.coalesce(m, F.lit(0)).alias(m) for m in series.METRICS]), KEYS)
    last = F.max("date").over(Window.partitionBy(*KEYS))
    replays = s.withColumn("last", last).withColumn("cutoff", F.explode(F.array(*[F.date_sub("last", d) for d in days_back])))
    history = _spread(replays.where(F.col("date") <= F.col("cutoff")).drop("last"), keys)
    enough = history.groupBy(*keys).agg(F.count("*").alias("history_rows"), F.avg(X).alias("naive")).where("history_rows > 1")

    fitted = models.fit_series_models(models.model_input(history, X, keys, TEST_SIZE), series.model_feature_names(X), keys)
    day = history.select(*keys).distinct().withColumn("date", F.col("cutoff"))
    made = models.ensemble_forecast(fitted, history, day, X, keys)
    made = made.select(*[F.col(k).alias(f"of_{k}") for k in keys], "forecast", "lr_forecast")
    made = enough.join(made, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]).select(*enough.columns, "forecast", "lr_forecast")

    later = replays.where((F.col("date") > F.col("cutoff")) & (F.date_diff("date", "cutoff") <= HORIZON_DAYS))
    later = later.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col(X).alias("actual"))
    both = made.join(later, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys], "left")
    error = lambda guess: F.avg(F.abs(F.col("actual") - F.col(guess)))
    return both.groupBy(*keys, "history_rows", "naive", "forecast", "lr_forecast").agg(
        F.count("actual").alias("actual_days"), F.avg("actual").alias("actual_mean"),
        error("forecast").alias("forecast_mae"), error("naive").alias("naive_mae"),
    ).select(*keys, "history_rows", "actual_days", "actual_mean", "forecast", "lr_forecast", "forecast_mae", "naive_mae")


def level_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast revenue, quantity and orders of the whole business, each region and each category.

    Days without a value count as 0.  Scores of each series, model and metric are written
    beside, with the status of series too short to fit; those have no forecast.
    """
    keys = [*LEVEL_KEYS]
    filled = [F.coalesce(m, F.lit(0)).alias(m) for m in series.METRICS]
    slices = series.daily_series_slices(_cube(spark, tables_dir)).where("level <> 'region_category'")
    out = Warehouse(spark, scratch_path(spark, "level-forecasts"))
    s = slices.select(*keys, "date", *filled)
    s = _spread(s, keys)
    for metric in series.METRICS:
        inputs = models.model_input(s, metric, keys, TEST_SIZE)
        fitted = models.fit_series_models(inputs, series.model_feature_names(metric), keys).checkpoint(eager=True)
        scores = models.regression_metrics(models.predictions(fitted, keys), [*keys, "model", "split"])
        status = fitted.select(*keys, "model", "status", "n_train")
        same = [status[k].eqNullSafe(scores[k]) for k in (*keys, "model")]
        scored = status.join(scores, same, "left").select(status["*"], "split", "rows", "r2", "mae", "mape")
        out.append("model_scores", scored.withColumn("metric", F.lit(metric)))

        able = fitted.where("status = 'ok'").select(*keys).distinct()
        known = s.join(able, [s[k].eqNullSafe(able[k]) for k in keys], "left_semi")
        forecast = models.ensemble_forecast(fitted, known, series.forecast_horizon(known, HORIZON_DAYS, keys), metric, keys)
        out.append("forecast", forecast.withColumn("metric", F.lit(metric)))
    return out.read("forecast").select(*keys, "metric", "date", "forecast", "gb_forecast", "lr_forecast", "rf_forecast")


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What both forecast models predict for the held-out last days of every series."""
    rows = models.predictions(_fitted(spark, tables_dir)).where("split = 'test'")
    of = lambda model: F.max(F.when(F.col("model") == model, F.col("prediction")))
    return rows.groupBy(*KEYS, "date").agg(
        series.zero_fill(F.max("actual")).alias("actual"),
        of(models.RIDGE).alias("lr_prediction"),
        of(models.GBT).alias("gb_prediction"),
    )


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _kept_series(spark, tables_dir)
    return models.forecast_summary(_ensemble(s), s, X)


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillcast.operators.forecasting import forecast_report as report

    s = _kept_series(spark, tables_dir)
    return report(s, _ensemble(s), X)


def adf_stationarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistical.adf_stationarity(_series(spark, tables_dir), X)


def differencing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each series must be differenced until the KPSS test calls it stationary."""
    return stationarity.differencing_order(_series(spark, tables_dir), X, KEYS)


def arima_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistical.arima_order(_series(spark, tables_dir), X)


def arima_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistical.arima_backtest(_series(spark, tables_dir), X, TEST_SIZE)


def holt_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistical.holt_smoothing(_series(spark, tables_dir), X, TEST_SIZE)


def model_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillcast.operators.forecasting import model_scoreboard as board

    s = _kept_series(spark, tables_dir)
    inputs = models.model_input(s, X, KEYS, TEST_SIZE)
    fitted = models.fit_series_models(inputs, series.model_feature_names(X), KEYS).checkpoint(eager=True)
    return board(
        fitted,
        models.cross_validate(inputs, series.model_feature_names(X), KEYS),
        statistical.arima_backtest(s, X, TEST_SIZE),
        statistical.holt_smoothing(s, X, TEST_SIZE),
    )


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole forecasting job, with side tables kept in the shared folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    out_root = f"{checkpoint_root(spark)}/tillcast-forecasts/revenue-{key}"
    return run_revenue_forecast(spark, tables_dir, out_root)


def run_revenue_forecast(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    metric: str = X,
    days: int = HORIZON_DAYS,
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Fit, score and forecast every region-category series; write the side tables.

    Writes ``model_scoreboard`` (one row per series, with a status for short series),
    ``test_predictions`` (test rows per model) and ``series_models`` (fitted parameters
    per series and model) under ``out_root``, then ``forecast``, which it returns.
    """
    from tillcast.operators.forecasting import model_scoreboard as board

    if metric not in series.METRICS:
        raise ValueError(f"metric must be one of {series.METRICS}")
    if not 7 <= days <= 90:
        raise ValueError("days must be between 7 and 90")
    out = Warehouse(spark, out_root)
    s = _kept_series(spark, tables_dir)
    feats = series.model_feature_names(metric)
    inputs = models.model_input(s, metric, KEYS, test_size)
    fitted = models.fit_series_models(inputs, feats, KEYS).checkpoint(eager=True)
    out.overwrite("series_models", fitted.select(*KEYS, "model", "status", "n_train", "params"))
    pred = models.predictions(fitted)
    out.overwrite("test_predictions", pred.where(F.col("split") == "test"))
    scoreboard = board(
        fitted,
        models.cross_validate(inputs, feats, KEYS),
        statistical.arima_backtest(s, metric, test_size),
        statistical.holt_smoothing(s, metric, test_size),
    )
    out.overwrite("model_scoreboard", scoreboard)
    forecast = models.ensemble_forecast(fitted, s, series.forecast_horizon(s, days), metric)
    out.overwrite("forecast", forecast)
    return out.read("forecast")
