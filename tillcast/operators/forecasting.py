"""Presentation of forecasts and the per-series model scoreboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.formatting import dollars, iso_date
from tillcast.operators import models
from tillcast.operators.series import SERIES_KEYS


def forecast_report(series: DataFrame, forecast: DataFrame, x: str = "daily_revenue", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """History and forecast on one date axis, with ISO dates and dollar strings."""
    hist = series.select(*keys, F.lit("history").alias("kind"), "date", F.col(x).cast("double").alias("value"))
    fut = forecast.select(*keys, F.lit("forecast").alias("kind"), "date", F.col("forecast").alias("value"))
    both = hist.unionByName(fut)
    return both.select(*keys, "kind", "date", iso_date(F.col("date")).alias("date_text"), "value", dollars(F.col("value")).alias("value_text"))


def model_scoreboard(fitted: DataFrame, cv: DataFrame, arima: DataFrame, holt: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per series: sizes, every model's scores and the best test R^2 among the
    trees, ridge and ARIMA (Holt is reported but not ranked)."""
    keys = list(keys)
    metrics = models.regression_metrics(models.predictions(fitted, keys), [*keys, "model", "split"])
    wide = metrics.groupBy(*keys).pivot("model", [models.GBT, models.RIDGE]).agg(
        F.max(F.when(F.col("split") == "train", F.col("rows"))).alias("train_rows"),
        F.max(F.when(F.col("split") == "test", F.col("rows"))).alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("test_r2"),
        F.max(F.when(F.col("split") == "test", F.col("mae"))).alias("test_mae"),
        F.max(F.when(F.col("split") == "test", F.col("mape"))).alias("test_mape"),
    )
    status = fitted.groupBy(*keys).agg(F.max("status").alias("status"))
    cvw = cv.groupBy(*keys).pivot("model", [models.GBT, models.RIDGE]).agg(
        F.first("cv_r2_mean").alias("cv_r2_mean"), F.first("cv_r2_std").alias("cv_r2_std")
    )
    ar = arima.select(*keys, *[F.col(c).alias(f"arima_{c}") for c in ("p", "d", "q", "test_r2", "test_mae", "test_mape", "status")])
    ho = holt.select(*keys, *[F.col(c).alias(f"holt_{c}") for c in ("alpha", "beta", "test_r2", "test_mape", "status")])
    out = status
    for other in (wide, cvw, ar, ho):
        out = out.join(other, [out[k].eqNullSafe(other[k]) for k in keys], "left").drop(*[other[k] for k in keys])
    best = F.greatest(F.col("gbt_test_r2"), F.col("ridge_test_r2"), F.col("arima_test_r2"))
    best_model = (
        F.when(best.isNull(), F.lit(None))
        .when(best == F.col("gbt_test_r2"), F.lit("gbt"))
        .when(best == F.col("ridge_test_r2"), F.lit("ridge"))
        .otherwise(F.lit("arima"))
    )
    return out.select(
        *keys,
        "status",
        F.coalesce(F.col("gbt_train_rows"), F.col("ridge_train_rows"), F.lit(0)).alias("train_size"),
        F.coalesce(F.col("gbt_test_rows"), F.col("ridge_test_rows"), F.lit(0)).alias("test_size"),
        *[c for c in out.columns if c.startswith(("gbt_", "ridge_", "arima_", "holt_")) and not c.endswith("_rows")],
        best.alias("best_overall_r2"),
        best_model.alias("best_model"),
    )
