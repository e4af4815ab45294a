"""Daily series and window features for forecasting, over many series at once.

Every operator takes ``keys`` (the series key columns, ``("region", "category")`` by
default) and works on all series together with windows partitioned by those keys.
A series has at most one row per calendar day, so each window partition is bounded by
the length of the history, however many facts stand behind it.

Steps count observed rows, not calendar days: a day without sales simply has no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import group_partitions

SERIES_KEYS = ("region", "category")
METRICS = ("daily_revenue", "daily_quantity", "nr_orders")
LAGS = (7, 14, 30, 60, 90)
MOVING_WINDOWS = (7, 14, 30, 60)
EWMA_SPANS = (7, 30)
STD_WINDOWS = (7, 30)
ROC_LAGS = (7, 30)
ALERT_ROWS = 30
CALENDAR = ("trend", "day_of_week", "month", "quarter", "day_of_month", "day_of_year", "is_weekend")


def daily_sales_cube(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per (date, region, category): revenue, quantity and distinct orders.

    Dimensions are narrowed to (id, attribute) before the joins; the aggregate runs
    partial-then-final, so the shuffle carries one row per group and map task.
    """
    d = dim_date.select(F.col("id").alias("date_id"), "date")
    r = dim_region.select(F.col("id").alias("region_id"), "region")
    p = dim_product.select(F.col("id").alias("product_id"), "category")
    f = fact.select("source_order_id", "date_id", "region_id", "product_id", "revenue", "quantity")
    joined = f.join(d, "date_id").join(r, "region_id").join(p, "product_id")
    return joined.groupBy("date", "region", "category").agg(
        F.min("date_id").alias("date_key"),
        F.sum("revenue").alias("daily_revenue"),
        F.sum("quantity").cast("bigint").alias("daily_quantity"),
        F.count_distinct("source_order_id").alias("nr_orders"),
    ).select("date_key", "date", "region", "category", "daily_revenue", "daily_quantity", "nr_orders")


SLICE_LEVELS = {"all": (), "region": ("region",), "category": ("category",), "region_category": ("region", "category")}


def daily_series_slices(cube: DataFrame) -> DataFrame:
    """Every slice level at once with grouping sets; ``grouping()`` tells a null member
    (a real value) from a column the level does not filter on."""
    sets = [[F.col(c) for c in (*cols, "date")] for cols in SLICE_LEVELS.values()]
    agg = cube.groupingSets(sets, "region", "category", "date").agg(
        F.sum("daily_revenue").alias("daily_revenue"),
        F.sum("daily_quantity").cast("bigint").alias("daily_quantity"),
        F.sum("nr_orders").cast("bigint").alias("nr_orders"),
        F.grouping("region").alias("_gr"),
        F.grouping("category").alias("_gc"),
    )
    level = (
        F.when((F.col("_gr") == 1) & (F.col("_gc") == 1), F.lit("all"))
        .when(F.col("_gc") == 1, F.lit("region"))
        .when(F.col("_gr") == 1, F.lit("category"))
        .otherwise(F.lit("region_category"))
    )
    return agg.select(
        level.alias("level"), "region", "category", "date", "daily_revenue", "daily_quantity", "nr_orders"
    )


def sales_alerts(slices: DataFrame, x: str = "daily_revenue", rows: int = ALERT_ROWS, deviations: float = 3.0) -> DataFrame:
    """Days on which a series left the range of the ``rows`` rows before it.

    ``slices`` are series of every level.  A missing value counts as 0; a day is judged once
    enough earlier rows exist.  After equal values, any other value is an alert.
    """
    keys = ("level", *SERIES_KEYS)
    before = _w(keys).rowsBetween(-rows, -1)
    value = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
    judged = slices.select(*keys, "date", value.alias(x)).select(
        *keys, "date", x,
        F.count(F.lit(1)).over(before).alias("known"),
        F.avg(x).over(before).alias("mean"),
        F.stddev_samp(x).over(before).alias("spread"),
        F.min(x).over(before).alias("low"),
        F.max(x).over(before).alias("high"),
    ).where(F.col("known") == rows)
    flat = F.col("low") == F.col("high")
    judged = judged.withColumn("expected", F.when(flat, F.col("low")).otherwise(F.col("mean")))
    judged = judged.withColumn("deviation", F.when(flat, F.lit(0.0)).otherwise(F.col("spread")))
    found = judged.where(F.abs(F.col(x) - F.col("expected")) > deviations * F.col("deviation"))
    direction = F.when(F.col(x) > F.col("expected"), F.lit("high")).otherwise(F.lit("low"))
    return found.select(*keys, "date", x, "expected", "deviation", direction.alias("direction"))


def region_category_series(cube: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The finest series: one row per (keys, date) with the three metrics.

    The result is hash-partitioned by the series key with an explicit partition count:
    every later window over ``keys`` reuses this partitioning (no further shuffle), and
    adaptive execution cannot merge the few, small series into a single task.
    """
    out = cube.groupBy(*keys, "date").agg(
        F.sum("daily_revenue").alias("daily_revenue"),
        F.sum("daily_quantity").cast("bigint").alias("daily_quantity"),
        F.sum("nr_orders").cast("bigint").alias("nr_orders"),
    )
    return out.repartition(group_partitions(out), *keys)


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def lag_columns(x: str, keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = LAGS) -> list[Column]:
    return [F.lag(F.col(x), k).over(_w(keys)).alias(f"{x}_lag_{k}") for k in lags]


def _full_frame(x: str, n: int, keys: Sequence[str]):
    frame = _w(keys).rowsBetween(1 - n, 0)
    return frame, F.count(F.lit(1)).over(frame) == n


def moving_average_columns(x: str, keys: Sequence[str] = SERIES_KEYS, windows: Sequence[int] = MOVING_WINDOWS) -> list[Column]:
    """Trailing means over n rows including the current one; null until n rows exist.

    A day without a value takes up its row but has no part in the result.
    """
    out = []
    for n in windows:
        frame, full = _full_frame(x, n, keys)
        out.append(F.when(full, F.avg(F.col(x)).over(frame)).alias(f"{x}_ma_{n}"))
    return out


def rolling_std_columns(x: str, keys: Sequence[str] = SERIES_KEYS, windows: Sequence[int] = STD_WINDOWS) -> list[Column]:
    """Trailing sample standard deviations over n rows; null until n rows exist.

    A day without a value takes up its row but has no part in the result.
    """
    out = []
    for n in windows:
        frame, full = _full_frame(x, n, keys)
        out.append(F.when(full, F.stddev_samp(F.col(x)).over(frame)).alias(f"{x}_std_{n}"))
    return out


def with_ewma(series: DataFrame, x: str, keys: Sequence[str] = SERIES_KEYS, spans: Sequence[int] = EWMA_SPANS) -> DataFrame:
    """Add adjusted exponentially weighted means over all earlier rows of each series.

    sum r**i x[t-i] / sum r**i with r = 1 - 2/(span+1).  A null keeps its place: it adds to
    neither sum, and older values weigh less by its step.  Null until a value exists.  One
    pass per series carries both sums.
    """
    rest = [c for c in series.columns if c not in keys and c != "date"]
    rows = F.sort_array(F.collect_list(F.struct("date", *rest)))
    whole = series.groupBy(*keys).agg(rows.alias("rows"))

    def means(span: int) -> Column:
        r = F.lit(1.0 - 2.0 / (span + 1.0))
        start = F.struct(
            F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"), F.array().cast("array<double>").alias("out")
        )

        def step(state: Column, row: Column) -> Column:
            total = state["total"] * r + F.coalesce(row[x].cast("double"), F.lit(0.0))
            weight = state["weight"] * r + F.when(row[x].isNull(), F.lit(0.0)).otherwise(F.lit(1.0))
            mean = F.when(weight > 0, total / weight)
            return F.struct(total.alias("total"), weight.alias("weight"), F.concat(state["out"], F.array(mean)).alias("out"))

        return F.aggregate("rows", start, step, lambda state: state["out"])

    names = [f"{x}_ewma_{s}" for s in spans]
    whole = whole.select(*keys, "rows", *[means(s).alias(n) for s, n in zip(spans, names)])
    each = whole.select(*keys, F.explode(F.arrays_zip("rows", *names)).alias("r"))
    return each.select(*keys, "r.rows.date", *[F.col("r.rows")[c].alias(c) for c in rest], *[F.col("r")[n].alias(n) for n in names])


def rate_of_change_columns(x: str, keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = ROC_LAGS) -> list[Column]:
    """x / x[k rows earlier] - 1; null without an earlier row or when it is 0."""
    out = []
    for k in lags:
        ratio = F.try_divide(F.col(x).cast("double"), F.lag(F.col(x), k).over(_w(keys)).cast("double"))
        out.append((ratio - F.lit(1.0)).alias(f"{x}_roc_{k}"))
    return out


def calendar_columns(keys: Sequence[str] = SERIES_KEYS) -> list[Column]:
    dow = F.weekday(F.col("date"))
    return [
        (F.row_number().over(_w(keys)) - 1).cast("int").alias("trend"),
        dow.cast("int").alias("day_of_week"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofyear("date").alias("day_of_year"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    ]


def window_feature_names(x: str) -> list[str]:
    return (
        [f"{x}_lag_{k}" for k in LAGS]
        + [f"{x}_ma_{n}" for n in MOVING_WINDOWS]
        + [f"{x}_ewma_{s}" for s in EWMA_SPANS]
        + [f"{x}_std_{n}" for n in STD_WINDOWS]
        + [f"{x}_roc_{k}" for k in ROC_LAGS]
    )


def raw_features(series: DataFrame, x: str = "daily_revenue", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series rows with the 15 window features (unfilled) and the 7 calendar features."""
    return with_ewma(series, x, keys).select(
        *keys,
        "date",
        *METRICS,
        *lag_columns(x, keys),
        *moving_average_columns(x, keys),
        *[f"{x}_ewma_{s}" for s in EWMA_SPANS],
        *rolling_std_columns(x, keys),
        *rate_of_change_columns(x, keys),
        *calendar_columns(keys),
    )


def zero_fill(col: Column) -> Column:
    """Null, NaN and infinities become 0."""
    d = col.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def feature_matrix(series: DataFrame, x: str = "daily_revenue", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Model input: the three same-day metrics and 22 features with gaps set to 0."""
    raw = raw_features(series, x, keys)
    return raw.select(
        *keys,
        "date",
        *METRICS,
        *[zero_fill(F.col(c)).alias(c) for c in window_feature_names(x)],
        *CALENDAR,
    )


def model_feature_names(x: str = "daily_revenue") -> list[str]:
    """The 24 model inputs: the two other same-day metrics, 15 window and 7 calendar features."""
    return [m for m in METRICS if m != x] + window_feature_names(x) + list(CALENDAR)


def forecast_horizon(series: DataFrame, days: int = 30, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``days`` calendar days after each series' last date, numbered from 1."""
    if not 7 <= days <= 90:
        raise ValueError("days must be between 7 and 90")
    last = series.groupBy(*keys).agg(F.max("date").alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
    return steps.select(*keys, F.date_add(F.col("_last"), F.col("step")).alias("date"), F.col("step").cast("int"))
