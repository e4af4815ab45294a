"""KPSS stationarity of many daily series at once, in Spark windows.

The KPSS statistic asks whether the running sum of a series' deviations from its mean strays
further than a stationary series would let it.  Its long-run variance weighs neighbouring rows
by Bartlett's triangle, which is the same as squaring the sums of all runs of ``lag + 1``
rows; a window frame gives those sums, so no row meets every other row of its series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KPSS_CRITICAL = 0.463  # 5 percent level for a constant mean
MAX_DIFFERENCES = 3
# Rows are numbered in steps of RUN / (lag + 1), so one frame width fits every series' lag.
RUN = 1 << 20


def differencing_order(
    series: DataFrame, x: str, keys: Sequence[str], max_differences: int = MAX_DIFFERENCES
) -> DataFrame:
    """Per series, the KPSS test of the series and its differences up to the first stationary one.

    A missing value counts as 0.  Values that are all equal are stationary without a statistic.
    """
    by_date = Window.partitionBy(*keys).orderBy("date")
    wide = series.select(*keys, "date", F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias("d0"))
    for d in range(1, max_differences + 1):
        wide = wide.withColumn(f"d{d}", F.col(f"d{d - 1}") - F.lag(f"d{d - 1}").over(by_date))
    values = F.array(*[f"d{d}" for d in range(max_differences + 1)])
    long = wide.select(*keys, "date", F.posexplode(values).alias("d", "value")).where("value is not null")
    tested = kpss(long, "value", [*keys, "d"])
    earlier = Window.partitionBy(*keys).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("stationary").over(earlier), F.lit(False))
    return tested.withColumn("done", done).where("not done").drop("done")


def kpss(series: DataFrame, x: str, keys: Sequence[str]) -> DataFrame:
    """(keys, rows, statistic, stationary) of every series."""
    whole = Window.partitionBy(*keys)
    rows = series.select(
        *keys,
        F.col(x).alias("x"),
        F.row_number().over(whole.orderBy("date")).cast("bigint").alias("t"),
        F.count("*").over(whole).alias("n"),
        (F.col(x) - F.avg(x).over(whole)).alias("e"),
    )
    lag = F.floor(4 * F.pow(F.col("n") / 100, F.lit(0.25)))
    rows = rows.withColumn("lag", lag).withColumn("place", F.floor(F.col("t") * RUN / (F.col("lag") + 1)))
    ordered = whole.orderBy("place")
    rows = rows.select(
        *keys, "x", "t", "n", "lag",
        F.sum("e").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
        F.sum("e").over(ordered.rangeBetween(1 - RUN, 0)).alias("run"),
    )
    # Runs that reach past the last row sum up to minus the running sum before them.
    past_end = F.when(F.col("t") >= F.col("n") - F.col("lag"), F.col("so_far") * F.col("so_far")).otherwise(0.0)
    sums = rows.groupBy(*keys, "n", "lag").agg(
        F.sum(F.col("so_far") * F.col("so_far")).alias("strayed"),
        F.sum(F.col("run") * F.col("run") + past_end).alias("runs"),
        (F.min("x") == F.max("x")).alias("constant"),
    )
    variance = F.col("runs") / (F.col("lag") + 1) / F.col("n")
    statistic = F.when(~F.col("constant"), F.try_divide(F.col("strayed"), variance * F.col("n") * F.col("n")))
    sums = sums.withColumn("statistic", statistic)
    stationary = F.coalesce(F.col("statistic") < KPSS_CRITICAL, F.lit(True))
    return sums.select(*keys, F.col("n").alias("rows"), "statistic", stationary.alias("stationary"))
