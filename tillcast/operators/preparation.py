"""Model-input preparation per series: gap profiling and filling, clipping, scaling, splits.

Feature operators work in long form, one row per (series, feature, date), so every
statistic is a grouped aggregate or window over (series, feature): a partition holds one
feature of one series, bounded by the history length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.series import SERIES_KEYS

CLIP_CAP = 1e6


def to_long(wide: DataFrame, features: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """(keys, date, f1..fn) -> (keys, feature, date, value) with values as doubles."""
    cast = wide.select(*keys, "date", *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot([*keys, "date"], list(features), "feature", "value").select(*keys, "feature", "date", "value")


def is_missing(col: Column) -> Column:
    return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def missing_as_null(col: Column) -> Column:
    return F.when(~is_missing(col), col)


def missing_value_profile(long: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and feature: values that are null, NaN or infinite, and the series length."""
    return long.groupBy(*keys, "feature").agg(
        F.count_if(is_missing(F.col("value"))).alias("missing"),
        F.count(F.lit(1)).alias("rows"),
    )


def interpolate_linear(long: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Linear gap filling by row position within each (series, feature).

    A gap between known values takes the straight line between its neighbours; leading
    gaps take the first known value and trailing gaps the last.  Neighbours come from
    running ``last``/``first`` with ``ignorenulls`` over position-tagged values.
    """
    part = Window.partitionBy(*keys, "feature").orderBy("date")
    v = missing_as_null(F.col("value"))
    pos = F.row_number().over(part) - 1
    with_pos = long.select(*keys, "feature", "date", v.alias("v"), pos.alias("pos"))
    known = F.when(F.col("v").isNotNull(), F.struct(F.col("pos").alias("p"), F.col("v").alias("x")))
    before = part.rowsBetween(Window.unboundedPreceding, 0)
    after = part.rowsBetween(0, Window.unboundedFollowing)
    nb = with_pos.select(
        "*",
        F.last(known, ignorenulls=True).over(before).alias("prev"),
        F.first(known, ignorenulls=True).over(after).alias("next"),
    )
    slope = (F.col("next.x") - F.col("prev.x")) / (F.col("next.p") - F.col("prev.p")).cast("double")
    filled = (
        F.when(F.col("v").isNotNull(), F.col("v"))
        .when(F.col("prev").isNotNull() & F.col("next").isNotNull(), F.col("prev.x") + slope * (F.col("pos") - F.col("prev.p")))
        .when(F.col("prev").isNotNull(), F.col("prev.x"))
        .otherwise(F.col("next.x"))
    )
    return nb.select(*keys, "feature", "date", filled.alias("value"))


def impute_median(long: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Gaps take the (series, feature) median of known values, or 0 when none is known."""
    clean = long.select(*keys, "feature", "date", missing_as_null(F.col("value")).alias("value"))
    med = F.median("value").over(Window.partitionBy(*keys, "feature"))
    return clean.select(*keys, "feature", "date", F.coalesce(F.col("value"), med, F.lit(0.0)).alias("value"))


def iqr_bounds(q1: Column, q3: Column, cap: float | None = CLIP_CAP) -> tuple[Column, Column]:
    iqr = q3 - q1
    lower, upper = q1 - F.lit(3.0) * iqr, q3 + F.lit(3.0) * iqr
    if cap is not None:
        lower, upper = F.greatest(lower, F.lit(-cap)), F.least(upper, F.lit(cap))
    return F.least(lower, upper), F.greatest(lower, upper)


def clip_outliers_iqr(long: DataFrame, keys: Sequence[str] = SERIES_KEYS, cap: float | None = CLIP_CAP) -> DataFrame:
    """Clip each (series, feature) to [q1 - 3 IQR, q3 + 3 IQR], bounded by +-cap.

    Quartiles interpolate linearly between order statistics (exact ``percentile``).
    Bounds that cross after capping are swapped.
    """
    part = Window.partitionBy(*keys, "feature")
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).over(part)
    staged = long.select(*keys, "feature", "date", "value", q.alias("_q"))
    lower, upper = iqr_bounds(F.col("_q")[0], F.col("_q")[1], cap)
    clipped = F.when(F.col("value").isNull(), F.col("value")).otherwise(F.least(F.greatest(F.col("value"), lower), upper))
    return staged.select(*keys, "feature", "date", clipped.alias("value"))


def finite(value: Column) -> Column:
    """The value itself; the job fails if it is null, NaN or infinite."""
    return F.when(is_missing(value), F.raise_error(F.lit("non-finite model feature")).cast("double")).otherwise(value)


def finite_feature_guard(long: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: rows, checked cells, and the cells zeroed for being null, NaN or infinite.

    Every cell is checked after the replacement; one that is still not finite fails the job.
    """
    bad = is_missing(F.col("value"))
    cell = finite(F.when(bad, F.lit(0.0)).otherwise(F.col("value")))
    return long.select(*keys, "date", bad.alias("bad"), cell.alias("cell")).groupBy(*keys).agg(
        F.count_distinct("date").alias("rows"), F.count("cell").alias("cells"), F.count_if("bad").alias("replaced")
    )


def standardize(long: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Z-score per (series, feature) with the population deviation; 0 for constant features."""
    part = Window.partitionBy(*keys, "feature")
    long = long.withColumn("value", F.when(is_missing(F.col("value")), F.lit(0.0)).otherwise(F.col("value")))
    mean = F.avg("value").over(part)
    sd = F.stddev_pop("value").over(part)
    z = F.when(sd > 0, (F.col("value") - mean) / sd).otherwise(F.lit(0.0))
    return long.select(*keys, "feature", "date", z.alias("value"))


def chronological_split(
    series: DataFrame, test_size: float = 0.2, keys: Sequence[str] = SERIES_KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """'train' for the first floor(n * (1 - test_size)) rows of each series by date, else 'test'.

    Columns named in ``keep`` stay.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(w) - 1
    staged = series.select(*keys, "date", *keep, pos.cast("int").alias("position"), n.alias("_n"))
    cut = F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_size))
    return staged.select(
        *keys, "date", *keep, "position", F.when(F.col("position") < cut, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def expanding_cv_folds(series: DataFrame, n_folds: int = 3, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Expanding-window folds: fold k tests m = n div (folds+1) rows, trains on all before."""
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = series.select(*keys, "date", (F.row_number().over(w) - 1).alias("pos"), n.alias("_n"))
    m = F.floor(F.col("_n") / F.lit(n_folds + 1))
    folds = staged.select("*", m.alias("_m"), F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
    test_start = F.col("_n") - (F.lit(n_folds) - F.col("fold")) * F.col("_m")
    test_end = F.col("_n") - (F.lit(n_folds - 1) - F.col("fold")) * F.col("_m")
    role = F.when(F.col("pos") < test_start, F.lit("train")).when(F.col("pos") < test_end, F.lit("test"))
    return (
        folds.where(F.col("_m") > 0)
        .select(*keys, F.col("fold").cast("int").alias("fold"), "date", role.alias("role"))
        .where(F.col("role").isNotNull())
    )


def clip_wide(wide: DataFrame, features: Sequence[str], keys: Sequence[str] = SERIES_KEYS, cap: float | None = CLIP_CAP) -> DataFrame:
    """``clip_outliers_iqr`` on a wide frame: all quartiles come from one window pass.

    Missing cells become 0, as ``finite_feature_guard`` counts them, not a clip bound.
    """
    part = Window.partitionBy(*keys)
    qs = {f: F.percentile(F.col(f).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).over(part) for f in features}
    staged = wide.select("*", *[qs[f].alias(f"_q_{f}") for f in features])
    out = []
    for f in features:
        lower, upper = iqr_bounds(F.col(f"_q_{f}")[0], F.col(f"_q_{f}")[1], cap)
        clipped = F.least(F.greatest(F.col(f).cast("double"), lower), upper)
        out.append(F.when(is_missing(F.col(f)), F.lit(0.0)).otherwise(clipped).alias(f))
    rest = [c for c in wide.columns if c not in features]
    return staged.select(*rest, *out)


def standardize_wide(wide: DataFrame, features: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``standardize`` on a wide frame (population deviation; constant features give 0)."""
    part = Window.partitionBy(*keys)
    out = []
    for f in features:
        mean = F.avg(F.col(f)).over(part)
        sd = F.stddev_pop(F.col(f)).over(part)
        out.append(F.when(sd > 0, (F.col(f) - mean) / sd).otherwise(F.lit(0.0)).alias(f))
    rest = [c for c in wide.columns if c not in features]
    return wide.select(*rest, *out)
