"""Sales reporting: the star-join sales view and its KPIs and breakdowns.

The view joins the fact table to three dimensions with plain equi-joins; Spark picks a
broadcast join for dimensions under the broadcast size threshold (checked from
statistics, and again at run time by adaptive execution) and a sort-merge join above
it, so a dimension that grows with the data never has to fit in memory.  Breakdowns are
partial-then-final hash aggregates; only aggregated rows meet a window or a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.formatting import dollars, percent, round2_half_even

PROFITABLE = "Profitabil"
UNPROFITABLE = "Neprofitabil"
_UNSET = object()


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def sales_view(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per fact whose date, region and product all resolve (inner joins)."""
    d = dim_date.select(F.col("id").alias("date_id"), "date", "year", "month")
    r = dim_region.select(F.col("id").alias("region_id"), "region")
    p = dim_product.select(F.col("id").alias("product_id"), "category")
    f = fact.select("source_order_id", "date_id", "region_id", "product_id", "quantity", "revenue", "profit")
    joined = f.join(d, "date_id").join(r, "region_id").join(p, "product_id")
    profit = nan_to_null(F.col("profit"))
    return joined.select(
        F.col("source_order_id").alias("order_id"),
        "date",
        "year",
        "month",
        "region",
        "category",
        "quantity",
        "revenue",
        profit.alias("profit"),
        F.when(profit > 0, F.lit(PROFITABLE)).otherwise(F.lit(UNPROFITABLE)).alias("profit_status"),
    )


def _in_list(col: Column, values: Sequence) -> Column:
    """Membership where null is a member only if the list holds null; empty keeps nothing."""
    values = list(values)
    if not values:
        return F.lit(False)
    non_null = [v for v in values if v is not None]
    cond = col.isin(non_null) if non_null else F.lit(False)
    if len(non_null) < len(values):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))


def slice_sales(view: DataFrame, regions=_UNSET, years=_UNSET, categories=_UNSET) -> DataFrame:
    """Rows whose region, year and category are each in their list.

    Defaults: every region and category (null included) and only the greatest year.  The
    greatest year is found by a one-row aggregate joined back (broadcast), not collected.
    """
    out = view
    if regions is not _UNSET:
        out = out.where(_in_list(F.col("region"), regions))
    if categories is not _UNSET:
        out = out.where(_in_list(F.col("category"), categories))
    if years is _UNSET:
        latest = view.agg(F.max("year").alias("_latest"))
        out = out.join(F.broadcast(latest), out["year"] == latest["_latest"], "left_semi")
    else:
        out = out.where(_in_list(F.col("year"), years))
    return out


def filter_domains(view: DataFrame) -> DataFrame:
    """Distinct regions and categories ascending, years descending, with 1-based positions."""
    seen = view.select("region", "category", "year").distinct()
    none = F.lit(0)
    members = {"region": (F.col("region"), none), "category": (F.col("category"), none), "year": (F.col("year").cast("string"), F.col("year"))}
    each = [F.struct(F.lit(d).alias("domain"), v.alias("value"), y.cast("int").alias("y")) for d, (v, y) in members.items()]
    values = seen.select(F.inline(F.array(*each))).where("value is not null").distinct()
    w = Window.partitionBy("domain").orderBy(F.col("y").desc(), F.col("value").asc())
    return values.select("domain", "value", F.row_number().over(w).cast("int").alias("position"))


def _totals(df: DataFrame) -> list[Column]:
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
    ]


def sales_kpis(view: DataFrame) -> DataFrame:
    """Orders, revenue, profit, margin (percent) and average order value; zeros when empty."""
    t = view.agg(*_totals(view))
    return t.select(
        "total_orders",
        "total_revenue",
        "total_profit",
        F.when(F.col("total_revenue") > 0, F.col("total_profit") / F.col("total_revenue") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("profit_margin"),
        F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders"))
        .otherwise(F.lit(0.0))
        .alias("avg_order_value"),
    )


def daily_trend(view: DataFrame) -> DataFrame:
    return view.groupBy("date").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("nr_orders"),
    )


def _ranked(df: DataFrame, key: str) -> Column:
    """1-based position by revenue descending, ties by key ascending with null last.

    Used on aggregated rows only (one per region or category), never on facts.
    """
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_last())
    return F.row_number().over(w).cast("int").alias("rank")


def regional_performance(view: DataFrame) -> DataFrame:
    agg = view.groupBy("region").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.select("region", "revenue", "profit", "orders", _ranked(agg, "region"))


def category_performance(view: DataFrame) -> DataFrame:
    agg = view.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    return agg.select(
        "category",
        "revenue",
        "profit",
        "quantity",
        round2_half_even(percent(F.col("profit"), F.col("revenue"))).alias("profit_rate"),
        _ranked(agg, "category"),
    )


def profit_status_distribution(view: DataFrame) -> DataFrame:
    agg = view.groupBy("profit_status").agg(F.count_distinct("order_id").alias("nr_comenzi"))
    return agg.select(
        "profit_status",
        "nr_comenzi",
        (F.col("nr_comenzi") / F.sum("nr_comenzi").over(Window.partitionBy())).alias("share"),
    )


def executive_totals(view: DataFrame) -> DataFrame:
    t = view.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
    )
    return t.select(
        "total_revenue",
        "total_profit",
        dollars(F.col("total_revenue")).alias("revenue_text"),
        dollars(F.col("total_profit")).alias("profit_text"),
    )


def customer_retention(fact_sales: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, their revenue and share.

    Facts shrink to one row per customer and month before anything else moves.
    """
    days = dim_date.select(F.col("id").alias("date_id"), F.trunc("date", "month").alias("month"))
    known = dim_customer.select(F.col("id").alias("customer_id"))
    bought = fact_sales.join(days, "date_id").groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
    bought = bought.join(known, "customer_id", "left_semi")
    bought = bought.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort").cast("int")
    cells = bought.groupBy("cohort", later.alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue")
    )
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return cells.select("cohort", "months_later", "customers", "revenue", (F.col("customers") / size).alias("share"))


def year_totals(view: DataFrame) -> DataFrame:
    """Revenue, profit, quantity and distinct orders per year, region and category."""
    return view.groupBy("year", "region", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("quantity").cast("long").alias("quantity"), F.count_distinct("order_id").alias("orders"),
    )


def merged_totals(parts: DataFrame) -> DataFrame:
    """One ``year_totals`` row per year, region and category from those of parts that share no order."""
    return parts.groupBy("year", "region", "category").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "profit", "quantity", "orders")]
    )


def latest_year(totals: DataFrame) -> DataFrame:
    """The ``year_totals`` rows of the latest year with sales."""
    latest = totals.agg(F.max("year").alias("latest"))
    return totals.join(F.broadcast(latest), F.col("year") == F.col("latest")).drop("latest")


def revenue_completeness(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order month and month of loading: orders and revenue known by then, and their share of all.

    Facts shrink to one row per pair of months before the running totals.
    """
    days = dim_date.select(F.col("id").alias("date_id"), F.trunc("date", "month").alias("order_month"))
    loaded = F.to_utc_timestamp("created_at", F.current_timezone())
    months = (F.year(loaded) - F.year("order_month")) * 12 + F.month(loaded) - F.month("order_month")
    cells = fact_sales.select("date_id", "created_at", "revenue").join(days, "date_id")
    cells = cells.groupBy("order_month", months.cast("int").alias("months_later")).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("months_later").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("orders").over(so_far)
    return cells.select(
        "order_month", "months_later", "orders", "revenue",
        known.alias("known_orders"),
        F.sum("revenue").over(so_far).alias("known_revenue"),
        (known / F.sum("orders").over(month)).alias("known_share"),
    )
