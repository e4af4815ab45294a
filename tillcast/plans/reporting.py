"""Sales and product report jobs over a folder of warehouse tables.

``<query>(spark, tables_dir)`` returns one report.  The two refresh jobs compute a whole
dashboard from one fact snapshot, write every table tagged with that snapshot's data
version, and skip the work when the stored version is current.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import audit, products, sales
from tillcast.session import checkpoint_root
from tillcast.sources.warehouse import Warehouse
from tillcast.tables import WAREHOUSE_TABLES, read_table


def _view(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    fact = read_table(spark, tables_dir, "fact_sales") if fact is None else fact
    return sales.sales_view(
        fact,
        read_table(spark, tables_dir, "dim_date"),
        read_table(spark, tables_dir, "dim_region"),
        read_table(spark, tables_dir, "dim_product"),
    )


def _rollup(spark: SparkSession, tables_dir: str, fact: DataFrame | None = None) -> DataFrame:
    fact = read_table(spark, tables_dir, "fact_sales") if fact is None else fact
    return products.product_rollup(fact, read_table(spark, tables_dir, "dim_product"))


def sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.filter_domains(_view(spark, tables_dir))


def slice_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default slice: every region and category in the latest year."""
    return sales.slice_sales(_view(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_kpis(_view(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_trend(_view(spark, tables_dir))


def regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.regional_performance(_view(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_performance(_view(spark, tables_dir))


def profit_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.profit_status_distribution(_view(spark, tables_dir))


def executive_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.executive_totals(_view(spark, tables_dir))


def product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rollup(spark, tables_dir)


def product_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_kpis(_rollup(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_summary(_rollup(spark, tables_dir))


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.brand_summary(_rollup(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products(_rollup(spark, tables_dir))


def low_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.low_performers(_rollup(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_revenue_share(products.category_summary(_rollup(spark, tables_dir)))


def data_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.data_version(read_table(spark, tables_dir, "fact_sales"))


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.warehouse_audit({n: read_table(spark, tables_dir, n) for n in WAREHOUSE_TABLES})


# ---------------------------------------------------------------- refresh jobs


def _report_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a refresh job keeps its tables: the shared checkpoint folder, per source."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tillcast-reports/{job}-{key}"


def _is_current(out: Warehouse, token: str) -> bool:
    """Whether a finished refresh left its marker with this token."""
    return out.exists("refreshed") and out.read("refreshed").first()["token"] == token


def _finish(spark: SparkSession, out: Warehouse, token: str) -> None:
    """Mark the refresh as complete; written after every report."""
    out.overwrite("refreshed", spark.createDataFrame([(token,)], "token string"))


def refresh_sales_report(spark: SparkSession, tables_dir: str, out_root: str, **slice_args) -> DataFrame:
    """Write the sales dashboard for one slice, tagged with the data version; skip if current.

    Tables: sales_kpis, daily_trend, regional_performance, category_performance and
    profit_status_distribution, each with a ``data_version`` column.  Returns the KPIs.
    """
    out = Warehouse(spark, out_root)
    fact = read_table(spark, tables_dir, "fact_sales")
    version = audit.data_version(fact).first()["version"]
    token = f"{version} {sorted(slice_args.items())}"
    if not _is_current(out, token):
        view = sales.slice_sales(_view(spark, tables_dir, fact), **slice_args)
        reports = {
            "daily_trend": sales.daily_trend(view),
            "regional_performance": sales.regional_performance(view),
            "category_performance": sales.category_performance(view),
            "profit_status_distribution": sales.profit_status_distribution(view),
            "sales_kpis": sales.sales_kpis(view),
        }
        for name, df in reports.items():
            out.overwrite(name, df.withColumn("data_version", F.lit(version)))
        _finish(spark, out, token)
    return out.read("sales_kpis").drop("data_version")


def refresh_product_report(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the product dashboard tagged with the data version; skip if current.

    Tables: product_rollup, product_kpis, category_summary, brand_summary, top_products,
    low_performers and category_revenue_share.  Returns the rollup.
    """
    out = Warehouse(spark, out_root)
    fact = read_table(spark, tables_dir, "fact_sales")
    version = audit.data_version(fact).first()["version"]
    if not _is_current(out, version):
        rollup = _rollup(spark, tables_dir, fact)
        out.overwrite("product_rollup", rollup.withColumn("data_version", F.lit(version)))
        rollup = out.read("product_rollup").drop("data_version")
        summary = products.category_summary(rollup)
        reports = {
            "product_kpis": products.product_kpis(rollup),
            "category_summary": summary,
            "brand_summary": products.brand_summary(rollup),
            "top_products": products.top_products(rollup),
            "low_performers": products.low_performers(rollup),
            "category_revenue_share": products.category_revenue_share(summary),
        }
        for name, df in reports.items():
            out.overwrite(name, df.withColumn("data_version", F.lit(version)))
        _finish(spark, out, version)
    return out.read("product_rollup").drop("data_version")


def sales_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales dashboard for the default slice, kept in the shared report folder."""
    return refresh_sales_report(spark, tables_dir, _report_root(spark, tables_dir, "sales"))


def product_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dashboard, kept in the shared report folder."""
    return refresh_product_report(spark, tables_dir, _report_root(spark, tables_dir, "products"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month."""
    return sales.customer_retention(*[read_table(spark, tables_dir, t) for t in ("fact_sales", "dim_customer", "dim_date")])


def revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's sales was known after each further month of loading."""
    return sales.revenue_completeness(read_table(spark, tables_dir, "fact_sales"), read_table(spark, tables_dir, "dim_date"))
