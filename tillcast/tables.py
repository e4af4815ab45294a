"""Reading the warehouse and raw tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("order_lines", "bucket_rows", "sheet_rows")
WAREHOUSE_TABLES = ("fact_sales", "dim_product", "dim_customer", "dim_region", "dim_date")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder laid out as ``<dir>/<name>.parquet`` (file or dataset folder)."""
    return spark.read.parquet(table_path(tables_dir, name))
