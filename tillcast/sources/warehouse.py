"""The warehouse: five Parquet tables (one fact, four dimensions) plus load side tables.

Tables live as ``<root>/<name>.parquet`` (a Parquet file or a dataset folder), so the
same reader serves exported snapshots and a warehouse that loads append to.  Appends
are idempotent by construction: every load anti-joins against what is stored before
writing, and writes dimensions before facts.

A warehouse may lie on top of a read-only snapshot, ``base``: reads see the rows of both,
appends only write to ``root``, so a load needs no copy of the tables it adds to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.tables import WAREHOUSE_TABLES, read_table, table_path


# Columns of the warehouse tables, for a warehouse that starts empty.
SCHEMAS = {
    "fact_sales": "id long, source_order_id string, date_id long, product_id long, customer_id long, region_id long, "
    "quantity int, unit_price double, revenue double, discount double, profit double, source string, created_at timestamp",
    "dim_product": "id long, name string, category string, subcategory string, brand string",
    "dim_customer": "id long, name string, email string, city string, country string, segment string",
    "dim_region": "id long, city string, country string, region string",
    "dim_date": "id long, date date, year int, month int, quarter int, week int",
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        if self.base is None or name not in WAREHOUSE_TABLES:
            return read_table(self.spark, self.root, name)
        below = read_table(self.spark, self.base, name)
        if not self.exists(name):
            return below
        return below.unionByName(self.spark.read.schema(below.schema).parquet(self.path(name)))

    def appended(self, name: str) -> DataFrame:
        """Only the rows that loads added on top of the snapshot."""
        return read_table(self.spark, self.root, name)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def create_missing(self) -> None:
        """Create the warehouse tables that don't exist yet, without rows."""
        for name, schema in SCHEMAS.items():
            if not self.exists(name):
                self.append(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    @classmethod
    def create_from(cls, spark: SparkSession, source_dir: str, root: str, tables=WAREHOUSE_TABLES) -> "Warehouse":
        """Copy a snapshot's warehouse tables into a writable warehouse at ``root``."""
        wh = cls(spark, root)
        for name in tables:
            wh.overwrite(name, read_table(spark, source_dir, name))
        return wh
